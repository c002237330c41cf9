"""Model explainability."""
