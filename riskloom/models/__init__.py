"""Credit default models: train/test splitting, feature encoding, training, persistence and explainability."""
