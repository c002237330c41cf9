"""Training, saving and serving the production model."""
