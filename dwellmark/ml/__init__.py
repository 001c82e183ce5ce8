"""Spark ML price models: features, training, tuning, evaluation and model versioning."""
