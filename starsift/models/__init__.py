"""Feature engineering, model training, scoring and experiments."""
