"""Models trained on the billing history. Feature engineering and training run in Spark."""
