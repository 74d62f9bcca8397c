"""Spark ML models, each evaluated with a time-based train/holdout split."""
