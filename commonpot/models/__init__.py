"""Spark ML models that impute missing values in the feeds and flag anomalies.

Each model has `train`, which returns None when there is no training data, `score`, which also works
on later downloads, and `publish`, which saves the model with its predictions and evaluation metrics.
"""
