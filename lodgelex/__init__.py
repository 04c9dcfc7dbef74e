"""Validated features, TF-IDF vectors and sentiment models from hotel reviews, on Spark."""

__version__ = "0.2.0"
