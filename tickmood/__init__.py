"""Spark pipelines for market quotes and social posts: ingestion, price trends, text models and monitoring."""

__version__ = "0.1.0"
