"""Spark jobs for ingestion, feature engineering, clustering and classification."""

__version__ = "0.1.0"
