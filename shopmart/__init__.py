"""A retail data warehouse on Spark: ingestion, dimensional models, reports, streaming and ML."""

__version__ = "0.1.0"
