"""A retail data warehouse on Spark: ingestion, star schema models, data tests and reports."""

__version__ = "0.1.0"
