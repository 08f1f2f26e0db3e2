"""A retail data warehouse on Spark that builds a star schema, marts and reports from raw feeds."""

__version__ = "0.1.0"
