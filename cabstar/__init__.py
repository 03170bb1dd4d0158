"""Spark pipelines that load monthly taxi trip files into a star schema for analytics."""

__version__ = "0.1.0"
