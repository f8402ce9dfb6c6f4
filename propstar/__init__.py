"""Spark pipelines that turn scraped property listings and CSV exports into a star schema and market reports."""

__version__ = "0.1.0"
