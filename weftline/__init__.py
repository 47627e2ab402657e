"""Corpus statistics, graph routing and set-similarity joins for Apache Spark."""

__version__ = "0.1.0"
