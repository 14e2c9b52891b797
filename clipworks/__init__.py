"""Prepare, audit and model labelled video datasets with Apache Spark."""

__version__ = "0.1.0"
