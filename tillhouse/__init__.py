"""Tillhouse: batch and streaming data pipelines for a retail chain, built on Apache Spark."""

__version__ = "0.1.0"
