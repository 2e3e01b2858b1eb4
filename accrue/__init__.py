"""Estimate revenue that has been earned but not yet reported, on Apache Spark."""

__version__ = "0.1.0"
