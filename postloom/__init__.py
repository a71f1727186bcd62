"""Postloom: validate, store and analyse social posts with Apache Spark."""

__version__ = "0.1.0"
