"""Collect, validate, store and analyse the GPS readings of a bus fleet with Spark."""

__version__ = "0.1.0"
