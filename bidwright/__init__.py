"""Spark jobs for real-time ad bidding and analytics."""

__version__ = "0.1.0"
