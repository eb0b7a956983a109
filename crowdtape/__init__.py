"""Spark-based analysis of forum sentiment, attention and stock prices."""

__version__ = "0.1.0"
