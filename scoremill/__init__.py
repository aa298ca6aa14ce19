"""Batch and streaming analytics for game score events, on PySpark.

Users play in short-lived teams. Every score is logged as a text line and published to a topic.
This package turns those lines and messages into tables, aggregates, reports and models.
"""

__version__ = "0.1.0"
