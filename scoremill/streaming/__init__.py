"""Structured Streaming pipelines. Each ``add_*`` function registers one with a ``LiveJob``."""
