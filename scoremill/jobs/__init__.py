"""Batch jobs: read a source, apply operators and write tables."""
