"""Event sources: log files, topics and captured tables."""
