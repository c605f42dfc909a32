"""Restartable streaming queries that incrementally update date-partitioned datasets."""
