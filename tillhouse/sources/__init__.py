"""Readers and writers: batch files, CSV tables, JSON archives and published tables."""
