"""Readers and writers for files, table stores, databases, topics and time-series services."""
