"""Queries that read, write and transform the index."""
