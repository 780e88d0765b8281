"""Queries that search the index and track coverage trends."""
