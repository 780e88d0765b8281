"""Queries on entity co-occurrence and article similarity."""
