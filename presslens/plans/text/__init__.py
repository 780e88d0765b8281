"""Queries on sentences, tokens and words."""
