"""Presslens: an index of named entities in news articles, built and queried with Spark."""
