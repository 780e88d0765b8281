"""Queries that audit the input data, the lexicon and the indexing rules."""
