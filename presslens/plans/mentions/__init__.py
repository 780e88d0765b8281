"""Queries on mentions, names, countries and the postings derived from them."""
