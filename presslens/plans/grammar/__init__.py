"""Queries for grammatical analysis of articles: dependencies, clause triples, negation and coreference."""
