"""Batch jobs that write files and keep stored tables up to date."""
