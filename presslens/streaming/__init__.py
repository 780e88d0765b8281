"""Structured Streaming jobs.

News can arrive weeks late, so the streams use no watermarks and never drop late data. Each stream
keeps its output table and checkpoint in one folder. It can be stopped at any point and restarted
from that folder without data loss or duplicates.
"""
