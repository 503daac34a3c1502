"""Structured Streaming jobs over the change feed.

Every job reads the feed as a file stream in arrival order, keeps its
progress in a checkpoint folder and writes its tables so that a stop and
restart at any point neither loses nor repeats a change.
"""
