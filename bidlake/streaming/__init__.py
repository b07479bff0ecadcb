"""Structured Streaming jobs that incrementally update tables from the feed.

Each job stores its table and checkpoint in its own directory and resumes from there. Records can
arrive weeks late and duplicates can arrive after any delay, so no job uses a watermark.
"""
