"""Structured Streaming jobs that process files incrementally as they arrive.

Each job stores its checkpoint inside its output directory, so the two stay in sync. A job
processes the available data and stops, or keeps running if given a `poll` interval. Restarting it
on the same output resumes from the checkpoint without losing or duplicating rows.
"""
