"""Structured Streaming jobs.

Each job monitors a table's folder for new files and stores its checkpoint and results under ``output``. It processes
all available data and returns the current result, or runs continuously if ``poll_seconds`` is set. When restarted
with the same ``output``, it resumes without losing or duplicating rows.
"""
