"""Structured Streaming jobs that read files from landing directories.

Each ``start_*`` function returns the running query. By default it processes the available files
and stops; with ``every="1 minute"`` it keeps running at that trigger interval. When restarted with
the same output path, it resumes from its checkpoint without losing or duplicating rows.
"""
