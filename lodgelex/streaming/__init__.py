"""Structured Streaming jobs for incoming reviews and raw files.

Each job produces the same table regardless of arrival order, batch sizes or restarts.
"""
