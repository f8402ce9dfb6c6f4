"""Structured Streaming jobs.

Each job stores its tables and checkpoint under one folder. ``start`` starts the query or resumes it from the
checkpoint, and ``read`` returns the current result, or None before the first micro-batch.
"""
