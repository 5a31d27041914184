"""Structured Streaming jobs that consume the catalogue's feeds.

Each job stores its tables and checkpoint under ``output``. When restarted with the same ``output``,
it resumes from the checkpoint with exactly-once semantics. Late data is always processed, so no
job sets a watermark.
"""
