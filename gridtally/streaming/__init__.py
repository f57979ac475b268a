"""Structured Streaming jobs that incrementally update tables as data arrives.

Each job takes a stream and returns a configured writer, so the caller chooses the trigger. Spark
may reprocess a micro-batch after a restart, which is safe because all writes are idempotent.
"""
