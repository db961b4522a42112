"""Structured Streaming jobs: registration from queue messages and
incremental ingestion of landed files.

Every sink here writes micro-batch ``epoch_id`` to its own folder with
overwrite, so a batch replayed after a failure replaces its earlier output
instead of adding to it; with the stream's checkpoint this gives
exactly-once results.  Readers fold the epoch folders together.
"""
