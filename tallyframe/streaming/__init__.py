"""Structured Streaming jobs over the submission log and arriving answer batches.

Every job keeps its progress in a checkpoint folder and writes its result so
that a stop and restart, at any point and any number of times, gives the same
final rows: file sinks are exactly-once, and ``foreachBatch`` writers are
idempotent per batch id.
"""
