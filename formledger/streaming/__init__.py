"""Incremental jobs on Structured Streaming.

Each job reads newly landed files as a stream, processes every micro-batch in an
idempotent ``foreachBatch`` sink and keeps its progress in a checkpoint folder, so
a stopped job restarted with the same folders neither loses nor repeats input.
Run them with ``availableNow`` triggers from a scheduler, or continuously.
"""
