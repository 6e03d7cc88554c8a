"""Incremental loads as Structured Streaming queries over arriving files.

Each query runs with ``trigger(availableNow=True)`` and ``foreachBatch``. Batch writes are
idempotent: a batch overwrites only its own partition (or the key buckets it touched), so a batch
replayed after a failure leaves the same target. Run parameters (a high-water mark, a run id) are
stored next to the stream checkpoint, so a restart continues with the values the run started with.
"""
