"""Structured Streaming jobs that keep a saved roster current.

The saved roster itself is the state: each micro-batch is applied with the same
set-based engine as a batch job and saved as a new store version together with
its batch id. A batch id at or below the saved one is a replay and is skipped,
so ``foreachBatch``'s at-least-once delivery never applies a change twice.
"""
