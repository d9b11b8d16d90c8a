"""Structured Streaming jobs: incremental marts, freshness tracking and upserts.

Each stream keeps its aggregation state in a checkpoint folder, so a
restart continues where it stopped, and writes each micro-batch's updated
groups with an idempotent keyed merge (``foreachBatch``), so a replayed
batch leaves the same table.
"""
