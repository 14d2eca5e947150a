"""Structured Streaming versions of the loads and reports.

Sources are folders of arriving export files read with the declared event schema.
Sinks are either Spark's file sink (exactly-once through its metadata log) or
foreachBatch writers whose commits are keyed by the batch, so a batch replayed after a
restart replaces its own output instead of adding to it.
"""
