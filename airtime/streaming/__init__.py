"""Structured Streaming jobs: request intake, the current spot table, daily
delivery, late-load alerts and the report service.

Every job keeps its progress in a checkpoint folder, so a stop followed by
a restart resumes from the last committed micro-batch: file sinks commit
exactly once, and ``foreachBatch`` writers replace only what their batch
owns, so a replayed batch rewrites the same files.
"""
