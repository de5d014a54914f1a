"""Continuously maintained per-user summaries: a Structured Streaming job and a
batch-by-batch incremental merge, both restartable and idempotent."""
