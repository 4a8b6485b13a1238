"""Structured Streaming jobs: a deduplicated event table kept current, incremental
minutes and xG, and a report of late deliveries, all restartable from checkpoints."""
