"""Declared schemas, table readers, deduplication of deliveries, ingest and sinks."""
