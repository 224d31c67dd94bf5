"""Streaming ingestion into target tables, with one audited load per micro-batch."""
