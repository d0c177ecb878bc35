"""Incremental ingestion: batch upserts and Structured Streaming jobs."""
