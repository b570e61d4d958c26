"""Structured Streaming jobs for feed ingestion, store upserts and live reports."""
