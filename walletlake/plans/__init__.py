"""Batch jobs that write data: landing, daily runs, backfills and restarts."""
