"""Structured Streaming jobs and the batch jobs that backfill them from stored tables."""
