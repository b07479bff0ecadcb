"""Batch jobs for feed ingestion, table publishing, incremental updates and reporting."""
