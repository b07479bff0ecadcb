"""Ingestion sources for filings: the paginated feed, its request log, landed JSON lines and CSV exports."""
