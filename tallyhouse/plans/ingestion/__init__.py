"""Ingestion pipelines for change logs, database snapshots and nested feeds."""
