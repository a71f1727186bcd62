"""Structured Streaming versions of the ingestion jobs and live dashboards."""
