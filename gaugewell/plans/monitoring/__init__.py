"""Ingestion monitoring queries and their reference SQL."""
