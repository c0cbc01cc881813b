"""Data-quality queries and their reference SQL."""
