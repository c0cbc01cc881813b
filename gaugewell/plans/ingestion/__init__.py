"""Queries that move readings between topics and the lake, and their SQL equivalents."""
