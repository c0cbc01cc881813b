"""Streaming analytics queries over the readings and their SQL equivalents."""
