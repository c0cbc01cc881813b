"""Sensor anomaly detection queries and their SQL equivalents."""
