"""Batch jobs that read stored tables and write tables or reports. All are idempotent."""
