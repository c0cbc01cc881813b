"""Training, persistence and inference for telemetry models."""
