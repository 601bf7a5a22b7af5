"""Structured Streaming jobs that keep per-site results current as telemetry files land."""
