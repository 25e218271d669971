"""Structured Streaming jobs that update output tables with exactly-once semantics across restarts."""
