"""Structured Streaming sources, idempotent sinks and the runner for bounded replays."""
