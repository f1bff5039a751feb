"""Structured Streaming jobs that keep tables and feeds current between daily runs."""
