"""Structured Streaming jobs that keep central tables current from streams of exported rows."""
