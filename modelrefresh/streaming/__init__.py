"""Structured Streaming jobs over the status-event stream."""
