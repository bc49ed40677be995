"""Structured Streaming jobs over the sales topic and the change logs."""
