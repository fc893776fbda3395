"""Continuous loading of landed objects as they arrive (Structured Streaming)."""
