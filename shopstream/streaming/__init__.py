"""Structured Streaming queries: live parsing, the archive, window metrics and their sinks."""
