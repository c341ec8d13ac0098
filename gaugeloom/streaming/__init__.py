"""Structured Streaming jobs. Each has `start(stream)` to consume a stream and `result()` to read its stored output."""
