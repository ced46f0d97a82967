"""Structured Streaming jobs over the web order event stream."""
