"""Structured Streaming jobs over the message topic: decode, clean, impute, sink, aggregate."""
