"""Structured Streaming jobs. Each takes a streaming DataFrame and returns its running queries."""
