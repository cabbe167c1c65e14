"""Structured Streaming: file-stream sources over the landing area and idempotent sinks."""
