"""Structured Streaming forms of the pipelines: start, run to completion, read back."""
