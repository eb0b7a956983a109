"""Structured Streaming jobs that incrementally update store tables as new files arrive."""
