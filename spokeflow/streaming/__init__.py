"""Structured Streaming jobs that incrementally update tables as trips and station polls arrive."""
