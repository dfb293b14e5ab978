"""Structured Streaming jobs that incrementally update the table store as data arrives."""
