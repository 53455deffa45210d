"""Structured Streaming jobs that keep keyed tables current as data arrives."""
