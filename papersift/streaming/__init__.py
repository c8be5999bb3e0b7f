"""Structured Streaming jobs that keep the lake, store and hits current."""
