"""Structured Streaming versions of the snapshot load."""
