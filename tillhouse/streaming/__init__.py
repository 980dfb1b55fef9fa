"""Structured Streaming jobs for the change feeds and incoming CSV text."""
