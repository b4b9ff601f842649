"""Structured Streaming jobs over the match change feed and the landing folder."""
