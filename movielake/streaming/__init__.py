"""Structured Streaming jobs over the rating feed and the document landing folder."""
