"""Readers of the raw inputs: text dumps, JSON documents and the rating feed."""
