"""Preparation of language-model training data: deduplication, filtering, tokenizing and packing of text corpora."""
