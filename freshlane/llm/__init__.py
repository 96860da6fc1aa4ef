"""Operators and jobs for preparing text corpora, embeddings and web pages as training data."""
