"""Operators for preparing text and embeddings as training data, each usable on its own."""
