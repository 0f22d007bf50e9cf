"""Operators that prepare text, embeddings and web pages for training language models."""
