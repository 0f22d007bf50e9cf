"""Readers of the raw feeds and writers of extracts."""
