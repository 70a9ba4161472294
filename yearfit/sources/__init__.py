"""Readers for song tables and text files, and crash-safe storage for results."""
