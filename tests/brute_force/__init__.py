"""Naive single-process reference implementations of the jobs. This package does not import the library under test."""
