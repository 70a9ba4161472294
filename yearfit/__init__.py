"""Profile song catalogues and predict release years from audio features with Spark."""

__version__ = "0.1.0"
