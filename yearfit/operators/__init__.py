"""Domain-independent distributed operators.

Most take *labelled rows*: a DataFrame with a numeric ``label`` and a ``features`` array of doubles.
"""
