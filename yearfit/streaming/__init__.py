"""Structured Streaming jobs.

Each module has a ``start_*`` function that starts a query on any stream with the required columns, a ``read_*``
function that reads its stored output, and a ``stream_*`` job that processes the tables in a data directory.
No job sets a watermark, because files and reports can arrive weeks late and must still be included.
"""
