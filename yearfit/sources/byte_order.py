"""Restore the byte-order mark (BOM) that Spark's text reader strips from the start of a file.

A line must validate the same way regardless of its position in a file. Executors check the first three bytes of
each file, and only inputs containing a file with a BOM incur further cost. The BOM is not restored on file systems
that PyArrow cannot open.
"""

import codecs
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, when

from yearfit.operators.small import table_from_columns
from yearfit.session import ship_package


def has_bom_file(text_df: DataFrame) -> bool:
    """Return whether any input file of a batch DataFrame starts with a BOM."""
    files_df = table_from_columns(
        text_df.sparkSession, "uri string", text_df.inputFiles()
    )
    return (
        files_df.filter(
            _is_first_row_of_bom_file(files_df.sparkSession, col("uri"))
        ).count()
        > 0
    )


def restore_bom(lines_df: DataFrame) -> DataFrame:
    """Restore the BOM in ``raw_line``. Requires ``file_path`` and ``split_start``, and must run before any shuffle."""
    needs_bom = _is_first_row_of_bom_file(
        lines_df.sparkSession, when(col("split_start") == 0, col("file_path"))
    )
    return lines_df.withColumn(
        "raw_line", concat(when(needs_bom, "\ufeff").otherwise(""), "raw_line")
    )


def _is_first_row_of_bom_file(spark: SparkSession, uri: Column) -> Column:
    """Return a column that is true for the first occurrence, within a task, of each URI whose file starts with a BOM."""

    def flag_bom_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen_uris = set()
        for uris in batches:
            flags = [False] * len(uris)
            for new_uri in set(pc.unique(uris).drop_null().to_pylist()) - seen_uris:
                flags[uris.index(new_uri).as_py()] = _starts_with_bom(new_uri)
                seen_uris.add(new_uri)
            yield pa.array(flags, pa.bool_())

    ship_package(spark)
    return arrow_udf(flag_bom_rows, "boolean").asNondeterministic()(uri)


def _starts_with_bom(uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    except (pa.ArrowException, OSError):
        return False
    with fs.open_input_stream(path, compression="detect") as file:
        return file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
