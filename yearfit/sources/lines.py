"""Read and parse headerless, unquoted text with one record per line: an integer label followed by the features."""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    assert_true,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    url_decode,
    when,
    xxhash64,
)

from yearfit.functions.vectors import is_complete
from yearfit.operators.ordering import running_totals
from yearfit.operators.skew import repartition_if_few_files
from yearfit.session import checkpoint
from yearfit.sources.byte_order import has_bom_file, restore_bom
from yearfit.sources.tables import FILES_PER_BATCH, LINES_SCHEMA, NUM_FEATURES

_LINE_COLUMNS = ["file_name", "landed_at", "raw_line"]

_BLANK_PATTERN = r"\A\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
# Spark's cast also accepts hexadecimal and suffixed numbers such as 1.5f. Restricting the input
# to these characters ensures that it accepts only decimal numbers.
_NUMBER_CHARACTERS = string.digits + "+-.eE" + string.whitespace


@dataclass(frozen=True)
class LineFormat:
    """Parsing options: the feature count, the field separator, and whether an invalid line fails the job."""

    width: int = NUM_FEATURES
    sep: str = ","
    strict: bool = False

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a line needs at least one feature")
        if len(self.sep) != 1:
            raise ValueError("the separator must be one character")


SONG_LINE_FORMAT = LineFormat()


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read the lines at ``path`` as ``file_name, landed_at, raw_line``.

    ``path`` is a text file, a directory of text files or, if it ends in ``.parquet``, a table of
    previously landed lines. ``numbered`` adds a ``line_id`` that increases in file order, which
    requires checkpointing text input.
    """
    columns = ["line_id", *_LINE_COLUMNS] if numbered else _LINE_COLUMNS
    if is_line_table(path):
        return repartition_if_few_files(
            spark.read.schema(LINES_SCHEMA).parquet(path).select(columns)
        )
    lines = scan_text(spark, path)
    return (
        assign_line_ids(lines).select(columns)
        if numbered
        else repartition_if_few_files(lines.select(columns))
    )


def is_line_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files line by line, with ``file_path``, ``file_version`` and ``split_start`` metadata."""
    text_df = spark.read.text(path, lineSep="\n")
    return (
        restore_bom(_with_source_metadata(text_df))
        if has_bom_file(text_df)
        else _with_source_metadata(text_df)
    )


def list_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path, file_version`` for the files that ``scan_text`` would read, without opening them."""
    return spark.read.format("binaryFile").load(path).select(*_file_identity_columns())


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files that land in a directory as ``file_name, landed_at, raw_line``."""
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        directory, lineSep="\n"
    )
    return restore_bom(_with_source_metadata(text_df)).select(_LINE_COLUMNS)


def infer_feature_count(
    spark: SparkSession, path: str, sep: str = SONG_LINE_FORMAT.sep
) -> int:
    """Return the most common feature count at ``path``. The first line alone is unreliable, as it may be a header."""
    width = (array_size(split("raw_line", re.escape(sep))) - 1).alias("width")
    counts = read_lines(spark, path).groupBy(width).count().filter(col("width") > 0)
    most_common = counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        raise ValueError(f"no line at {path} has fields separated by {sep!r}")
    return most_common.width


def parse_lines(
    lines: DataFrame, fmt: LineFormat = SONG_LINE_FORMAT, column: str = "raw_line"
) -> DataFrame:
    """Add ``label``, ``features`` and ``error`` to a batch or stream of lines, validating every field.

    ``error`` names the first failed check: ``blank``, ``width``, ``year`` or ``feature``. When it is set,
    ``label`` and ``features`` are null. In strict mode, an invalid line raises an error instead.
    """
    line, fields = col(column), col("fields")
    label_field = get(fields, 0)
    is_decimal_only = line.rlike(rf"\A[{re.escape(_NUMBER_CHARACTERS + fmt.sep)}]*+\z")
    feature_values = F.slice(fields, 2, fmt.width).try_cast("array<double>")
    typed_df = lines.withColumn("fields", split(line, re.escape(fmt.sep))).select(
        *lines.columns,
        size(fields).alias("n_fields"),
        when(label_field.rlike(_INTEGER_PATTERN), label_field.try_cast("int")).alias(
            "label"
        ),
        when((size(fields) == fmt.width + 1) & is_decimal_only, feature_values).alias(
            "features"
        ),
    )
    error = (
        when(line.isNull() | line.rlike(_BLANK_PATTERN), "blank")
        .when(col("n_fields") != fmt.width + 1, "width")
        .when(col("label").isNull(), "year")
        .when(~is_complete(col("features"), fmt.width), "feature")
    )
    # Catalyst would push down a filter on a plain column and duplicate the parsing in the predicate. A generator
    # blocks predicate pushdown, so each line is split and cast exactly once.
    parsed_df = typed_df.withColumn("error", explode(array(error)))
    is_valid = col("error").isNull()
    if fmt.strict:
        source_name = (
            col("file_name") if "file_name" in lines.columns else lit("the input")
        )
        message = format_string(
            "invalid line (%s): %.120s [in %s]", "error", line, source_name
        )
        parsed_df = parsed_df.filter(assert_true(is_valid, message).isNull())
    parsed_columns = [
        when(is_valid, col(name)).alias(name) for name in ("label", "features")
    ]
    return parsed_df.select(*lines.columns, *parsed_columns, "error")


def parse_valid_lines(
    lines: DataFrame, fmt: LineFormat = SONG_LINE_FORMAT
) -> DataFrame:
    """Return only the valid lines, with ``label`` and ``features`` in place of ``raw_line``."""
    return (
        parse_lines(lines, fmt).filter(col("error").isNull()).drop("raw_line", "error")
    )


def read_labeled(
    spark: SparkSession, path: str, fmt: LineFormat = SONG_LINE_FORMAT
) -> DataFrame:
    """Read the valid records at ``path`` as ``label, features``."""
    return parse_valid_lines(read_lines(spark, path), fmt).select("label", "features")


def assign_line_ids(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Add a zero-based ``line_id``: the line's index within its input split plus the row count of all earlier splits.

    If ``files`` is given, only lines from those files are kept.
    """
    split_keys = ["file_path", "split_start"]
    indexed_df = lines.withColumn("scan_id", monotonically_increasing_id())
    # Checkpoint the scan, because a second one might produce different input splits.
    scanned_df = checkpoint(
        indexed_df
        if files is None
        else indexed_df.join(files, "file_path", "left_semi")
    )
    split_sizes = scanned_df.groupBy(*split_keys).agg(
        count("*").alias("n"), F.min("scan_id").alias("first_id")
    )
    split_ends = running_totals(
        split_sizes, {"end": "n"}, bucket=col("file_path"), order=["split_start"]
    )
    offsets = checkpoint(
        split_ends.select(
            *split_keys, (col("end") - col("n") - col("first_id")).alias("shift")
        )
    )
    return scanned_df.join(offsets, split_keys).withColumn(
        "line_id", col("scan_id") + col("shift")
    )


def _file_identity_columns() -> list[Column]:
    """Return columns for a file's full path and its version, a hash of its size and modification time."""
    version = xxhash64("_metadata.file_size", "_metadata.file_modification_time")
    return [
        col("_metadata.file_path").alias("file_path"),
        version.alias("file_version"),
    ]


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line with its file's name, UTC landing time, path and version, and its input split offset."""
    return text_df.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        expr(
            "TIMESTAMP_NTZ '1970-01-01' + unix_seconds(_metadata.file_modification_time) * INTERVAL 1 SECOND"
        ).alias("landed_at"),
        *_file_identity_columns(),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )
