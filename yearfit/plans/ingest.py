"""Incremental ingestion of song text files into typed tables, with a quarantine table for invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from yearfit.operators.skew import repartition_if_few_files
from yearfit.session import checkpoint, scratch_space, new_work_dir
from yearfit.sources.batches import BatchFolder
from yearfit.sources.lines import (
    SONG_LINE_FORMAT,
    LineFormat,
    is_line_table,
    list_text_files,
    assign_line_ids,
    parse_lines,
    read_lines,
    scan_text,
)
from yearfit.sources.tables import union_train_test, table_path

INGESTED_SCHEMAS = {
    "train": "file_name string, release_year int, features array<double>",
    "test": "file_name string, release_year int, features array<double>",
    "quarantine": "side string, file_name string, raw_line string, error string",
    "ledger": (
        "side string, file_name string, n_lines bigint, n_loaded bigint, n_rejected bigint, min_year int, max_year int"
    ),
}

# Later runs detect already ingested lines by file version (text files) or by line ID (line tables).
_FILE_STATS_SCHEMA = f"{INGESTED_SCHEMAS['ledger']}, file_path string, file_version bigint, checksum bigint"
_LINE_KEY_SCHEMA = "side string, file_name string, line_id bigint, checksum bigint"


def ingest_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    fmt: LineFormat = SONG_LINE_FORMAT,
) -> DataFrame:
    """Load training and test text files into typed tables, and return the ledger of all files loaded so far.

    The typed rows, quarantine and ledger are committed atomically, and each line is loaded or quarantined exactly
    once, so the job is safe to rerun after a failure or when new data arrives. Text files are identified by full
    path. Appended lines are loaded incrementally; changes to previously loaded lines raise ``ValueError``.
    """
    folder = BatchFolder(spark, output)
    with scratch_space(spark):
        new_lines = union_train_test(
            _read_new_lines(folder, train_path, "train"),
            _read_new_lines(folder, test_path, "test"),
        )
        if not folder.has(0) or not new_lines.isEmpty():
            with folder.new_batch() as batch:
                written_rows = batch.route(
                    route_lines(new_lines, fmt, valid_table=col("side"))
                )
                batch.write("ledger", _aggregate_file_stats(written_rows))
    return read_ingested(spark, output, "ledger")


def read_ingested(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read a table written by ``ingest_files``: ``train``, ``test``, ``quarantine`` or ``ledger``.

    The ledger has one row per file. Files that share a name within a split are listed by full path.
    """
    folder = BatchFolder(spark, output)
    if table != "ledger":
        return folder.read_all(table, INGESTED_SCHEMAS[table])
    counts = [F.sum(name).alias(name) for name in ("n_lines", "n_loaded", "n_rejected")]
    has_duplicate_name = count("*").over(Window.partitionBy("side", "file_name")) > 1
    return (
        folder.read_all("ledger", _FILE_STATS_SCHEMA)
        .repartition("side", "file_name")
        .groupBy("side", "file_name", "file_path")
        .agg(
            *counts,
            F.min("min_year").alias("min_year"),
            F.max("max_year").alias("max_year"),
        )
        .withColumn(
            "file_name",
            coalesce(when(has_duplicate_name, col("file_path")), "file_name"),
        )
        .drop("file_path")
    )


def route_lines(lines: DataFrame, fmt: LineFormat, valid_table: Column) -> DataFrame:
    """Parse lines and add a destination ``table`` column. Only quarantined rows retain ``raw_line``."""
    is_rejected = col("error").isNotNull()
    return (
        parse_lines(lines, fmt)
        .withColumnRenamed("label", "release_year")
        .withColumn("raw_line", when(is_rejected, col("raw_line")))
        .withColumn("table", when(is_rejected, "quarantine").otherwise(valid_table))
    )


def ingest_song_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the training and test files in ``data_dir`` and return the ledger of per-file line counts."""
    paths = table_path(data_dir, "train_lines"), table_path(data_dir, "test_lines")
    return ingest_files(spark, *paths, output or new_work_dir(spark, "ingest"))


def parse_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training line into a year and a feature vector, or an error if the line is invalid."""
    parsed = parse_lines(
        read_lines(spark, table_path(data_dir, "train_lines"), numbered=True)
    )
    return parsed.select(
        "line_id", col("label").alias("release_year"), "features", "error"
    )


def _read_new_lines(folder: BatchFolder, path: str, split: str) -> DataFrame:
    """Read the lines at ``path`` that are not yet ingested, with the tracking columns later runs use to skip them."""
    spark = folder.spark
    in_split = col("side") == split
    if is_line_table(path):
        lines = read_lines(spark, path, numbered=True).withColumn(
            "checksum", _line_checksum()
        )
        if folder.has(0):
            loaded, rejected = (
                folder.read_all(table, _LINE_KEY_SCHEMA)
                for table in (split, "quarantine")
            )
            ingested_keys = loaded.union(rejected).filter(in_split)
            lines = lines.join(
                ingested_keys, ["file_name", "line_id", "checksum"], "left_anti"
            )
        lines = lines.withColumns(
            {
                "file_path": lit(None).cast("string"),
                "file_version": lit(None).cast("bigint"),
            }
        )
    else:
        lines = scan_text(spark, path)
        if folder.has(0):
            ledger = folder.read_all("ledger", _FILE_STATS_SCHEMA).filter(in_split)
            lines = _exclude_loaded_lines(lines, list_text_files(spark, path), ledger)
        else:
            lines = repartition_if_few_files(lines)
        lines = lines.withColumns(
            {"checksum": _line_checksum(), "line_id": lit(None).cast("bigint")}
        )
    return lines.select(
        "file_name",
        "landed_at",
        "raw_line",
        "line_id",
        "checksum",
        "file_path",
        "file_version",
    )


def _line_checksum() -> Column:
    """Hash ``raw_line`` to 28 bits, so that the per-file sum does not overflow a bigint."""
    return pmod(xxhash64("raw_line"), 2**28)


def _exclude_loaded_lines(
    lines: DataFrame, files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the lines of new text files, plus lines appended to files already in the ledger."""
    new_file_lines = repartition_if_few_files(lines).join(
        ledger, "file_path", "left_anti"
    )
    ledger_totals = ledger.groupBy("file_path").agg(
        F.sum("n_lines").alias("n_taken"), F.sum("checksum").alias("expected")
    )
    changed_files = checkpoint(
        files.join(ledger, ["file_path", "file_version"], "left_anti").join(
            ledger_totals, "file_path"
        )
    )
    if changed_files.isEmpty():
        return new_file_lines
    numbered_lines = assign_line_ids(lines, changed_files).join(
        changed_files.select("file_path", "n_taken"), "file_path"
    )
    start_ids = numbered_lines.groupBy("file_path").agg(F.min("line_id").alias("start"))
    lines_with_start = numbered_lines.join(start_ids, "file_path")
    is_ingested = col("line_id") - col("start") < col("n_taken")
    actual_checksums = (
        lines_with_start.filter(is_ingested)
        .groupBy("file_path")
        .agg(F.sum(_line_checksum()).alias("expected"))
    )
    if rewritten := changed_files.join(
        actual_checksums, ["file_path", "expected"], "left_anti"
    ).first():
        raise ValueError(
            f"lines of {rewritten.file_path} have changed since they were loaded"
        )
    return new_file_lines.unionByName(
        lines_with_start.filter(~is_ingested).select(lines.columns)
    )


def _aggregate_file_stats(written_rows: DataFrame) -> DataFrame:
    is_rejected = col("table") == "quarantine"
    return written_rows.groupBy("side", "file_name", "file_path", "file_version").agg(
        count("*").alias("n_lines"),
        count_if(~is_rejected).alias("n_loaded"),
        count_if(is_rejected).alias("n_rejected"),
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
        F.sum("checksum").alias("checksum"),
    )
