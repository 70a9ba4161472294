"""Helpers for reading corpus tables, assigning holdout folds and excluding documents by id."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from yearfit.operators.small import broadcast_if_small
from yearfit.session import checkpoint
from yearfit.sources.tables import table_path

# Broadcast up to this many ids (about 100 MB as a hash table) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``embeddings`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (crc32(col(id_column).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def exclude_ids(
    docs: DataFrame, excluded: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Anti-join ``docs`` against the ids in ``excluded``, leaving the columns unchanged."""
    ids = broadcast_if_small(checkpoint(excluded.select(id_column)), MAX_BROADCAST_IDS)
    return docs.join(ids, docs[id_column] == ids[id_column], "left_anti")
