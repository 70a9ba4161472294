"""Partitioned state tables that let a job read and rewrite only the partitions a batch affects, not all history."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from yearfit.operators.small import table_from_rows
from yearfit.sources.batches import BatchFolder, PendingBatch

# Target rows per bucket for large tables. Smaller tables use smaller buckets.
ROWS_PER_BUCKET = 100_000


class PartitionedTable:
    """A table in a batch folder, stored as numbered partitions (``slice=N`` directories).

    Each partition is stored in full in the batch that last modified it. The layout's ``homes`` entry
    maps partition IDs to those batch numbers.
    """

    def __init__(self, folder: BatchFolder, name: str, schema: str):
        self._folder = folder
        self._name = name
        self._schema = schema
        self._layout = folder.layouts().get(name, {"homes": {}})

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default. No other files are listed or opened."""
        batch_ids = self._layout["homes"]
        selected = (
            batch_ids.keys()
            if partition_ids is None
            else batch_ids.keys() & set(map(str, partition_ids))
        )
        paths = [
            f"{self._folder.path}/batch={batch_ids[part]}/table={self._name}/slice={part}"
            for part in selected
        ]
        spark = self._folder.spark
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else table_from_rows(spark, self._schema, [])
        )

    def replace(
        self, batch: PendingBatch, df: DataFrame, partition_col: Column, **updates
    ) -> None:
        """Apply ``updates`` to the layout, then overwrite only the partitions for which ``df`` has rows."""
        layout = self._layout | updates
        written = batch.write_slices(self._name, df.withColumn("slice", partition_col))
        batch.layouts[self._name] = layout | {
            "homes": layout["homes"] | dict.fromkeys(written, batch.number)
        }


class BucketedTable(PartitionedTable):
    """A table with one row per bigint ``key``, hash-partitioned into buckets and rebucketed as it grows."""

    def __init__(
        self, folder: BatchFolder, name: str, schema: str, key: str = "song_id"
    ):
        super().__init__(folder, name, schema)
        self._key, self._layout = key, {"buckets": 1, "size": 0} | self._layout

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, which must be materialized."""
        return self._touched_by(keys_df).join(keys_df, self._key, "left_semi")

    def upsert(self, batch: PendingBatch, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must be materialized and have unique keys."""
        # The size is an estimate that also counts replaced rows. It is corrected when it triggers rebucketing.
        size = self._layout["size"] + df.count()
        buckets = self._layout["buckets"]
        if _compute_num_buckets(size) < 4 * buckets:
            self.replace(
                batch,
                self._with_rows(self._touched_by(df), df),
                self._bucket(buckets),
                size=size,
            )
            return
        merged_df = self._with_rows(self.read(), df)
        size = merged_df.count() if self._layout["homes"] else size
        buckets = _compute_num_buckets(size)
        self.replace(
            batch,
            merged_df,
            self._bucket(buckets),
            size=size,
            buckets=buckets,
            homes={},
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self._key), buckets)

    def _touched_by(self, keys_df: DataFrame) -> DataFrame:
        if len(self._layout["homes"]) <= 1:
            return self.read()
        return self.read(
            row[0]
            for row in keys_df.select(self._bucket(self._layout["buckets"]))
            .distinct()
            .collect()
        )

    def _with_rows(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, self._key, "left_anti").unionByName(
            updates_df.select(existing_df.columns)
        )


def _compute_num_buckets(num_rows: int) -> int:
    return max(1, math.isqrt(num_rows) // 8, num_rows // ROWS_PER_BUCKET)
