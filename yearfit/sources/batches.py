"""Append-only output directories with atomic batch commits, so that an interrupted job never exposes partial results."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from yearfit.operators.small import table_from_rows
from yearfit.session import checkpoint, write_table

_LAYOUTS_FILE = "_layouts.json"


class PendingBatch:
    """An uncommitted batch whose staged tables are not yet visible to readers."""

    def __init__(self, folder: "BatchFolder"):
        self.spark = folder.spark
        self.path = f"{folder.path}/pending-{uuid.uuid4().hex}"
        self.number = folder.next_number()
        self.layouts = folder.layouts()
        self._folder = folder

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute ``df``."""
        # A micro-batch's session has adaptive query execution disabled, so read back with the folder's session.
        return write_table(df, f"{self.path}/table={table}", self.spark)

    def hold(self, df: DataFrame) -> DataFrame:
        """Checkpoint intermediate data that is needed to build the batch but is not committed with it."""
        return checkpoint(df, self.spark)

    def write_slices(self, table: str, df: DataFrame) -> list[str]:
        """Write a table partitioned by its ``slice`` column and return the partition values."""
        path = f"{self.path}/table={table}"
        df.hint("rebalance", "slice").write.partitionBy("slice").parquet(path)
        return [
            name.removeprefix("slice=")
            for name in self._folder.names_like(f"{path}/slice=*")
        ]

    def route(self, df: DataFrame) -> DataFrame:
        """Write each row to the table named in its ``table`` column in a single pass, and read all rows back."""
        df.write.partitionBy("table").parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)


class BatchFolder:
    """Parquet tables under ``<path>/batch=<number>/table=<name>``.

    Each batch is staged in a sibling directory and committed with a single rename. The file system must support
    atomic renames, as it must for Spark's streaming checkpoints. Nothing is ever overwritten or deleted.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, batch_number: int) -> bool:
        """Return whether the given batch has been committed."""
        return self._exists(f"{self.path}/batch={batch_number}")

    def next_number(self) -> int:
        """Return the next batch number. Numbers are contiguous from 0, so an exponential search finds it."""
        low, high = -1, 0
        while self.has(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(mid) else (low, mid)
        return high

    @contextmanager
    def new_batch(self) -> Iterator[PendingBatch]:
        """Stage the next batch and commit it when the context exits, unless an exception is raised."""
        pending = PendingBatch(self)
        yield pending
        if pending.layouts:
            with closing(
                self._files.create(
                    self._hadoop_path(f"{pending.path}/{_LAYOUTS_FILE}"), False
                )
            ) as file:
                file.write(json.dumps(pending.layouts).encode())
        target = f"{self.path}/batch={pending.number}"
        if self._exists(target) or not self._files.rename(
            self._hadoop_path(pending.path), self._hadoop_path(target)
        ):
            raise OSError(
                f"could not publish {target}; is another job writing to this folder?"
            )

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read a table's rows from all committed batches."""
        pattern = f"{self.path}/batch=*/table={table}"
        if not self._files.globStatus(self._hadoop_path(pattern)):
            return table_from_rows(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(pattern)

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest committed snapshot of a table, or return an empty DataFrame if no batch wrote it."""
        for batch_number in reversed(range(self.next_number())):
            path = f"{self.path}/batch={batch_number}/table={table}"
            if self._exists(path):
                return self.spark.read.schema(schema).parquet(path)
        return table_from_rows(self.spark, schema, [])

    def layouts(self) -> dict[str, dict]:
        """Return the partition locations of each table partitioned by ``slice``, as of the latest batch."""
        path = f"{self.path}/batch={self.next_number() - 1}/{_LAYOUTS_FILE}"
        if not self._exists(path):
            return {}
        with closing(self._files.open(self._hadoop_path(path))) as file:
            return json.loads(file.readAllBytes())

    def names_like(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._hadoop_path(pattern)) or ()
        ]

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))
