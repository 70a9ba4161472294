"""Spark session utilities for managing shared working directories and shipping this package to executors."""

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = Path(__file__).parent
_SHIP_PACKAGE_LOCK = threading.Lock()
_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return (
        f"{_get_checkpoint_root(spark)}/{_PACKAGE_DIR.name}/{prefix}-{uuid.uuid4().hex}"
    )


def write_table(
    df: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back with ``read_session``, which defaults to ``df``'s session."""
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so that it survives executor loss.

    It is written as Parquet, so downstream steps benefit from column pruning and Catalyst has size statistics.
    Inside ``scratch_space``, the checkpoint is deleted when the context exits.
    """
    return write_table(
        df, _new_temp_path(read_session or df.sparkSession), read_session
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Redirect checkpoints to a new scratch directory that is deleted when the context exits.

    Yields an unused path outside that directory for the one result that must outlive the context.
    """
    result_path = _new_temp_path(spark)
    scratch_dir = new_work_dir(spark, "scratch")
    token = _SCRATCH_DIR.set(scratch_dir)
    try:
        yield result_path
    finally:
        _SCRATCH_DIR.reset(token)
        fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and host that Spark would resolve it to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    This is a no-op if the package was itself imported from an archive, as with ``--py-files``.
    """
    archive_path = (
        Path(SparkFiles.getRootDirectory()) / "outgoing" / f"{_PACKAGE_DIR.name}.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(
                    module_path, module_path.relative_to(_PACKAGE_DIR.parent)
                )
        spark.sparkContext.addPyFile(str(archive_path))


def _new_temp_path(spark: SparkSession) -> str:
    scratch_dir = _SCRATCH_DIR.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_dir(spark, "checkpoint")
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PACKAGE_DIR.name}-"))
    return sc.getCheckpointDir()
