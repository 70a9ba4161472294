import os
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from yearfit.cli import JOBS


@pytest.fixture(scope="session")
def spark():
    """A local session with small Arrow batches and a non-UTC time zone, to expose any dependence on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables, which contain about 2,000 training songs."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_result(spark, sample_dir):
    """Return a function that runs a job on the sample tables and caches its result for the test session."""

    @cache
    def run_job(name: str):
        df = JOBS[name](spark, sample_dir)
        return spark.createDataFrame(df.toArrow(), df.schema)

    return run_job


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Synthetic multi-file edge-case tables with skewed keys, duplicates, ties and every type of malformed row."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def untested_dir(tmp_path_factory):
    """The edge-case training tables only, with no test data, streaming input or saved models."""
    tables = made_up.awkward_tables()
    train_tables = {
        name: tables[name] for name in ("train_lines", "train_songs", "song_summaries")
    }
    return made_up.write_tables(tmp_path_factory.mktemp("untested"), **train_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
