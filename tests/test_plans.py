"""Test query plans and I/O: how many times each job scans its input, and what it shuffles."""

import re
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tests import made_up
from yearfit.cli import JOBS
from yearfit.operators import blocks
from yearfit.sources.batches import BatchFolder
from yearfit.sources.tables import read_table, stream_table
from yearfit.streaming.feed_scoring import start_scoring


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def total_bytes_read(spark) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def measure_bytes_read(spark, job_name: str, *paths) -> int:
    before = total_bytes_read(spark)
    JOBS[job_name](spark, *map(str, paths)).collect()
    return total_bytes_read(spark) - before


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write a dataset dominated by its training tables, so bytes read can be used to count scans of them."""
    songs = made_up.songs(6000, 1)
    lines = [
        (song[0], "a.txt", made_up.START_TIME, made_up.format_line(*song[2:]))
        for song in songs
    ]
    data_dir = tmp_path_factory.mktemp("bulky")
    made_up.write_tables(
        data_dir,
        train_songs=songs,
        test_songs=songs[:20],
        train_lines=lines,
        test_lines=lines[:20],
    )
    made_up.write_file(
        data_dir,
        "song_summaries",
        [(*song[:3], 1, 1.0, 1.0, 1.0) for song in songs[:20]],
        part=1,
    )
    made_up.write_file(
        data_dir,
        "year_reports",
        [(i, i, 1950, made_up.START_TIME, made_up.START_TIME) for i in range(20)],
        part=1,
    )
    return data_dir


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("ingest_song_files", "train_lines", 1),
        ("year_histogram", "train_lines", 1),
        ("evaluate_ols", "train_lines", 1),
        ("evaluate_ols_scaled", "train_lines", 1),
        ("full_report", "train_lines", 1),
        ("stream_landing_profile", "train_lines", 1),
        ("stream_fit_ols", "train_lines", 1),
        ("walk_forward_backtest", "train_lines", 2),
        ("gradient_descent_fit", "train_songs", 1),
        ("feature_ablation", "train_songs", 1),
        ("evaluate_ols_balanced", "train_songs", 1),
        ("compare_prediction_rules", "train_songs", 1),
        ("decade_classifier", "train_songs", 1),
        ("cross_validate_ols", "train_songs", 2),
        ("train_test_drift", "train_songs", 2),
        ("feature_quartiles", "train_songs", 4),
    ],
)
def test_training_table_scan_count(spark, settings, bulky_dir, name, table, scans):
    # Vectored reads bypass the file system's byte counter.
    settings({"parquet.hadoop.vectored.io.enabled": False})
    table_bytes = sum(
        file.stat().st_size for file in (bulky_dir / f"{table}.parquet").iterdir()
    )
    assert round(measure_bytes_read(spark, name, bulky_dir) / table_bytes) == scans


def test_search_shares_scans_across_folds_and_candidates(spark, settings, bulky_dir):
    settings({"parquet.hadoop.vectored.io.enabled": False})
    fit_bytes, search_bytes = (
        measure_bytes_read(spark, name, bulky_dir)
        for name in ("fit_least_absolute", "model_search")
    )
    assert search_bytes < 2 * fit_bytes


@pytest.mark.parametrize(
    "name", ["evaluate_ols", "evaluate_ols_with_summaries", "refresh_model"]
)
def test_more_partitions_do_not_add_scans(
    spark, settings, monkeypatch, bulky_dir, name
):
    settings(
        {
            "parquet.hadoop.vectored.io.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    baseline_bytes = measure_bytes_read(spark, name, bulky_dir)
    settings({"spark.sql.shuffle.partitions": 64})
    monkeypatch.setattr(blocks, "MAX_COLLECTED_PARTIALS", 4)
    assert measure_bytes_read(spark, name, bulky_dir) == pytest.approx(
        baseline_bytes, rel=0.1
    )


@pytest.mark.parametrize("name", ["refresh_model", "stream_retrain_on_drift"])
def test_late_report_does_not_trigger_full_table_scan(spark, settings, tmp_path, name):
    settings({"parquet.hadoop.vectored.io.enabled": False})
    data_dir = made_up.write_tables(tmp_path / "in", train_songs=made_up.songs(6000, 1))
    output_path = f"{tmp_path}/out"
    JOBS[name](spark, data_dir, output_path)
    made_up.write_file(
        data_dir,
        "year_reports",
        [(1, 5, 1950, made_up.START_TIME, made_up.START_TIME)],
        part=1,
    )
    table_bytes = (
        (tmp_path / "in" / "train_songs.parquet" / "part-0.parquet").stat().st_size
    )
    assert measure_bytes_read(spark, name, data_dir, output_path) < table_bytes / 4


@pytest.mark.parametrize("name", ["stream_year_counts", "stream_delayed_error"])
def test_bytes_read_per_batch_do_not_grow_with_history(
    spark, settings, monkeypatch, tmp_path, name
):
    # Use one shuffle partition so a small batch's file count does not depend on how its rows hash.
    settings(
        {"parquet.hadoop.vectored.io.enabled": False, "spark.sql.shuffle.partitions": 1}
    )
    data_dir = made_up.write_tables(
        tmp_path, saved_models=[(1, made_up.START_TIME, [0.0] * 91)]
    )
    for week in range(1, 9):
        timestamp, ids = made_up.START_TIME + timedelta(weeks=week), range(
            5 * week, 5 * week + 5
        )
        made_up.write_file(
            data_dir,
            "song_feed",
            [(i, i, timestamp, timestamp, [1.0] * 90) for i in ids],
            week,
        )
        made_up.write_file(
            data_dir,
            "year_reports",
            [(i, i, 1990, timestamp, timestamp) for i in ids],
            week,
        )
    totals, new_batch = [], BatchFolder.new_batch
    monkeypatch.setattr(
        BatchFolder,
        "new_batch",
        lambda self: totals.append(total_bytes_read(spark)) or new_batch(self),
    )
    monkeypatch.setattr(
        f"{JOBS[name].__module__}.stream_table",
        partial(stream_table, files_per_batch=1),
    )
    JOBS[name](spark, data_dir)
    bytes_per_batch = np.diff(totals)
    assert 0 < bytes_per_batch[7] < 1.15 * bytes_per_batch[3]


@pytest.mark.parametrize(
    "name",
    ["profile_training_file", "year_histogram", "pair_predictions", "normal_equations"],
)
def test_raw_line_is_split_once(spark, sample_dir, name):
    assert final_plan(JOBS[name](spark, sample_dir)).count("split(raw_line") == 1


@pytest.mark.parametrize(
    "name",
    ["pair_predictions", "evaluate_ols_scaled", "error_by_period", "worst_predictions"],
)
def test_scoring_runs_once_without_python_udfs(spark, sample_dir, name):
    plan = final_plan(JOBS[name](spark, sample_dir))
    assert plan.count("aggregate(zip_with") == 1
    assert not re.search("Python|InArrow", plan)


def test_feed_deduplication_reads_only_event_ids(spark, sample_dir, tmp_path):
    read_models = partial(read_table, spark, sample_dir, "saved_models")
    query = start_scoring(
        stream_table(spark, sample_dir, "song_feed"), read_models, str(tmp_path)
    )
    query.awaitTermination()
    _, dedup_plan = query._jsq.explainInternal(False).split("StreamingDeduplicate")
    assert "ReadSchema: struct<event_id:bigint>" in dedup_plan
    assert "features" not in dedup_plan


def test_unused_columns_are_pruned(spark, sample_dir):
    assert "ReadSchema: struct<raw_line:string>" in final_plan(
        JOBS["profile_training_file"](spark, sample_dir)
    )
    plan = final_plan(JOBS["gram_matrix"](spark, sample_dir))
    assert "ReadSchema: struct<release_year:int,features:array<double>>" in plan
    assert "PushedFilters: [IsNotNull(release_year)]" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        final_plan(JOBS["worst_predictions"](spark, sample_dir)),
    )
