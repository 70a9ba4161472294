"""Test that stateful jobs produce the same result regardless of input batching, ordering or crashes."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.brute_force import data, live
from tests.compare import assert_rows_match, collect_rows
from yearfit.cli import JOBS
from yearfit.models.linear import SingularFitError
from yearfit.plans import release
from yearfit.plans.labels import read_labels
from yearfit.sources.batches import BatchFolder
from yearfit.sources.model_store import get_deployed_model, read_weights
from yearfit.sources.slices import BucketedTable
from yearfit.sources.tables import read_table, stream_table
from yearfit.streaming import retraining
from yearfit.streaming.feed_scoring import read_predictions, start_scoring
from yearfit.streaming.landing import read_landed_table

STREAM_SOURCE_TABLES = ("train_lines", "song_feed", "year_reports")
STREAMING_JOBS = [name for name in dir(live) if name.startswith("stream_")]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(monkeypatch, after_publishing: bool):
    """Crash the job after it writes its next batch, either just before or just after the commit."""
    original_new_batch = BatchFolder.new_batch

    @contextmanager
    def crashing_new_batch(batch_folder):
        with original_new_batch(batch_folder) as batch:
            yield batch
            if not after_publishing:
                raise SimulatedCrash("simulated stop")
        raise SimulatedCrash("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="simulated stop"
    ):
        patch.setattr(BatchFolder, "new_batch", crashing_new_batch)
        yield


def wait_for_stream(query) -> None:
    """Block until the query has processed all files written so far.

    Waits twice because the first call can return based on a file listing that started before the latest write.
    """
    query.processAllAvailable()
    query.processAllAvailable()


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes part of each streaming source table and returns the input directory.

    Parts 0, 1 and 2 contain 10%, 50% and 40% of the shuffled rows.
    """
    tables = made_up.awkward_tables()
    data_dir = made_up.write_tables(
        tmp_path / "in",
        **{name: tables[name] for name in tables.keys() - set(STREAM_SOURCE_TABLES)},
    )

    def write_part(part: int) -> str:
        for name in STREAM_SOURCE_TABLES:
            count = len(tables[name])
            indices = np.split(
                np.random.default_rng(0).permutation(count),
                [count // 10, count * 6 // 10],
            )[part]
            made_up.write_file(
                data_dir, name, [tables[name][index] for index in indices], part + 1
            )
        return data_dir

    return write_part


@pytest.mark.parametrize(
    "name", [*STREAMING_JOBS, "merge_year_reports", "refresh_model"]
)
def test_result_is_independent_of_batching_order_and_crashes(
    spark, tmp_path, monkeypatch, deliver, name
):
    def run_job(data_dir):
        return JOBS[name](spark, data_dir, f"{tmp_path}/out")

    run_job(deliver(0))
    with stopping(monkeypatch, after_publishing=False):
        run_job(deliver(1))
    with stopping(monkeypatch, after_publishing=True):
        run_job(f"{tmp_path}/in")
    data_dir = deliver(2)
    for _ in range(2):
        assert_rows_match(run_job(data_dir), list(getattr(live, name)(data_dir)))


def test_landing_writes_each_line_exactly_once(spark, tmp_path, monkeypatch, deliver):
    output_dir = f"{tmp_path}/out"
    for part in range(3):
        with stopping(monkeypatch, after_publishing=part != 1):
            JOBS["stream_landing_profile"](spark, data_dir := deliver(part), output_dir)
    JOBS["stream_landing_profile"](spark, data_dir, output_dir)
    lines = data.table(data_dir, "train_lines")
    for table, columns in {
        "songs": ["release_year", "features"],
        "quarantine": ["raw_line", "error"],
    }.items():
        expected = [
            line for line in lines if bool(line["error"]) == (table == "quarantine")
        ]
        columns = ["line_id", "file_name", *columns]
        assert_rows_match(
            read_landed_table(spark, output_dir, table).select(columns),
            [[line[c] for c in columns] for line in expected],
        )


def test_weights_are_not_published_while_fit_is_singular(spark, tmp_path, deliver):
    assert JOBS["stream_fit_ols"](spark, deliver(0), f"{tmp_path}/out").isEmpty()
    assert JOBS["stream_fit_ols"](spark, deliver(1), f"{tmp_path}/out").count() == 91


def test_uncommitted_merge_preserves_previous_labels(
    spark, tmp_path, monkeypatch, deliver
):
    previous_labels = collect_rows(
        JOBS["merge_year_reports"](spark, deliver(0), f"{tmp_path}/out")
    )
    with stopping(monkeypatch, after_publishing=False):
        JOBS["merge_year_reports"](spark, deliver(1), f"{tmp_path}/out")
    assert_rows_match(read_labels(spark, f"{tmp_path}/out"), previous_labels)


def test_retracting_extreme_outlier_matches_full_refit(spark, tmp_path):
    songs = made_up.songs(200, 1)
    outlier = (999, 1, 1990, [1e12, *songs[0][3][1:]])
    retraction = (1, 999, None, made_up.START_TIME, made_up.START_TIME)
    data_dir = made_up.write_tables(
        tmp_path, train_songs=[*songs, outlier], year_reports=[retraction]
    )
    assert_rows_match(
        JOBS["refresh_model"](spark, data_dir), live.refresh_model(data_dir)
    )


def test_singular_refresh_preserves_previous_model(spark, tmp_path):
    songs = [
        (*song[:3], [float(song[0] == 5), *song[3][1:]])
        for song in made_up.songs(200, 1)
    ]
    data_dir = made_up.write_tables(tmp_path / "in", train_songs=songs)
    output_dir = f"{tmp_path}/out"
    previous_weights = collect_rows(JOBS["refresh_model"](spark, data_dir, output_dir))
    made_up.write_file(
        data_dir,
        "year_reports",
        [(1, 5, None, made_up.START_TIME, made_up.START_TIME)],
        part=1,
    )
    with pytest.raises(SingularFitError, match="constant"):
        JOBS["refresh_model"](spark, data_dir, output_dir)
    assert_rows_match(read_weights(spark, output_dir), previous_weights)


def test_batch_numbering_and_reads_ignore_uncommitted_batches(spark, tmp_path):
    batch_folder = BatchFolder(spark, str(tmp_path))
    for batch_id in range(6):
        assert batch_folder.next_number() == batch_id
        with pytest.raises(SimulatedCrash), batch_folder.new_batch() as batch:
            batch.write("ids", spark.range(100, 101))
            raise SimulatedCrash
        with batch_folder.new_batch() as batch:
            batch.write(
                "ids" if batch_id < 4 else "other", spark.range(batch_id, batch_id + 1)
            )
    assert_rows_match(
        batch_folder.read_all("ids", "id bigint"), [(0,), (1,), (2,), (3,)]
    )
    assert_rows_match(batch_folder.read_latest("ids", "id bigint"), [(3,)])


def test_bucketed_table_upserts_rows_and_prunes_buckets_on_lookup(spark, tmp_path):
    def open_table():
        return BucketedTable(batch_folder, "values", "song_id bigint, value bigint")

    batch_folder = BatchFolder(spark, str(tmp_path))
    expected = {}
    for value, (start, stop) in enumerate(
        [(0, 50), (25, 5000), (7, 8), (0, 0), (4990, 5010)]
    ):
        with batch_folder.new_batch() as batch:
            open_table().upsert(
                batch,
                spark.range(start, stop).selectExpr(
                    "id AS song_id", f"{value}L AS value"
                ),
            )
        expected |= dict.fromkeys(range(start, stop), value)
    assert_rows_match(open_table().read(), list(expected.items()))
    lookup_df = open_table().look_up(spark.range(7, 8).toDF("song_id"))
    assert collect_rows(lookup_df) == [(7, 2)] and len(
        lookup_df.inputFiles()
    ) == 1 < len(open_table().read().inputFiles())


@pytest.mark.parametrize(
    ("model_id", "offset", "promoted"), [(2**63 - 1, 9.0, True), (3, 0.0, False)]
)
def test_challenger_is_registered_once_and_deployed_if_better(
    spark, tmp_path, monkeypatch, model_id, offset, promoted
):
    tables = {
        name: made_up.awkward_tables()[name] for name in ("train_lines", "test_lines")
    }
    data_dir = made_up.write_tables(tmp_path / "in", **tables)
    output_dir = f"{tmp_path}/out"
    weights = data.least_squares(*data.usable(data_dir, "train_lines")[1:])
    far_future = made_up.START_TIME + timedelta(days=50_000)
    made_up.write_file(
        data_dir,
        "saved_models",
        [(model_id, far_future, [*weights[:-1], weights[-1] + offset])],
        part=1,
    )
    for after_publishing in (False, True):
        with stopping(monkeypatch, after_publishing):
            release.promote_model(spark, data_dir, output_dir)
    registry = collect_rows(release.read_registry(spark, output_dir))
    assert (
        release.promote_model(spark, data_dir, output_dir).first().promoted == promoted
    )
    assert_rows_match(release.read_registry(spark, output_dir), registry)
    (challenger,) = (row for row in registry if row[0] != model_id)
    assert len(registry) == 2 and challenger[2] == pytest.approx(weights)
    assert get_deployed_model(release.read_registry(spark, output_dir))[0] == (
        challenger[0] if promoted else model_id
    )


def test_running_query_picks_up_newly_deployed_model(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "in")
    output_dir = f"{tmp_path}/out"
    feed = stream_table(spark, data_dir, "song_feed")
    query = start_scoring(
        feed,
        lambda: read_table(spark, data_dir, "saved_models"),
        output_dir,
        interval="0 seconds",
    )
    try:
        for day in (1, 2):
            ts = made_up.START_TIME + timedelta(days=day)
            made_up.write_file(
                data_dir, "saved_models", [(day, ts, [0.0] * 90 + [1990.0 + day])], day
            )
            made_up.write_file(
                data_dir, "song_feed", [(day, 7, ts, ts, [1.0] * 90)], day
            )
            wait_for_stream(query)
    finally:
        query.stop()
    assert_rows_match(
        read_predictions(spark, output_dir), [(1, 7, 1, 1991.0), (2, 7, 2, 1992.0)]
    )


def test_running_query_retrains_on_drift_and_recovers(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "in", train_songs=made_up.songs(300, 1))
    output_dir = f"{tmp_path}/out"
    feed = stream_table(spark, data_dir, "song_feed")
    reports = stream_table(spark, data_dir, "year_reports")
    catalogue = read_table(spark, data_dir, "train_songs")
    policy = retraining.RetrainPolicy(tolerance=1.4)
    query = retraining.start_retraining(
        feed, reports, catalogue, None, output_dir, policy, interval="0 seconds"
    )
    try:
        # Shift the labels to earlier years: served predictions are clamped and could not track drift past 2010.
        for part, (count, year_shift) in enumerate(
            [(200, 0), (1500, 25), (200, 25)], start=1
        ):
            songs, ts = made_up.songs(
                count, 10 + part, first_id=10_000 * part
            ), made_up.START_TIME + timedelta(days=part)
            made_up.write_file(
                data_dir,
                "song_feed",
                [(i, i, ts, ts, features) for i, _, _, features in songs],
                part,
            )
            made_up.write_file(
                data_dir,
                "year_reports",
                [(i, i, y - year_shift, ts, ts) for i, _, y, _ in songs],
                part,
            )
            wait_for_stream(query)
    finally:
        query.stop()
    baseline, drifted, recovered = sorted(
        retraining.read_checks(spark, output_dir).filter("n_measured > 0").collect()
    )
    assert [check.retrained for check in (baseline, drifted, recovered)] == [
        False,
        True,
        False,
    ]
    assert max(baseline.live_rmse, recovered.live_rmse) < drifted.live_rmse / 2
    version_counts = (
        retraining.read_versioned_predictions(spark, output_dir)
        .dropna()
        .groupBy("model_version")
        .count()
    )
    assert_rows_match(version_counts, [(0, 1700), (1, 200)])


def test_live_rmse_is_computed_from_served_predictions(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": tmp_path / "shared",
        }
    )
    catalogue = made_up.songs(2000, 1)
    songs = made_up.songs(240, 2, first_id=10_000)
    january, february, march, april = (
        datetime(2024, month, 9) for month in (1, 2, 3, 4)
    )
    sent_at = {song[0]: [february, march, april][song[0] % 3] for song in songs}
    labelled_at = {
        song[0]: [february, march, march, april][song[0] % 4] for song in songs
    }
    years = {song_id: year + 20 for song_id, _, year, _ in songs}
    reports = [
        (song_id, year, ts)
        for song_id, _, year, _ in catalogue
        for ts in (january, march)
    ]
    reports += [
        (song_id, years[song_id], ts)
        for song_id in years
        for ts in (labelled_at[song_id], april)
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in",
        train_songs=catalogue,
        song_feed=[
            (song_id, song_id, sent_at[song_id], sent_at[song_id], features)
            for song_id, _, _, features in songs
        ],
        year_reports=[
            (report_id, song_id, year, ts, ts)
            for report_id, (song_id, year, ts) in enumerate(reports)
        ],
    )
    checks = sorted(
        retraining.stream_retrain_on_drift(spark, data_dir, f"{tmp_path}/out").collect()
    )
    predictions = retraining.read_versioned_predictions(
        spark, f"{tmp_path}/out"
    ).collect()
    assert [(check.model_version, check.retrained) for check in checks[:3]] == [
        (0, False),
        (0, False),
        (0, True),
    ]
    # February has too few samples for a retraining decision, so they carry over into the March check.
    for check, months in zip(
        checks, ([], [february], [february, march], [april]), strict=True
    ):
        version_rows = [
            row for row in predictions if row.model_version == check.model_version
        ]
        matched_rows = [
            row
            for row in version_rows
            if max(sent_at[row.song_id], labelled_at[row.song_id]) in months
        ]
        errors = [row.prediction - years[row.song_id] for row in matched_rows]
        assert (check.n_measured, check.live_rmse) == (
            len(errors),
            pytest.approx(data.rmse(0, np.array(errors))),
        )
    assert not any((tmp_path / "shared" / "yearfit").iterdir())


def test_retraining_resumes_after_crash_mid_backlog(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_job(output_name):
        checks = retraining.stream_retrain_on_drift(
            spark, awkward_dir, f"{tmp_path}/{output_name}"
        )
        return collect_rows(checks), collect_rows(
            retraining.read_versioned_predictions(spark, f"{tmp_path}/{output_name}")
        )

    checks, predictions = run_job("undisturbed")
    assert len(checks) == 2 and any(check[-1] for check in checks)
    event_ids = {row["event_id"] for row in data.table(awkward_dir, "song_feed")}
    assert sorted(row[0] for row in predictions) == sorted(event_ids)
    for _ in ("once the state exists", "after the first check"):
        with stopping(monkeypatch, after_publishing=True):
            run_job("stopped")
    for actual, expected in zip(run_job("stopped"), (checks, predictions)):
        assert_rows_match(actual, expected)
