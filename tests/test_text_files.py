"""Test the text file jobs on synthetic two-feature files that are small enough to verify by hand."""

import gzip
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.compare import assert_rows_match, collect_rows
from yearfit import cli
from yearfit.models.linear import SingularFitError
from yearfit.plans import ingest, text_files
from yearfit.sources.batches import PendingBatch
from yearfit.sources.lines import LineFormat, read_labeled, read_lines, stream_lines
from yearfit.sources.model_store import read_weights
from yearfit.streaming.landing import read_landing_profile, start_landing
from yearfit.streaming.live_fit import start_fitting

TRAIN_LINES = ["1988,1,2", "1990,2,1", "1990,3,4", "1993,4,3", "1995,5,7", "2000,6,5"]
TEST_LINES = ["1992,3,3", "1999,6,6", "1931,-40,0", "2009,20,1", "2011,30,0"]
INVALID_LINES = {
    "": "blank",
    "2001,1": "width",
    "2001.0,1,2": "year",
    "2001,x,2": "feature",
}
EXPECTED_WEIGHTS = [1226 / 457, -227 / 457, 907190 / 457]

LENIENT = LineFormat(width=2)
STRICT = LineFormat(width=2, strict=True)


def write(directory, **files: list[str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.txt").write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


@pytest.fixture
def paths(tmp_path):
    train_dir = write(
        tmp_path / "train",
        **{
            "first 100%+": TRAIN_LINES[:2],
            "second": [*TRAIN_LINES[2:], *INVALID_LINES],
        },
    )
    return train_dir, write(
        tmp_path / "test", a=TEST_LINES[:1], b=["junk", *TEST_LINES[1:]]
    )


def test_profile_and_histogram(spark, paths):
    assert_rows_match(
        text_files.profile_file(spark, paths[0], LENIENT),
        [(6, 4, 11956 / 6, 4.3665394, 1988, 2000, 93)],
    )
    counts = enumerate([1, 0, 2, 0, 0, 1, 0, 1, 0, 0, 0, 0, 1], start=1988)
    expected = [
        (year, n, str(year) if year in (1990, 2000) else "") for year, n in counts
    ]
    assert_rows_match(text_files.histogram_of_file(spark, paths[0], LENIENT), expected)


def test_evaluates_unscaled_and_scaled_models(spark, paths):
    assert_rows_match(
        text_files.evaluate_files(spark, *paths, LENIENT), [(6, 5, 5, 63146 / 2285)]
    )
    assert_rows_match(
        text_files.evaluate_files_scaled(spark, *paths, LENIENT),
        [(6, 5, 1, 2, 1887 / 2285)],
    )


def test_predictions_include_line_numbers(spark, paths):
    predictions_df = text_files.predict_file(spark, *paths, LENIENT).select(
        "line_id", "release_year", "rounded"
    )
    assert_rows_match(
        predictions_df,
        [
            (0, 1992, 1992),
            (2, 1999, 1998),
            (3, 1931, 1878),
            (4, 2009, 2038),
            (5, 2011, 2066),
        ],
    )


def test_report(spark, paths):
    report = sorted(collect_rows(text_files.report_on_files(spark, *paths, LENIENT)))

    def get_section(name):
        return [value for section, _, _, value in report if section == name]

    assert get_section("xty") == [41885, 43870, 11956]
    assert get_section("gram") == [91, 93, 21, 93, 104, 22, 21, 22, 6]
    assert get_section("weight") == pytest.approx(EXPECTED_WEIGHTS)
    assert get_section("rounded") == [1992, 1998, 1878, 2038]
    assert get_section("mae") + get_section("mae_scaled") == pytest.approx(
        [63146 / 2285, 1887 / 2285]
    )


@pytest.mark.parametrize(
    "job", [text_files.profile_file, text_files.histogram_of_file, read_labeled]
)
def test_strict_mode_validates_unused_fields(spark, tmp_path, job):
    path = write(tmp_path / "train", a=["1990,1,2,3", "1991,1,2,x"])
    with pytest.raises(PySparkException, match=r"invalid line \(feature\): 1991,1,2,x"):
        job(spark, path, LineFormat(width=3, strict=True)).collect()


@pytest.mark.parametrize(
    "name",
    ["evaluate_files", "evaluate_files_scaled", "predict_file", "report_on_files"],
)
def test_strict_mode_fails_on_invalid_train_or_test_input(spark, tmp_path, paths, name):
    job = getattr(text_files, name)
    clean_dir = write(tmp_path / "clean", a=TRAIN_LINES)
    assert job(spark, clean_dir, clean_dir, STRICT).collect()
    for train_dir, test_dir in [(paths[0], clean_dir), (clean_dir, paths[1])]:
        with pytest.raises(PySparkException, match="invalid line"):
            job(spark, train_dir, test_dir, STRICT).collect()


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        (TRAIN_LINES[:2], "2 rows for 3 coefficients"),
        ([f"199{k},{k},0.1" for k in range(6)], r"features \[1\] are constant"),
        ([f"199{k},{k / 7},{3 - 2 * k / 7}" for k in range(6)], "linearly dependent"),
        (list(INVALID_LINES), "no usable training rows"),
    ],
)
def test_singular_fit_error_reports_cause(spark, tmp_path, lines, reason):
    path = write(tmp_path / "train", a=lines)
    with pytest.raises(SingularFitError, match=reason):
        text_files.evaluate_files(spark, path, path, LENIENT)


@pytest.mark.parametrize("sep", ["|", "\t", ";"])
def test_reads_custom_delimiters_gzip_and_crlf(spark, tmp_path, sep):
    (tmp_path / "a.txt.gz").write_bytes(
        gzip.compress(f"2001 {sep} 1.5{sep}1e3\r\n2002,1,2\r\n".encode())
    )
    assert_rows_match(
        read_labeled(spark, str(tmp_path), LineFormat(2, sep)), [(2001, [1.5, 1000.0])]
    )


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, settings):
    numbers = [str(number) for number in range(3000)]
    path = write(tmp_path / "lines", a=numbers[:7], b=numbers[7:2500], c=numbers[2500:])
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert_rows_match(
        read_lines(spark, path, numbered=True).select("line_id", "raw_line"),
        list(enumerate(numbers)),
    )


def read_ingested_tables(spark, output_path):
    return {
        table: sorted(collect_rows(ingest.read_ingested(spark, output_path, table)))
        for table in ingest.INGESTED_SCHEMAS
    }


def test_ingest_parses_or_quarantines_and_counts_every_line(spark, tmp_path, paths):
    ingest.ingest_files(spark, *paths, f"{tmp_path}/out", LENIENT)
    tables = read_ingested_tables(spark, f"{tmp_path}/out")
    assert tables["ledger"] == [
        ("test", "a.txt", 1, 1, 0, 1992, 1992),
        ("test", "b.txt", 5, 4, 1, 1931, 2011),
        ("train", "first 100%+.txt", 2, 2, 0, 1988, 1990),
        ("train", "second.txt", 8, 4, 4, 1990, 2000),
    ]
    for split, lines in {"train": TRAIN_LINES, "test": TEST_LINES}.items():
        assert sorted(
            f"{year},{a:g},{b:g}" for _, year, (a, b) in tables[split]
        ) == sorted(lines)
    rejected = [("train", "second.txt", *pair) for pair in INVALID_LINES.items()]
    assert tables["quarantine"] == sorted(
        [("test", "b.txt", "junk", "width"), *rejected]
    )


def test_ingest_is_atomic_idempotent_and_incremental(
    spark, tmp_path, paths, monkeypatch
):
    ingest.ingest_files(spark, *paths, f"{tmp_path}/undisturbed", LENIENT)
    output_path = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PendingBatch, "write", lambda *_: 1 / 0)
        ingest.ingest_files(spark, *paths, output_path, LENIENT)
    with pytest.raises(PySparkException, match="invalid line"):
        ingest.ingest_files(spark, *paths, output_path, STRICT)
    assert not any(read_ingested_tables(spark, output_path).values())
    for _ in range(2):
        ingest.ingest_files(spark, *paths, output_path, LENIENT)
        assert read_ingested_tables(spark, output_path) == read_ingested_tables(
            spark, f"{tmp_path}/undisturbed"
        )
    write(tmp_path / "train", a=TRAIN_LINES[:1])
    assert ingest.ingest_files(spark, *paths, output_path, LENIENT).count() == 5
    assert (
        len(read_ingested_tables(spark, output_path)["train"]) == len(TRAIN_LINES) + 1
    )


def test_ingest_distinguishes_same_file_name_in_different_dirs(spark, tmp_path):
    train_dirs = write(tmp_path / "d1", part=TRAIN_LINES[:2]), write(
        tmp_path / "d2", part=TRAIN_LINES[2:5]
    )
    test_dir = write(tmp_path / "test", a=TEST_LINES)
    for train_dir in train_dirs:
        ingest.ingest_files(spark, train_dir, test_dir, f"{tmp_path}/in turn", LENIENT)
    ledger_df = ingest.ingest_files(
        spark, f"{tmp_path}/d?", test_dir, f"{tmp_path}/at once", LENIENT
    )
    expected_train = [
        (f"file:{train_dir}/part.txt", n) for train_dir, n in zip(train_dirs, (2, 3))
    ]
    assert_rows_match(
        ledger_df.select("file_name", "n_lines"), [*expected_train, ("a.txt", 5)]
    )
    assert read_ingested_tables(spark, f"{tmp_path}/in turn") == read_ingested_tables(
        spark, f"{tmp_path}/at once"
    )


def test_ingest_loads_appended_lines_and_rejects_modified_file(spark, tmp_path):
    def run_ingest(lines, output_name):
        ingest.ingest_files(
            spark,
            write(tmp_path / "train", a=lines),
            test_dir,
            f"{tmp_path}/{output_name}",
            LENIENT,
        )
        return read_ingested_tables(spark, f"{tmp_path}/{output_name}")

    test_dir = write(tmp_path / "test", a=TEST_LINES)
    lines = [*TRAIN_LINES[:3], "junk", *TRAIN_LINES, "junk"]
    run_ingest(lines[:4], "grown")
    assert run_ingest(lines, "grown") == run_ingest(lines, "whole")
    with pytest.raises(ValueError, match="a.txt have changed"):
        run_ingest(["1900,1,1", *lines], "grown")


def test_incremental_table_ingest_matches_full_load(spark, tmp_path, awkward_dir):
    tables = made_up.awkward_tables()
    first = tables["train_lines"][:100]
    rest = tables["train_lines"][100:]
    data_dir = made_up.write_tables(
        tmp_path / "in", train_lines=first, test_lines=tables["test_lines"]
    )
    ingest.ingest_song_files(spark, data_dir, f"{tmp_path}/parts")
    made_up.write_file(data_dir, "train_lines", rest, part=1)
    ingest.ingest_song_files(spark, data_dir, f"{tmp_path}/parts")
    ingest.ingest_song_files(spark, awkward_dir, f"{tmp_path}/whole")
    for table in ingest.INGESTED_SCHEMAS:
        incremental_df, full_df = (
            ingest.read_ingested(spark, f"{tmp_path}/{name}", table)
            for name in ("parts", "whole")
        )
        assert_rows_match(incremental_df, collect_rows(full_df))


def test_byte_order_mark_invalidates_any_line_including_first(spark, tmp_path):
    lines = ["\ufeff" + TRAIN_LINES[0], *TRAIN_LINES, "\ufeff" + TRAIN_LINES[1]]
    text_dir = write(tmp_path / "text 1%", a=lines, b=TRAIN_LINES)
    (Path(text_dir) / "c.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    records = [
        (name, line)
        for name, content in {
            "a.txt": lines,
            "b.txt": TRAIN_LINES,
            "c.gz": lines,
        }.items()
        for line in content
    ]
    rows = [
        (line_id, name, made_up.START_TIME, line)
        for line_id, (name, line) in enumerate(records)
    ]
    made_up.write_file(tmp_path, "train_lines", rows)
    for source, path in {
        "from text": text_dir,
        "from table": f"{tmp_path}/train_lines.parquet",
    }.items():
        ingest.ingest_files(spark, path, path, f"{tmp_path}/{source}", LENIENT)
    assert read_ingested_tables(spark, f"{tmp_path}/from text") == read_ingested_tables(
        spark, f"{tmp_path}/from table"
    )
    with pytest.raises(PySparkException, match=r"invalid line \(year\)"):
        read_labeled(spark, write(tmp_path / "first", a=lines[:2]), STRICT).collect()


def test_text_files_as_streaming_source(spark, tmp_path, paths):
    for file in Path(paths[0]).iterdir():
        os.utime(file, (0, datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp()))
    start_landing(
        stream_lines(spark, paths[0]), f"{tmp_path}/landed", LENIENT
    ).awaitTermination()
    expected_profile = (date(2024, 3, 10), 6, 4, 11956 / 6, 4.3665394, 1988, 2000)
    assert_rows_match(
        read_landing_profile(spark, f"{tmp_path}/landed"), [expected_profile]
    )
    start_fitting(
        stream_lines(spark, paths[0]), f"{tmp_path}/model", LENIENT
    ).awaitTermination()
    assert_rows_match(
        read_weights(spark, f"{tmp_path}/model"),
        [(pos, weight, 6) for pos, weight in enumerate(EXPECTED_WEIGHTS)],
    )


def test_command_line(spark, tmp_path, paths, sample_dir, capsys):
    cli.main(["evaluate_files_scaled", *paths, "--lo", "1800", "--hi", "2100"])
    assert "27.63501" in capsys.readouterr().out
    cli.main(
        [
            "forward_selection",
            sample_dir,
            "--steps",
            "3",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
