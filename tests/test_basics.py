"""Test the single-operator jobs on synthetic songs with hand-computed expected results."""

import math

import pytest

from tests import made_up
from tests.compare import assert_rows_match
from yearfit.cli import JOBS
from yearfit.sources.lines import read_labeled


def vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (made_up.NUM_FEATURES - len(leading_values))]


THREE_SONGS = [
    (1, 1, 1990, vector(1, 2, 3)),
    (2, 1, 1994, vector(4, 5, 6)),
    (3, 1, 2001, vector(-1, 0, 2)),
]
INVALID_SONGS = [(4, 1, None, vector(9)), (5, 1, 1800, [9.0])]

# The zero vector and the standard basis vectors uniquely determine the model: 2000 + x0 + 2 x1 + 3 x2 + ...
BASIS_SONGS = [
    (pos, 1, 2000 + pos, vector(*[0] * (pos - 1), min(pos, 1)))
    for pos in range(made_up.NUM_FEATURES + 1)
]
HOLDOUT_SONGS = [
    (30, 1, 2000, vector(0.75)),
    (10, 1, 2020, vector(0, 10.125)),
    (20, 1, 1931, vector(-40, 0, -20)),
]
EXPECTED_PREDICTIONS = [(10, 2020, 2020.25), (20, 1931, 1900.0), (30, 2000, 2000.75)]

TABLES = {
    "none": {"train_songs": INVALID_SONGS},
    "one": {"train_songs": THREE_SONGS[:1]},
    "three": {
        "train_songs": THREE_SONGS + INVALID_SONGS,
        "song_summaries": [
            (1, 1, year, 1, 1.0, 1.0, 1.0) for year in (1998, 2000, 2000, 2001, None)
        ],
    },
    "axes": {"train_songs": BASIS_SONGS, "test_songs": HOLDOUT_SONGS + INVALID_SONGS},
    "axes alone": {"train_songs": BASIS_SONGS},
}

CASES = [
    ("row_count", "three", {}, [(3,)]),
    ("row_count", "none", {}, [(0,)]),
    ("column_mean", "three", {}, [(1995.0,)]),
    ("column_mean", "none", {}, [(None,)]),
    ("column_stddev", "three", {}, [(math.sqrt(62 / 2),)]),
    ("column_stddev", "three", {"ddof": 0}, [(math.sqrt(62 / 3),)]),
    ("column_stddev", "one", {}, [(None,)]),
    ("column_stddev", "one", {"ddof": 0}, [(0.0,)]),
    ("column_range", "three", {}, [(1990, 2001)]),
    ("column_range", "none", {}, [(None, None)]),
    ("column_dot", "three", {}, [(22.0,)]),
    ("column_dot", "three", {"i": 2, "j": 0}, [(25.0,)]),
    ("column_dot", "none", {}, [(None,)]),
    ("profile", "three", {}, [(3, 1995.0, math.sqrt(31), 1990, 2001, 22.0)]),
    ("profile", "one", {}, [(1, 1990.0, None, 1990, 1990, 2.0)]),
    ("value_counts", "three", {}, [(1998, 1), (2000, 2), (2001, 1)]),
    (
        "dense_histogram",
        "three",
        {},
        [(1998, 1, ""), (1999, 0, ""), (2000, 2, "2000"), (2001, 1, "")],
    ),
    ("dense_histogram", "none", {}, []),
    (
        "tick_labels",
        "three",
        {"tick_every": 3},
        [(1998, "1998"), (2000, ""), (2001, "2001")],
    ),
    ("add_intercept", "one", {}, [(1, 1990, [*vector(1, 2, 3), 1.0])]),
    (
        "matrix_block",
        "three",
        {"k": 2},
        [(0, 0, 18.0), (0, 1, 22.0), (1, 0, 22.0), (1, 1, 29.0)],
    ),
    (
        "matrix_block",
        "one",
        {},
        [(i, j, (i + 1) % 4 * ((j + 1) % 4) * 1.0) for i in range(4) for j in range(4)],
    ),
    ("matrix_block", "none", {}, []),
    ("predict", "axes", {}, EXPECTED_PREDICTIONS),
    ("round_prediction", "axes", {}, [(10, 2020), (20, 1900), (30, 2001)]),
    ("clamp", "axes", {}, [(10, 2010.0), (20, 1930.0), (30, 2000.75)]),
    (
        "clamp",
        "axes",
        {"lo": 1800, "hi": 2000},
        [(10, 2000.0), (20, 1900.0), (30, 2000.0)],
    ),
    ("head", "axes", {"k": 2}, EXPECTED_PREDICTIONS[:2]),
    ("mean_absolute_error", "axes", {}, [(3, 32 / 3)]),
    ("mean_absolute_error", "axes alone", {}, [(0, None)]),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        name: made_up.write_tables(tmp_path_factory.mktemp("basics"), **tables)
        for name, tables in TABLES.items()
    }


@pytest.mark.parametrize(("name", "tables", "options", "expected"), CASES)
def test_job_matches_hand_computed_result(
    spark, folders, name, tables, options, expected
):
    assert_rows_match(JOBS[name](spark, folders[tables], **options), expected)


@pytest.mark.parametrize("songs", [THREE_SONGS, THREE_SONGS[:1], []])
def test_read_labeled_keeps_only_complete_lines(spark, tmp_path, songs):
    lines = [
        made_up.format_line(year, features)
        for _, _, year, features in [*INVALID_SONGS, *songs]
    ]
    (tmp_path / "songs.txt").write_text("\n".join(lines))
    assert_rows_match(read_labeled(spark, str(tmp_path)), [song[2:] for song in songs])
