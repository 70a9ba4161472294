"""Song tables for the tests. All data is synthetic, including the deliberately corrupted lines."""

from datetime import datetime, timedelta
from functools import cache
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NUM_FEATURES = 90
START_TIME = datetime(2024, 2, 19)

_ID = pa.int64()
_YEAR = pa.int32()
_TIME = pa.timestamp("us")
_VECTOR = pa.list_(pa.float64())
_LINE_SCHEMA = {
    "line_id": _ID,
    "file_name": pa.string(),
    "landed_at": _TIME,
    "raw_line": pa.string(),
}
_SONG_SCHEMA = {
    "song_id": _ID,
    "artist_id": _ID,
    "release_year": _YEAR,
    "features": _VECTOR,
}
_MEASURE_SCHEMA = {"duration_ms": pa.int32()} | dict.fromkeys(
    ["tempo_bpm", "loudness_db", "hiss_ratio"], pa.float64()
)
TABLE_SCHEMAS = {
    "train_lines": _LINE_SCHEMA,
    "test_lines": _LINE_SCHEMA,
    "train_songs": _SONG_SCHEMA,
    "test_songs": _SONG_SCHEMA,
    "song_summaries": {"song_id": _ID, "artist_id": _ID, "release_year": _YEAR}
    | _MEASURE_SCHEMA,
    "song_feed": {
        "event_id": _ID,
        "song_id": _ID,
        "sent_at": _TIME,
        "arrived_at": _TIME,
        "features": _VECTOR,
    },
    "year_reports": {
        "report_id": _ID,
        "song_id": _ID,
        "release_year": _YEAR,
        "reported_at": _TIME,
        "arrived_at": _TIME,
    },
    "saved_models": {"model_id": _ID, "active_from": _TIME, "weights": _VECTOR},
}

_FEATURE_SCALES = np.geomspace(4, 1700, NUM_FEATURES)
_TRUE_WEIGHTS = np.random.default_rng(0).normal(size=NUM_FEATURES) * 2 / _FEATURE_SCALES


def write_file(data_dir: Path, table: str, rows: list[tuple], part: int = 0) -> None:
    """Add one Parquet file to a table atomically, so a streaming reader never sees a partial file."""
    schema = pa.schema(TABLE_SCHEMAS[table])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, files: int = 1, **tables: list[tuple]) -> str:
    """Write all eight tables. Tables that are not provided are written empty."""
    for table in TABLE_SCHEMAS:
        for part in range(files):
            write_file(data_dir, table, tables.get(table, [])[part::files], part)
    return str(data_dir)


def songs(count: int, seed: int, first_id: int = 0) -> list[tuple]:
    """Generate valid songs whose year is a noisy linear function of their features.

    The artist distribution is skewed: one artist has about a third of the songs.
    """
    rng = np.random.default_rng(seed)
    features = (rng.standard_t(5, size=(count, NUM_FEATURES)) * _FEATURE_SCALES).round(
        2
    )
    features[rng.random(count) < 1 / 3, 7] = 0.0
    features[::11, 7] = -0.0
    years = (
        (1978 + features @ _TRUE_WEIGHTS + rng.standard_t(3, size=count) * 3)
        .round()
        .astype(int)
    )
    artists = np.where(rng.random(count) < 1 / 3, 1, rng.integers(2, 30, count))
    ids = range(first_id, first_id + count)
    return list(
        zip(
            ids,
            [a if a != 29 else None for a in artists.tolist()],
            years.tolist(),
            features.tolist(),
        )
    )


def invalid_vectors() -> list[list | None]:
    """Return one feature vector of each invalid kind: null, wrong length, or with null or non-finite elements."""
    rest = [1.0] * (NUM_FEATURES - 1)
    return [
        None,
        [],
        rest,
        rest * 30,
        [None, *rest],
        [*rest, nan],
        [inf, *rest],
        [*rest, -inf],
        [None] * NUM_FEATURES,
    ]


def format_line(year: object, features: list) -> str:
    return ",".join(map(str, [year, *features]))


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Return rows for all eight tables, including edge cases."""
    train = _with_edge_cases(songs(700, 1, first_id=-50), 5000)
    test = _with_edge_cases(songs(330, 2, first_id=1000), 6000)
    test.append((6900, 3, 1505, test[5][3]))
    return {
        "train_lines": _lines(songs(500, 3)),
        "test_lines": _lines(songs(60, 4))[::-1],
        "train_songs": train,
        "test_songs": test,
        "song_summaries": _make_summaries(train[20:] + test[10:]),
        "song_feed": _make_feed(),
        "year_reports": _make_reports(),
        "saved_models": _make_saved_models(),
    }


def _with_edge_cases(valid_songs: list[tuple], first_id: int) -> list[tuple]:
    """Append invalid, unlabelled and outlier songs, plus duplicates of one vector totalling a third of the rows."""
    _, _, year, features = valid_songs[0]
    edge_cases = [(1990, vector) for vector in invalid_vectors()]
    edge_cases += [
        (None, valid_songs[1][3]),
        (None, valid_songs[2][3]),
        (None, None),
        (1960, [9000.0, *valid_songs[3][3][1:]]),
    ]
    edge_cases += [(year + i % 3, features) for i in range(len(valid_songs) // 2)]
    return valid_songs + [
        (first_id + index, 2, *song) for index, song in enumerate(edge_cases)
    ]


def _lines(valid_songs: list[tuple]) -> list[tuple]:
    _, _, year, features = valid_songs[0]
    line = format_line(year, features)
    rest = features[1:]
    texts = [
        None,
        "",
        " \t\r",
        line[:200],
        line + ",",
        line * 60,
        line.replace(",", ";"),
        "\ufeff" + line,
        line,
    ]
    bad_years = (
        "2001.0",
        '"2001"',
        "1990s",
        "",
        "2e3",
        "2147483648",
        "+",
        "\u0661\u0669\u0669\u0660",
    )
    texts += [format_line(bad, features) for bad in bad_years]
    bad_features = (
        "",
        "NA",
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "\u22121",
        "1.5f",
        "2d",
        "0x1p3",
        "1e",
        ".",
        "1 2",
    )
    texts += [
        format_line(year, [bad, *rest])
        for bad in (*bad_features, "1_0", "\x011", "\u00a01", "--1", "1.2.3")
    ]
    texts += [
        format_line(f" +0{year}\t", [valid, *rest]) + "\r"
        for valid in ("+.5", "5.", "-1E+1", "\f3e-999\v")
    ]
    texts += [format_line(song[2], song[3]) for song in valid_songs[1:]]
    hour_offsets = {
        "big.txt": 168,
        "a.txt": 0,
        "A.txt": 167.99,
        "_odd name/%20.txt": 482.5,
        "007": 340,
        "": 5,
        "late": 900,
    }
    file_names = [*hour_offsets, "big.txt", "big.txt"]
    rows = [
        (file_names[index % len(file_names)], text) for index, text in enumerate(texts)
    ]
    landed_rows = [
        (name, START_TIME + timedelta(hours=hour_offsets[name]), text)
        for name, text in rows
    ]
    landed_rows += [
        ("junk.txt", START_TIME + timedelta(days=60), "junk"),
        ("one.txt", START_TIME + timedelta(days=70), line),
    ]
    return [(index, *row) for index, row in enumerate(landed_rows)]


def _make_summaries(catalogue: list[tuple]) -> list[tuple]:
    rng = np.random.default_rng(5)

    def sample_measures() -> tuple:
        return (
            int(rng.normal(240_000, 50_000)),
            rng.normal(120, 20),
            rng.normal(-10, 4),
            rng.random() / 200,
        )

    rows = [
        (song_id, artist, year, *sample_measures())
        for song_id, artist, year, _ in catalogue + catalogue[:40]
    ]
    rows += [rows[0]] * 500
    rows += [
        (1, 1, 1990, None, 1.0, 1.0, 1.0),
        (2, 1, 1990, 1, nan, 1.0, -0.0),
        (3, 1, 1990, 1, 1.0, -inf, 0.0),
    ]
    for index in range(25):
        duration, tempo, loudness, hiss = sample_measures()
        rows.append((8000 + index, 100, 1999, duration, tempo, loudness, hiss))
        rows.append((8100 + index, 101, 1970 + index, duration, tempo, loudness, 0.1))
        rows.append(
            (8200 + index, 102, 1970 + index, duration, tempo, 3 - 2 * tempo, hiss)
        )
    return [*rows, (8300, None, 1700, *sample_measures())]


def _make_feed() -> list[tuple]:
    rng = np.random.default_rng(6)
    vectors = [song[3] for song in songs(150, 7)] + invalid_vectors()
    rows = []
    for index, features in enumerate(vectors):
        song_id = None if index % 31 == 1 else [9000, index, 9000 + index][index % 3]
        sent_at = START_TIME + timedelta(hours=12 * int(rng.integers(0, 70)))
        rows.append(
            (
                index,
                song_id,
                None if index % 29 == 2 else sent_at,
                sent_at + timedelta(hours=30),
                features,
            )
        )
    return rows + rows[10:20] + [rows[6]] * 80


def _make_reports() -> list[tuple]:
    rng = np.random.default_rng(8)
    rows = []
    for index in range(450):
        song_id = [9000, int(rng.integers(-60, 160)), 9000 + int(rng.integers(0, 170))][
            index % 3
        ]
        year = None if index % 17 == 3 else int(rng.integers(1950, 2015))
        ts = START_TIME + timedelta(
            hours=12 * int(rng.integers(0, 80)), microseconds=int(rng.integers(-1, 2))
        )
        rows.append(
            (
                index,
                None if index % 41 == 5 else song_id,
                year,
                None if index % 37 == 4 else ts,
                ts,
            )
        )
    rows += [
        (900 + index, 5000 + index, 1990 if index % 2 else None, START_TIME, START_TIME)
        for index in range(12)
    ]
    return rows + rows[:25]


def _make_saved_models() -> list[tuple]:
    def scale_weights(factor: float) -> list[float]:
        return [*(_TRUE_WEIGHTS * factor).tolist(), 1978.0]

    def day(offset: int) -> datetime:
        return START_TIME + timedelta(days=offset)

    return [
        (1, day(2), scale_weights(0.5)),
        (4, day(10), scale_weights(1.5)),
        (3, day(10), scale_weights(0.9)),
        (2, day(20), scale_weights(0.7)),
        (5, None, scale_weights(1.0)),
        (6, day(15), scale_weights(1.0)[1:]),
        (7, day(30), [nan] * (NUM_FEATURES + 1)),
        (8, day(31), None),
    ]
