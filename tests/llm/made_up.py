"""Synthetic texts and corpus tables for tests. All values are fake, including any that resemble PII or secrets."""

import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "two words",
    " Two\twords\n",
    "exactly five words are here",
    "ÉCOLE école İstanbul ǅ ſ K no\u00a0break\u2003em\x1cseparator\x85next line",
    "😀 日本語のテキスト e\u0301 ١٢٣ ½ \x00 \ufeff",
    "12345 !!! ---",
    "it's they'll we'VE ''s 'tis  'd\n\n'm   ",
    "<|endoftext|> inside<|startoftext|>a word",
    "again " * 400,
    "x" * 20_000,
]

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "id row word words tokens ids size hash profile node vector language pii secrets judgement host path rule score "
    "held_out n_tokens component_id n_links kept start spans draw"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by random words."""
    rng, tokens = random.Random(seed), text.split()
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(num_edits, seed + 10**6)
    ):
        tokens[index] = word
    return " ".join(tokens)


def documents(spark, texts: list, ids=None, partitions: int = 3):
    """Create a ``doc_id, text`` DataFrame. Ids are sequential from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def write_tables(
    folder: Path, extra_columns: list[str] = (), **tables: list[tuple]
) -> str:
    """Write the four corpus tables as Parquet, adding any ``extra_columns``. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) | dict.fromkeys(extra_columns, "extra")
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(extra_columns, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
