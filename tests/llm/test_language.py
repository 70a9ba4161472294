"""Test code lengths against a byte-by-byte PPM reference, and language ID accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_match, collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import language, queries

TRAINING_ROWS = [
    ("the cat sat on the mat, and then the other", "en"),
    ("der Bär aß über die Straße hinweg", "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, ("unlabelled", None), (None, "xx"), ("", "yy")]
    return language.train_language_model(
        spark.createDataFrame(rows, "text string, lang string"), order=3
    )


def reference_code_length(train_text: str, text: str, order: int) -> float:
    def iter_ngrams(data: str):
        padded = b"\xff" * order + data.encode()
        return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))

    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in iter_ngrams(train_text):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in iter_ngrams(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("slab", [2**20, 37])
def test_code_lengths_match_reference(model, monkeypatch, slab):
    monkeypatch.setattr(language, "_SLAB", slab)
    texts = [
        "the",
        "t",
        "",
        "other cats sat",
        "die Bären",
        *(text[:300] for text in made_up.EDGE_CASE_TEXTS[1:]),
    ]
    expected = [
        [
            reference_code_length(train_text, text, 3)
            for train_text, _ in TRAINING_ROWS[::-1]
        ]
        for text in texts
    ]
    assert model.languages == ("de", "en")
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"zhe", b"zzz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-model.trees[1].bits(ngrams)).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in made_up.read_rows(sample_dir)}
    rows = collect_rows(queries.languages(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, brute_force.fold(doc_id, 4) == 2) for doc_id in sorted(labels)
    ]
    assert np.mean([labels[row[0]] == row[2] for row in rows if row[1]]) >= 0.98
    assert all(0.25 <= row[3] <= 1 for row in rows)


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    texts = [
        None,
        "",
        "12 !? 😀",
        "the mat",
        "the cat " * 500 + "die Straße " * 200_000,
        "日本語のテキスト",
    ]
    docs = made_up.documents(spark, texts)
    predictions_df = language.identify_language(docs, model)
    result_df = predictions_df.filter("doc_id < 5").select(
        "doc_id", "language.lang", "language.score"
    )
    assert_rows_match(
        result_df,
        [
            (0, "und", 0.0),
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "en", 1.0),
            (4, "de", 1.0),
        ],
        rtol=1e-4,
    )
    assert_rows_match(
        language.filter_identified(docs, model).select("doc_id"), [(3,), (4,)]
    )


def test_tie_breaking_with_sample_size_smaller_than_any_text(spark):
    train_df = spark.createDataFrame(
        [("same text", "b"), ("same text", "a")], "text string, lang string"
    )
    prediction = (
        language.train_language_model(train_df, sample_bytes=1)
        .guess(pa.array(["same"]))[0]
        .as_py()
    )
    assert (prediction["lang"], prediction["score"]) == ("a", 0.5)
