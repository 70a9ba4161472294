"""Test secret rules against reference regexes, and the Markov models on unseen tokens. All secrets here are synthetic."""

import base64
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_match, collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import queries, secret_scan
from yearfit.llm.tables import read_corpus_table

FRAGMENTS = [*"\"' =:.é😀x", "Token", "API_KEY=", "passwd: ", "toKen=", "ſecret="]
FRAGMENTS += ["AKIA", "ABC1234", "deadbeef", "0123456"]
IDENTIFIERS = [
    "getElementsByClassName",
    "NullPointerException",
    "maximum_retry_interval_seconds",
    "internationalization",
    "src/main/resources/templates",
    "DEFAULT_CONNECTION_TIMEOUT",
    "content-security-policy",
    "counterrevolutionaries",
    "release_notes_2024_final",
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return secret_scan.train_secret_model(
        secret_scan.generate_bootstrap_samples(read_corpus_table(spark, sample_dir))
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_rules_match_reference_regexes(model, texts):
    detected = [
        [span[:3] for span in spans if span.by_rule]
        for spans in model.spans(pa.array(texts))
    ]
    assert detected == list(map(brute_force.secret_rule_spans, texts))


@pytest.mark.parametrize(
    "spell",
    [base64.b16encode, base64.b32encode, base64.b64encode, base64.urlsafe_b64encode],
)
def test_detects_unseen_keys(model, spell):
    rng = random.Random(5)
    keys = [spell(rng.randbytes(15)).decode() for _ in range(300)]
    detected = model.spans(pa.array([f"é {key}." for key in keys]))
    assert (
        sum(
            [span[:3] for span in spans] == [("random", 2, 2 + len(key))]
            for key, spans in zip(keys, detected)
        )
        >= 294
    )


def test_detects_key_after_path_prefix(model):
    # These keys are synthetic.
    rng = random.Random(5)
    path = "é com/services/notification/channel/"
    keys = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=20))
        for _ in range(300)
    ]
    without_path, with_path = (
        model.spans(pa.array([prefix + key for key in keys])) for prefix in ("", path)
    )
    detected = [
        spans
        for spans, baseline_spans in zip(with_path, without_path)
        if baseline_spans
    ]
    assert len(detected) >= 270
    assert all(
        len(spans) == 1 and spans[0].start in (2, len(path)) for spans in detected
    )
    assert {spans[0].end for spans in detected} == {len(path) + 20}


def test_plain_words_from_all_documents_become_negative_samples(spark):
    words = {f"word{suffix}" for suffix in made_up.words(3000, 0)}
    samples_df = secret_scan.generate_bootstrap_samples(
        made_up.documents(spark, sorted(words)), size=10
    )
    assert {(word, False) for word in words} <= set(
        collect_rows(samples_df.filter("weight > 0").drop("weight"))
    )
    assert (
        25
        <= sum(
            weight for token, _, weight in collect_rows(samples_df) if token in words
        )
        <= 50
    )


def test_unseen_identifiers_are_not_flagged(model):
    assert model.spans(pa.array(IDENTIFIERS)) == [[]] * len(IDENTIFIERS)


def test_ignores_edge_case_texts_and_detects_secret_at_end_of_long_text(spark, model):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "-" * 80,
        "é " * 2_000_000 + "password=correct.horse.battery",
    ]
    result_df = secret_scan.find_secrets(
        made_up.documents(spark, texts), model
    ).selectExpr("doc_id", "inline(secrets)")
    assert_rows_match(
        result_df, [(len(texts) - 1, "assign", 4_000_000, 4_000_030, None, True)]
    )


def test_sample_documents_match_reference_spans(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in made_up.read_rows(sample_dir)}
    rows = collect_rows(queries.secrets(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *summary, serialized_spans in rows:
        reference_spans = brute_force.secret_rule_spans(texts[doc_id])
        assert tuple(summary) == brute_force.summarize_spans(
            reference_spans, secret_scan.RULE_KINDS
        )
        assert serialized_spans == ",".join(
            ":".join(map(str, span)) for span in reference_spans
        )


def test_training_rejects_single_class_samples(spark):
    samples_df = spark.createDataFrame(
        [("word", False), (None, True), ("x", None)], "token string, is_secret boolean"
    )
    with pytest.raises(ValueError, match="secrets and ordinary"):
        secret_scan.train_secret_model(samples_df)
