"""Test PII rules against reference regexes, and the boosted trees on held-out examples. All PII here is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_match, collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import boosting, pii, queries
from yearfit.llm.pii_candidates import KINDS, rule_spans
from yearfit.llm.pii_examples import generate_training_examples

FRAGMENTS = [
    *"a_%+-@.() é0",
    "12",
    "255",
    "256",
    "007",
    "1.2.3",
    "@b.c",
    "+1 ",
    "4111111111111111",
    "5555 4444 ",
]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train_pii_detector(generate_training_examples(spark))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    assert [span[:3] for span in rule_spans(text)] == brute_force.pii_rule_spans(text)


def test_held_out_precision_and_recall(spark, detector):
    texts, labels = zip(*collect_rows(generate_training_examples(spark, seed=1)))
    expected = {
        (row, *span.values()) for row, spans in enumerate(labels) for span in spans
    }
    detected = {
        (row, *span[:3]): span
        for row, spans in enumerate(detector.spans(pa.array(texts)))
        for span in spans
    }
    model_only = {key for key, span in detected.items() if not span.by_rule}
    assert (
        len(expected & detected.keys())
        >= 0.95 * len(expected)
        > 2 * len(expected & detected.keys() - model_only)
    )
    assert len(model_only & expected) >= 0.95 * len(model_only)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("é😀 write to jo.doe@mail.example.com.", "é😀 write to [EMAIL]."),
        ("or jo [at] example [dot] org today", "or [EMAIL] today"),
        ("ring (415) 555-0132 or +1 (202) 555-0101", "ring [PHONE] or [PHONE]"),
        ("phone: 4155550132", "phone: [PHONE]"),
        ("from 2001:db8::8a2e:370:7334 and 192.0.2.7", "from [IP] and [IP]"),
        ("mistyped 4111111111111112 4222222222222221!", "mistyped [CARD] [CARD]!"),
        ("tracking number 4111111111111112", None),
        ("invoice 4155550132", None),
        ("on 2024-03-15 10:22:07 some 1 250 000 came", None),
        ("isbn 978-3-16-148410-1", None),
    ],
)
def test_redaction_depends_on_format_and_context(detector, text, redacted):
    assert detector.redacted(pa.array([text])) == [redacted]


def test_preserves_edge_case_and_adversarial_texts_and_redacts_end_of_long_text(
    spark, detector
):
    clean_texts = [
        *made_up.EDGE_CASE_TEXTS,
        "7" * 300_000,
        "a" * 300_000 + "@",
        "@" * 50_000,
        "+1" + "(" * 100_000,
    ]
    long_text = made_up.random_text(100_000, 1)
    redacted_df = pii.redact_pii(
        made_up.documents(spark, [*clean_texts, f"{long_text} 10.0.0.1@x.example"]),
        detector,
    )
    assert_rows_match(
        redacted_df, list(enumerate([*clean_texts, f"{long_text} [EMAIL]"]))
    )


def test_sample_documents_include_all_reference_spans(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in made_up.read_rows(sample_dir)}
    rows = collect_rows(queries.personal_data(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *summary, serialized_spans in rows:
        reference_spans = brute_force.pii_rule_spans(texts[doc_id])
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in (
                s.split(":") for s in serialized_spans.split(",") if s
            )
        ]
        assert tuple(summary) == brute_force.summarize_spans(
            reference_spans, KINDS
        ) and set(reference_spans) <= set(spans)
        model_only = [
            texts[doc_id][start:end]
            for _, start, end in set(spans) - set(reference_spans)
        ]
        assert all(sum(map(str.isdigit, value)) >= 10 for value in model_only)


def test_trees_learn_feature_interaction_and_probabilities_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, boosting.NUM_BINS, (8000, 3))
    true_probs = np.where((features[:, 0] > 9) ^ (features[:, 1] > 20), 0.9, 0.2)
    labels = rng.random(8000) < true_probs
    margins = boosting.BoostedTrees.fit(
        features[:4000], labels[:4000], trees=15, depth=3
    ).margins(features[4000:])
    calibrated = boosting.sigmoid(
        np.polyval(boosting.fit_platt(margins, labels[4000:]), margins)
    )
    assert np.abs(calibrated - true_probs[4000:]).mean() < 0.04


def test_training_rejects_too_few_examples(spark):
    with pytest.raises(ValueError, match="too few examples"):
        pii.train_pii_detector(generate_training_examples(spark, size=0))
