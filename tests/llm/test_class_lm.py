"""Test the class bigram model against a token-by-token reference implementation."""

import math
import random
from collections import Counter
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_rows_match, collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import class_lm, exchange, queries, queries_sql
from yearfit.llm.class_lm import (
    MIN_FREQUENT_WORD_COUNT,
    score_documents,
    train_class_model,
)

WORDS_BY_ROLE = [
    ["a", "the", "some"],
    ["cat", "dog", "bird", "fish"],
    ["sees", "eats", "likes"],
]


def make_sentences(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        " ".join(
            rng.choice(WORDS_BY_ROLE[pos % 3]) for pos in range(rng.choice([5, 8, 11]))
        )
        for _ in range(count)
    ]


def lookup_units(model, words) -> list[int]:
    tail_lookup = tail_units(model.tail)
    head_units = model.lexicon.look_up(pa.array(words, pa.string()))[1].tolist()
    return [tail_lookup.get(word, unit) for word, unit in zip(words, head_units)]


@cache
def tail_units(tail) -> dict[str, int]:
    return dict(tail.select("word", "unit").collect())


def lookup_classes(model, words) -> list[int]:
    return model.classes[lookup_units(model, words)].tolist()


def measure_bytes_written(spark, action) -> int:
    def total_bytes_written() -> int:
        return sum(
            stats.getBytesWritten()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    before = total_bytes_written()
    action()
    return total_bytes_written() - before


@pytest.mark.parametrize("head_words", [100, 2**18])
def test_each_frequent_word_is_clustered_by_its_own_context(spark, head_words):
    words = [f"{n}ing" for n in range(7000)] + ["x" * 100 + "ing"]
    rng = random.Random(0)
    templates = [rng.choice(["the {} is", "we {} it"]) for _ in words]
    texts = [
        " ".join([template.format(word)] * MIN_FREQUENT_WORD_COUNT)
        for template, word in zip(templates, words)
    ]
    docs = made_up.documents(
        spark, [*texts, "seldoming " * (MIN_FREQUENT_WORD_COUNT - 1)]
    )
    model = train_class_model(docs, n_classes=16, head_words=head_words)
    *units, rare_unit, unseen_unit = lookup_units(
        model, [*words, "seldoming", "nevering"]
    )
    assert len({*units, rare_unit}) == len(words) + 1 and rare_unit == unseen_unit
    assert len(set(zip(lookup_classes(model, words), templates))) == len(
        set(lookup_classes(model, words))
    )


def test_exchange_clustering_recovers_parts_of_speech(spark):
    model = train_class_model(
        made_up.documents(spark, make_sentences(200)), n_classes=4
    )
    assert sorted(
        tuple(set(lookup_classes(model, words))) for words in WORDS_BY_ROLE
    ) == [(1,), (2,), (3,)]


def test_best_class_maximizes_log_likelihood():
    rng = np.random.default_rng(0)
    sequence = np.append(rng.zipf(1.3, 3000) % 12, 0)
    counts = np.zeros((12, 12))
    np.add.at(counts, (np.roll(sequence, 1), sequence), 1)
    membership = np.eye(4)[np.append(0, rng.integers(1, 4, 11))]
    for unit in range(1, 12):
        others = membership * (np.arange(12) != unit)[:, None]
        candidates = [
            others + np.outer(np.arange(12) == unit, np.arange(4) == target)
            for target in (1, 2, 3)
        ]
        expected = 1 + np.argmax(
            [
                exchange.log_likelihood(candidate.T @ counts @ candidate)
                for candidate in candidates
            ]
        )
        context_counts = counts[unit] @ others, counts[:, unit] @ others
        assert (
            exchange._best_class(
                others.T @ counts @ others, *context_counts, counts[unit, unit], 1
            )
            == expected
        )


@pytest.mark.parametrize("head_words", [8, 2**18])
def test_scores_match_reference_implementation(spark, head_words):
    train_texts = [
        *make_sentences(60),
        *made_up.EDGE_CASE_TEXTS,
        made_up.random_text(500, 1),
        made_up.random_text(40, 1),
    ]
    eval_texts = [
        *train_texts,
        "the unseen cat sees",
        made_up.random_text(30_000, 1),
        "the dog",
        "the dog",
        "no id",
    ]
    ids = [*range(len(eval_texts) - 2), len(eval_texts) - 3, None]
    model = train_class_model(
        made_up.documents(spark, train_texts), 6, 1, 16, head_words
    )

    def tokenize(text):
        words = [word.decode() for word in brute_force.words_of(text)] + [""]
        return words, lookup_classes(model, words)

    counts = Counter()
    bigrams = Counter()
    word_class = {}
    for words, classes in map(tokenize, train_texts):
        counts.update(words)
        bigrams.update(pairwise([0, *classes]))
        word_class.update(zip(words, classes))
    transition_totals = [sum(bigrams[a, b] + 0.5 for b in range(6)) for a in range(6)]
    emission_totals = [
        sum(counts[word] + 0.5 for word in counts if word_class[word] == c)
        + 0.5 * (c > 0)
        for c in range(6)
    ]

    def expected_row(doc_id, text):
        words, classes = tokenize(text)
        total = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(math.log10((counts[word] + 0.5) / total) for word in words)
        transitions = zip(words, pairwise([0, *classes]))
        probs = (
            (bigrams[a, b] + 0.5)
            / transition_totals[a]
            * (counts[w] + 0.5)
            / emission_totals[b]
            for w, (a, b) in transitions
        )
        score = sum(map(math.log10, probs))
        return (
            doc_id,
            len(words),
            sum(word in counts for word in words),
            base_score,
            score,
            10 ** (-score / len(words)),
        )

    assert_rows_match(
        score_documents(made_up.documents(spark, eval_texts, ids), model),
        list(map(expected_row, ids, eval_texts)),
    )


def test_sample_documents_match_sql_and_classes_improve_held_out_scores(
    spark, sample_dir
):
    result_df = queries.language_model_scores(spark, sample_dir)
    held_out = result_df.where("held_out").toPandas()
    ids = sorted(
        row["doc_id"]
        for row in made_up.read_rows(sample_dir)
        if brute_force.fold(row["doc_id"], 5) == 1
    )
    assert sorted(held_out.doc_id) == ids
    assert held_out.score.sum() > 0.97 * held_out.base_score.sum()
    sql = f"WITH held_out AS (SELECT unnest({ids}) AS doc_id) FROM ({queries_sql.UNIGRAM_SCORES})"
    assert_matches_sql(
        result_df.drop("held_out", "score", "perplexity"), sql, sample_dir
    )


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = train_class_model(made_up.documents(spark, []))
    scores_df = score_documents(made_up.documents(spark, ["a b", None]), model).drop(
        "score", "perplexity"
    )
    assert_rows_match(scores_df, [(0, 3, 0, 0.0), (1, 1, 0, 0.0)])


@pytest.mark.parametrize("step", ["training", "scoring"])
def test_head_vocabulary_tokens_are_not_materialized(spark, step):
    rng = random.Random(0)
    common_words = [f"w{n}" for n in range(16)]
    texts = [
        " ".join([*rng.choices(common_words, k=20_000), "outsider"])
        for _ in range(MIN_FREQUENT_WORD_COUNT)
    ]
    docs = made_up.documents(spark, texts)
    train = partial(
        train_class_model, docs, n_classes=4, passes=0, head_words=1 + len(common_words)
    )
    action = train if step == "training" else partial(score_documents, docs, train())
    # Writing the tokens would take at least half a byte each, regardless of encoding.
    assert 0 < measure_bytes_written(spark, action) < 0.1 * 20_000 * len(texts)


def test_single_frequent_tail_word_does_not_add_rare_words_to_join(spark):
    docs = made_up.documents(
        spark, [f"#1 #1 #2 {made_up.random_text(4000, seed)}" for seed in range(50)]
    )
    train = partial(train_class_model, docs, n_classes=4, passes=0, ending_units=4)
    n_frequent = train().lexicon.own_units
    head_only_bytes, with_tail_bytes = (
        measure_bytes_written(spark, partial(train, head_words=size))
        for size in (n_frequent, n_frequent - 1)
    )
    assert with_tail_bytes < 1.1 * head_only_bytes


@pytest.mark.parametrize(
    ("head_words", "sieve_cells"), [(1, 2**20), (12, 2**20), (12, 1)]
)
def test_head_and_prefilter_sizes_do_not_affect_counts_or_scores(
    spark, monkeypatch, head_words, sieve_cells
):
    rng = random.Random(0)
    words = [f"{n}é語" for n in range(400)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        *(" ".join(rng.choices(words, weights, k=n % 40)) for n in range(400)),
        *made_up.EDGE_CASE_TEXTS,
    ]
    train_df = made_up.documents(spark, texts[50:])
    eval_df = made_up.documents(spark, [*texts, "new 0é語 new new"])
    head_only_model = train_class_model(train_df, n_classes=32, passes=0)
    monkeypatch.setattr(class_lm, "_MAX_SIEVE_CELLS", sieve_cells)
    split_model = train_class_model(
        train_df, n_classes=32, passes=0, head_words=head_words
    )
    assert split_model.tail.count() > 30 and not head_only_model.tail.count()
    assert split_model.n_tokens == head_only_model.n_tokens and np.array_equal(
        split_model.steps, head_only_model.steps
    )
    assert_rows_match(
        score_documents(eval_df, split_model),
        collect_rows(score_documents(eval_df, head_only_model)),
    )
