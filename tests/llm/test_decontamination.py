"""Test SimHash decontamination against a brute-force comparison of every window with every benchmark item."""

import random
import re

import pytest
import regex
from pyspark.sql.functions import transform, xxhash64

from tests.compare import assert_rows_match, collect_rows
from tests.llm import made_up
from yearfit.llm import decontamination, queries
from yearfit.llm.decontamination import find_leaks, with_simhash


def make_shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def weight(shingles):
    return sum(min(len("".join(shingle)), 127) for shingle in shingles)


def brute_force_leaks(texts: dict, items: dict) -> dict:
    """Return the maximum weighted Jaccard similarity per (document, item) pair, keeping pairs that reach 0.8."""
    leaks = {}
    shingles_by_item = {item_id: make_shingles(item) for item_id, item in items.items()}
    for doc_id, text in texts.items():
        doc_shingles = set(sequence := make_shingles(text))
        for item_id, item in shingles_by_item.items():
            if not doc_shingles.isdisjoint(item):
                windows = (
                    set(sequence[i : i + len(item)])
                    for i in range(max(len(sequence) - len(item), 0) + 1)
                )
                leaks[doc_id, item_id] = max(
                    weight(w & set(item)) / weight(w | set(item)) for w in windows
                )
    return {pair: similarity for pair, similarity in leaks.items() if similarity >= 0.8}


def run(spark, texts, items, **options):
    benchmark_df = made_up.documents(spark, items).toDF("item_id", "text")
    return find_leaks(made_up.documents(spark, texts), benchmark_df, **options)


@pytest.fixture(scope="module")
def planted():
    """Return (texts, items), with items inserted verbatim, reformatted, edited or truncated at a text's start, middle or end."""
    rng = random.Random(0)
    items = [
        made_up.random_text(length, length) for length in (5, 6, 14, 37, 38, 60, 150)
    ]
    texts = []
    for seed in range(240):
        item = rng.choice(items)
        truncated = " ".join(item.split()[rng.randrange(8) :])
        reformatted = item.upper().replace(" ", ",\n")
        passage = rng.choice(
            [
                item,
                reformatted,
                made_up.replace_random_words(item, 1 + seed % 3, seed),
                truncated,
            ]
        )
        prefix = made_up.random_text(rng.choice([0, 2, 90]), 1000 + seed)
        texts.append(
            " ".join([prefix, passage, made_up.random_text(seed % 3 * 20, 2000 + seed)])
        )
    return [*texts, f"{items[2]} {items[3]} {items[2]}", *made_up.EDGE_CASE_TEXTS], [
        *items,
        items[3],
        None,
        "",
        "too short",
    ]


@pytest.mark.parametrize("broadcast", [decontamination.MAX_BROADCAST_VALUES, 0])
def test_large_hamming_radius_matches_brute_force(
    spark, planted, monkeypatch, broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_VALUES", broadcast)
    expected = brute_force_leaks(*(dict(enumerate(texts)) for texts in planted))
    result_df = run(spark, *planted, radius=29).select(
        "doc_id", "item_id", "similarity"
    )
    assert_rows_match(
        result_df, [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_blocking_finds_all_matches_within_hamming_radius(spark, planted):
    wide_matches, narrow_matches = (
        set(collect_rows(run(spark, *planted, radius=radius))) for radius in (29, 7)
    )
    assert {row for row in wide_matches if row[3] <= 7} <= narrow_matches
    assert (
        max(row[3] for row in narrow_matches)
        == 7
        < max(row[3] for row in wide_matches)
        <= 17
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in made_up.read_rows(sample_dir)}
    items = {
        row["item_id"]: row["text"]
        for row in made_up.read_rows(sample_dir, "benchmark")
    }
    result_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "item_id", "similarity"
    )
    assert_rows_match(
        result_df,
        [
            (*pair, similarity)
            for pair, similarity in brute_force_leaks(texts, items).items()
        ],
    )


def test_handles_long_texts_and_long_items(spark):
    short_item = made_up.random_text(20, 1)
    long_item_words = made_up.words(1000, 2)
    texts = [
        f"{made_up.random_text(50_000, 3)} {short_item}",
        " ".join(long_item_words[700:]),
        " ".join(long_item_words[:100]),
    ]
    assert_rows_match(
        run(spark, texts, [short_item, " ".join(long_item_words)]),
        [(0, 0, 1.0, 0, 50_000, 20), (1, 1, 1.0, 0, 47, 253)],
    )


def test_short_item_is_treated_as_single_shingle(spark):
    texts = [
        "It is the Treaty of Ghent, I think.",
        "the treaty signed in ghent",
        "of treaty",
        "?",
    ]
    expected = [
        (0, 0, 1.0, 0, 2, 4),
        (0, 1, 1.0, 0, 5, 1),
        (1, 1, 1.0, 0, 4, 1),
        (1, 2, 1.0, 0, 0, 5),
    ]
    assert_rows_match(
        run(spark, texts, ["the treaty of Ghent", "Ghent", texts[1], "?"]), expected
    )


def test_scripts_without_spaces_are_split_into_characters(spark):
    # These benchmark items are synthetic.
    items = ["下列哪座城市最大", "コーヒーは何色ですか", "แมวกินอะไร"]
    texts = [
        f"请问{items[0]}呢",
        f"q1この{items[1]}と",
        f"ถาม{items[2]}นะ",
        "哪座城市下雨",
    ]
    assert_rows_match(
        run(spark, texts, items),
        [(0, 0, 1.0, 0, 2, 8), (1, 1, 1.0, 0, 3, 10), (2, 2, 1.0, 0, 3, 9)],
    )


def test_duplicate_passage_is_searched_once_and_reported_per_document(
    spark, monkeypatch
):
    item = made_up.random_text(14, 1)
    region_counts = []
    original_windows = decontamination._windows
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: region_counts.append(args[0].count()) or original_windows(*args),
    )
    passage = f"{made_up.random_text(30, 2)} {item} {made_up.random_text(30, 3)}"
    texts = [
        f"{made_up.random_text(10 * (n % 5), 100 + n)} {passage}" for n in range(200)
    ]
    assert_rows_match(
        run(spark, texts, [item]),
        [(n, 0, 1.0, 0, 30 + 10 * (n % 5), 14) for n in range(200)],
    )
    assert region_counts == [1]


def test_windows_are_partitioned_by_region_and_never_shuffled(spark, monkeypatch):
    item = made_up.random_text(14, 1)
    plans = []
    original_best_windows = decontamination._best_windows

    def record_plan(*args):
        best_df = original_best_windows(*args)
        plans.append(best_df._jdf.queryExecution().executedPlan().toString())
        return best_df

    monkeypatch.setattr(decontamination, "_best_windows", record_plan)
    monkeypatch.setattr(decontamination, "TASK_SHINGLES", 500)
    texts = [f"{made_up.random_text(n, 100 + n)} {item}" for n in range(20)]
    assert_rows_match(
        run(spark, texts, [item]), [(n, 0, 1.0, 0, n, 14) for n in range(20)]
    )
    [(partition_key, n_partitions)] = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*?(\d+)\)", plans[0]
    )
    assert partition_key == "region" and int(n_partitions) > 4


def test_packed_counter_simhash_matches_reference_without_python_udfs(spark):
    rng = random.Random(1)
    shingle_lists = [
        [rng.getrandbits(63) | 1 for _ in range(n)] for n in (1, 2, 3, 50)
    ] + [[127] * 256, [127, 255]]
    shingles_df = spark.createDataFrame(
        [(values,) for values in shingle_lists], "shingles array<bigint>"
    )
    result_df = with_simhash(shingles_df).select(
        "shingles", transform("shingles", lambda c: xxhash64(c)), "fingerprint"
    )
    for values, hashes, fingerprint in result_df.collect():
        weights = [code & 127 for code in values]
        bit_sums = [
            sum(w if h >> bit & 1 else -w for w, h in zip(weights, hashes))
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            2**bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0
        )
    assert not re.search(
        "EvalPython|InArrow|InPandas",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
