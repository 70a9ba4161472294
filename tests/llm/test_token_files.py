"""Test Simple-8b against a word-by-word reference encoder, and lossless round trips through token files."""

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_match, collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import queries, simple8b
from yearfit.llm.tables import vocabulary_path
from yearfit.llm.text_encoder import TextEncoder
from yearfit.llm.token_files import Shard, read_token_files, write_token_files

INT_LIST_STRATEGY = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=40)
)
EXTREME_INT_LIST_STRATEGY = st.sampled_from([[0] * 250, [1, 0] * 70, [2**64 - 1]])
FRAGMENTS = [
    *" \n\u00a0.,!'sIJÉßÿ×Σ7\u0307\u030c",
    "Word",
    "word",
    " ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        Path(vocabulary_path(queries.WORD_BPE_TOKENIZER)).read_text(encoding="utf-8")
    )


def greedy_pack_words(values: list[int]) -> list[int]:
    words = []
    while values:
        if values[0] >= 2**60:
            words += [values[0] >> 60, 15 << 60 | values[0] % 2**60]
            values = values[1:]
            continue
        selectors = list(
            enumerate(
                zip(
                    simple8b.SELECTOR_COUNTS.tolist(),
                    simple8b.SELECTOR_BIT_WIDTHS.tolist(),
                )
            )
        )[1:]
        candidates = (
            (s, n, bits)
            for s, (n, bits) in selectors
            if n <= len(values) and max(values[:n]) < 2**bits
        )
        selector, n, bits = next(candidates)
        words.append(
            selector << 60
            | sum(value << slot * bits for slot, value in enumerate(values[:n]))
        )
        values = values[n:]
    return words


@settings(max_examples=200, deadline=None)
@given(
    st.lists(INT_LIST_STRATEGY | EXTREME_INT_LIST_STRATEGY, max_size=6),
    st.sampled_from([1, 7, 130, 1024]),
)
def test_blocks_are_packed_greedily_and_independently(runs, block_size):
    values = [value for run in runs for value in run]
    words, block_offsets = simple8b.encode(np.array(values, np.uint64), block_size)
    assert simple8b.decode(words).tolist() == values
    for block_index, block_words in enumerate(np.split(words, block_offsets)[1:]):
        assert block_words.tolist() == greedy_pack_words(
            values[block_index * block_size :][:block_size]
        )


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_tokenization(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.goes_by_words
    assert [
        [*ids[start:stop], 1] for start, stop in pairwise(offsets)
    ] == brute_force.tokenize_texts(texts)


def test_extreme_doc_ids_are_sorted_across_range_partitions(spark, tmp_path):
    ids = [None, -(2**63), *range(-300, 0), *range(2**62, 2**62 + 300), 2**63 - 1]
    docs = made_up.documents(spark, [""] * len(ids), ids)
    path = f"{tmp_path}/tokens"
    assert (
        write_token_files(
            docs, path, vocabulary_path(queries.WORD_BPE_TOKENIZER), end_id=1
        ).count()
        == 4
    )
    assert_rows_match(
        read_token_files(spark, path).select("start", "doc_id"), list(enumerate(ids))
    )


@pytest.mark.parametrize("tokenizer", [queries.WORD_BPE_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, settings, tokenizer):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    texts = ["no id", "a repeat", "a repeat", "same id", *made_up.EDGE_CASE_TEXTS]
    texts += [made_up.random_text(300, seed) for seed in range(30)]
    ids = [None, -5, -5, -5, *range(len(texts) - 4)]
    path = f"{tmp_path}/my tokens"
    docs = made_up.documents(spark, texts, ids)
    manifest_df = write_token_files(
        docs, path, vocabulary_path(tokenizer), end_id=1, shard_tokens=2000
    )
    assert manifest_df.count() > 4
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "my tokens" / "shards" / "0000000-00000-lost.s8b").write_bytes(
        b"half a file"
    )
    token_lists = brute_force.tokenize_texts(texts, tokenizer)
    expected = list(
        zip(
            ids,
            accumulate(map(len, token_lists), initial=0),
            map(len, token_lists),
            token_lists,
        )
    )
    assert (
        sorted(collect_rows(read_token_files(spark, path)), key=lambda row: row[1])
        == expected
    )


def test_sample_document_checksums_and_random_access(spark, sample_dir, tmp_path):
    rows = sorted(made_up.read_rows(sample_dir), key=lambda row: row["doc_id"])
    token_lists = brute_force.tokenize_texts([row["text"] for row in rows])
    offsets = accumulate(map(len, token_lists), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_lists)
    expected = list(
        zip((row["doc_id"] for row in rows), offsets, map(len, token_lists), checksums)
    )
    assert_rows_match(
        queries.token_file_checksums(spark, sample_dir, f"{tmp_path}/out"), expected
    )

    shard_files = sorted((tmp_path / "out" / "shards").iterdir())
    all_tokens = np.concatenate(token_lists)
    assert sum(file.stat().st_size for file in shard_files) < 2.6 * len(all_tokens)
    with pa.OSFile(str(shard_files[0])) as file:
        for start, stop in [(0, 1), (1023, 1025), (1024, 2048), (5000, 9000)]:
            assert np.array_equal(
                Shard.open(file).tokens(start, stop), all_tokens[start:stop]
            )
    with pytest.raises(ValueError, match="cut short"):
        Shard.open(pa.BufferReader(shard_files[0].read_bytes()[:-1]))
