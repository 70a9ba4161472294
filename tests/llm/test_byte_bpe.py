"""Test the regex-free BPE encoder against the split regex and the tiktoken library."""

from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_rows_match, collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import pair_merging, queries
from yearfit.llm.batches import to_byte_buffers
from yearfit.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts
from yearfit.llm.piece_cache import PieceCache
from yearfit.llm.pretokenize import class_table, piece_offsets
from yearfit.llm.tables import vocabulary_path

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("'''   \n\u00a0strevmldA1½!é😀\x1c"), max_size=30
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(vocabulary_path(queries.BYTE_BPE_RANKS))


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_pretokenization_matches_split_regex(texts):
    data, offsets = to_byte_buffers(pa.array(texts, pa.string()))
    boundaries = piece_offsets(data, offsets, class_table())
    pieces = [
        data[start:stop].tobytes().decode() for start, stop in pairwise(boundaries)
    ]
    assert pieces == [
        piece
        for text in texts
        for piece in regex.findall(brute_force.SPLIT_PATTERN, text)
    ]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(brute_force.byte_bpe().encode_ordinary, texts))
    assert codec.decode(ids)[0].to_pylist() == [text.encode() for text in texts]


def test_encodes_pieces_below_and_above_max_row_width(codec):
    letters = made_up.random_text(30, 0).replace(" ", "")
    lengths = range(1, 2 * pair_merging.MAX_ROW_WIDTH)
    texts = [
        source[:length]
        for source in (letters, "a" * 99, "-=" * 50, "é" * 99)
        for length in lengths
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(brute_force.byte_bpe().encode_ordinary, texts)
    )


def test_alternate_vocabulary_matches_tiktoken():
    vocab_name = "byte_bpe_multi_50k.tiktoken"
    texts = made_up.EDGE_CASE_TEXTS[1:]
    codec = BytePairCodec.load(vocabulary_path(vocab_name))
    expected = list(map(brute_force.byte_bpe(vocab_name).encode_ordinary, texts))
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_columns_round_trip_with_offsets(spark, codec):
    texts = [*made_up.EDGE_CASE_TEXTS, "long text, " * 300_000]
    reference = brute_force.byte_bpe()
    encoded_df = encode_texts(made_up.documents(spark, texts), codec).select(
        "doc_id", "tokens.*"
    )
    for doc_id, ids, offsets, decoded in collect_rows(decode_ids(encoded_df, codec)):
        assert (
            ids == reference.encode_ordinary(texts[doc_id] or "")
            and decoded == (texts[doc_id] or "").encode()
        )
        assert (
            offsets
            == list(
                accumulate(map(len, reference.decode_tokens_bytes(ids)), initial=0)
            )[:-1]
        )
    assert (
        decode_ids(
            spark.range(1).withColumn("ids", lit(None).cast("array<int>")), codec
        )
        .first()
        .decoded
        == b""
    )


@pytest.mark.parametrize("ids", [[-1], [50_256], [1, None]])
def test_decode_rejects_unknown_ids(codec, ids):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(pa.array([ids]))


@pytest.mark.parametrize("slot_bits", [1, 16])
def test_cache_is_exact_and_recomputes_only_uncacheable_pieces(slot_bits):
    def fake_encode(pieces):
        encode_calls.append(pieces := pieces.to_pylist())
        return [byte for piece in pieces for byte in piece.strip()], [
            len(piece.strip()) for piece in pieces
        ]

    encode_calls = []
    cache = PieceCache(256, slot_bits)
    cacheable = [b"", b"\0", b"a", b"a\0", b"b" * 12, b" " * 22 + b"c"]
    too_long = [b"b" * 13, b" " * 23 + b"c", b" " * 23 + b"d"]
    for pieces in (cacheable + too_long, too_long + cacheable):
        ids, offsets = cache.ids(pa.array(pieces * 2), fake_encode)
        encoded = [ids[start:stop].tobytes() for start, stop in pairwise(offsets)]
        assert encoded == [piece.strip() for piece in pieces] * 2
    assert encode_calls[1] == too_long or slot_bits == 1


def test_sample_documents_match_tiktoken(spark, sample_dir):
    def expected_row(row):
        ids = brute_force.byte_bpe().encode_ordinary(row["text"])
        return (
            row["doc_id"],
            len(ids),
            brute_force.sha256(" ".join(map(str, ids))),
            brute_force.sha256(row["text"]),
        )

    assert_rows_match(
        queries.byte_bpe_digests(spark, sample_dir),
        list(map(expected_row, made_up.read_rows(sample_dir))),
    )
