"""Compute each document's word shingles and keep those that occur in more than one document.

Most shingles are unique to one document, so they count towards its set size but never towards an intersection.
Finding the shared ones takes a single shuffle of eight bytes per shingle; the texts are never shuffled.

1. Each chunk of documents hash-partitions its distinct shingles and their counts into *buckets*.
2. Each bucket sums the counts and responds with a *token* for each shared shingle.
3. The responses are joined with the *chunk index* (the ``roster`` column), which maps them back to documents,
   to produce one row per document.

Values are packed into arrays to reduce Spark's per-row overhead. Counts are pre-aggregated per chunk, so even a
shingle found in a third of all documents sends only one entry per chunk. Shingles are identified by at least
46 bits of a 64-bit hash.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from yearfit.llm.batches import (
    CHUNK_BYTES,
    BatchIterator,
    BatchColumns,
    list_array,
    flatten_lists,
    map_batches,
    map_groups,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    split_words,
    iter_text_chunks,
)

# Target bytes of text per bucket, so per-bucket memory does not grow with the corpus.
BUCKET_BYTES = 2 * 2**20
_MIN_BUCKETS = 64

# An entry's low bits hold an owner id, which is a position in the chunk index. In a request the high bits hold part
# of the shingle hash; in a response they hold the shingle's log-scaled frequency and its id within the bucket.
_OWNER_BITS = 24
_OWNER_MASK = 2**_OWNER_BITS - 1
_RARITY_SHIFT = 56

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REQUEST_SCHEMA = "bucket bigint, chunk bigint, entries array<bigint>, counts array<int>, roster binary"
_RESPONSE_SCHEMA = "bucket bigint, chunk bigint, entries array<bigint>, roster binary"


@dataclass(frozen=True)
class _ChunkIndex:
    """Maps owner ids to a chunk's documents. Ids below ``len(ids)`` are document rows; the rest are posting lists."""

    ids: list[int | None]
    sizes: np.ndarray
    list_lengths: np.ndarray
    list_members: np.ndarray

    def expand(self, owner_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode owners into their documents, returning parallel arrays of ``owner_ids`` positions and document rows."""
        lengths = np.concatenate([np.ones(len(self.ids), np.int64), self.list_lengths])
        members = np.concatenate([np.arange(len(self.ids)), self.list_members])
        offsets = lengths_to_offsets(lengths[owner_ids])
        positions = offsets_to_segment_ids(offsets)
        return (
            positions,
            members[
                lengths_to_offsets(lengths)[owner_ids][positions]
                + np.arange(len(positions))
                - offsets[positions]
            ],
        )


def find_shared_shingles(
    texts: DataFrame, width: int, least_share: Fraction
) -> DataFrame:
    """Map each ``id, text`` row to ``id, n_shingles, shared``, where ``shared`` lists shared shingle tokens, rarest first.

    ``shared`` is empty if the id is null or the fraction of shared shingles is below ``least_share``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(_MIN_BUCKETS, total_bytes // BUCKET_BYTES)
    # Sort so that a retried task produces identical chunks, since downstream tasks may already have processed them.
    sorted_df = texts.sortWithinPartitions("id", "text").withColumn(
        "row", monotonically_increasing_id()
    )
    requests_df = map_batches(
        sorted_df, partial(_build_bucket_requests, width, buckets), _REQUEST_SCHEMA
    )
    responses_df = map_groups(
        requests_df, "bucket", _resolve_bucket_requests, _RESPONSE_SCHEMA
    )
    schema = "id bigint, n_shingles bigint, shared array<bigint>"
    return map_groups(
        responses_df,
        "chunk",
        partial(_assemble_shared_shingles, buckets, least_share),
        schema,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, row index) pairs. A text under ``width`` words is a single shingle."""
    words, tokens, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(words),
    )
    rows = offsets_to_segment_ids(offsets)
    positions = np.arange(len(tokens)) + rows * (width - 1)
    padded = np.zeros(len(tokens) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = word_hashes[tokens]
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        rolling_hashes *= _HASH_MULTIPLIER
    is_start = (
        np.arange(len(tokens)) <= np.maximum(offsets[1:] - width, offsets[:-1])[rows]
    )
    hashes = rolling_hashes[positions[is_start]]
    rows = rows[is_start]
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[is_first], rows[is_first]


def _build_bucket_requests(
    width: int, buckets: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        chunk_id = chunk["row"][0].as_py()
        hashes, rows = shingle_hashes(chunk["text"], width)
        hash_offsets = run_offsets(hashes)
        distinct_hashes = hashes[hash_offsets[:-1]]
        counts = np.diff(hash_offsets).astype(np.int32)
        is_multi_doc = counts > 1
        owner_ids = np.where(
            is_multi_doc,
            len(chunk) - 1 + np.cumsum(is_multi_doc),
            rows[hash_offsets[:-1]],
        )
        members = rows[np.repeat(is_multi_doc, counts)].astype(
            np.min_scalar_type(len(chunk))
        )
        chunk_index = _ChunkIndex(
            chunk["id"].to_pylist(),
            np.bincount(rows, minlength=len(chunk)),
            counts[is_multi_doc],
            members,
        )
        yield [xxhash.xxh32_intdigest(chunk_id.to_bytes(8)) % buckets], [chunk_id], [
            []
        ], [[]], [pickle.dumps(chunk_index)]

        bucket_ids = ((distinct_hashes >> 32) * np.uint64(buckets) >> 32).astype(
            np.int64
        )
        entries = distinct_hashes.view(np.int64) << _OWNER_BITS | owner_ids
        bucket_offsets = run_offsets(bucket_ids)
        n = len(bucket_offsets) - 1
        yield bucket_ids[bucket_offsets[:-1]], np.full(n, chunk_id), list_array(
            entries, bucket_offsets
        ), list_array(counts, bucket_offsets), pa.nulls(n)


def _resolve_bucket_requests(batches: BatchIterator) -> Iterator[BatchColumns]:
    requests = pa.concat_batches(list(batches))
    entries, offsets = flatten_lists(requests["entries"])
    shingles = pa.array(entries >> _OWNER_BITS).dictionary_encode()
    shingle_indices = shingles.indices.to_numpy()
    doc_freq = np.bincount(shingle_indices, flatten_lists(requests["counts"])[0])
    # Assign ids in hash order so that tokens do not depend on the order in which rows arrive.
    shared = np.flatnonzero(doc_freq > 1)
    shared = shared[np.argsort(shingles.dictionary.to_numpy()[shared])]
    log_freq = (2 * np.log2(doc_freq[shared])).astype(np.int64)
    labels = np.zeros(len(doc_freq), np.int64)
    labels[shared] = log_freq << _RARITY_SHIFT | np.arange(len(shared)) << _OWNER_BITS
    shared_positions = np.flatnonzero(labels[shingle_indices])
    responses = list_array(
        labels[shingle_indices[shared_positions]]
        | entries[shared_positions] & _OWNER_MASK,
        np.searchsorted(shared_positions, offsets),
    )
    has_payload = pc.or_(
        pc.greater(responses.value_lengths(), 0), requests["roster"].is_valid()
    )
    yield [
        column.filter(has_payload)
        for column in (
            requests["bucket"],
            requests["chunk"],
            responses,
            requests["roster"],
        )
    ]


def _assemble_shared_shingles(
    buckets: int, least_share: Fraction, batches: BatchIterator
) -> Iterator[BatchColumns]:
    responses = pa.concat_batches(list(batches))
    chunk_index = pickle.loads(responses["roster"].drop_null()[0].as_py())
    entries, offsets = flatten_lists(responses["entries"])
    freq_bits = entries >> _RARITY_SHIFT << _RARITY_SHIFT
    local_ids = (entries - freq_bits) >> _OWNER_BITS
    tokens = (
        freq_bits
        | local_ids * buckets
        + responses["bucket"].to_numpy()[offsets_to_segment_ids(offsets)]
    )
    positions, rows = chunk_index.expand(entries & _OWNER_MASK)
    ids = pa.array(chunk_index.ids, pa.int64())
    n_shared = np.bincount(rows, minlength=len(ids))
    meets_threshold = (
        n_shared * least_share.denominator >= chunk_index.sizes * least_share.numerator
    )
    is_eligible = meets_threshold & ids.is_valid().to_numpy(zero_copy_only=False)
    tokens = tokens[positions[is_eligible[rows]]]
    rows = rows[is_eligible[rows]]
    yield ids, chunk_index.sizes, list_array(
        tokens[np.lexsort([tokens, rows])], lengths_to_offsets(n_shared * is_eligible)
    )
