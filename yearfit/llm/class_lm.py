"""Document scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Exchange clustering assigns every word to a class. Each frequent word is its own clustering unit, with no cap on their
number. Rare words have too little context for that, so they are hashed into buckets by suffix and each bucket is
clustered as one unit. This also gives out-of-vocabulary words a class.

Emission probabilities use each word's exact count, however rare the word. The vocabulary grows with the corpus, so it
is kept as a table: a bounded *head* of frequent words is broadcast, and the other words in each chunk get their counts
and units from a join. The most frequent words are therefore never join keys, which avoids skew. Tokens resolved by the
head are counted or scored map-side. Only the unresolved tokens (*gaps*) and their neighbours are stored and shuffled.
"""

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from yearfit.llm.batches import (
    CHUNK_BYTES,
    BatchIterator,
    BatchColumns,
    buffer_by_size,
    map_batches,
    map_groups,
    to_byte_buffers,
    split_words,
    iter_text_chunks,
    text_or_empty,
)
from yearfit.llm.exchange import (
    PACKED_COUNTS_SCHEMA,
    ShardLayout,
    cluster_units,
    count_bigrams,
    aggregate_neighbour_counts,
)
from yearfit.operators.small import table_from_columns
from yearfit.session import checkpoint, scratch_space, write_table

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Additive smoothing constant for word counts and class bigram counts.
SMOOTHING = 0.5

# Words below this count are never clustered individually, because their class would overfit their few contexts.
MIN_FREQUENT_WORD_COUNT = 20

_SUFFIX_BYTES = 3
_MAX_HEAD_WORD_LENGTH = 64
_CHUNK_BYTES = 3 * CHUNK_BYTES

# Each chunk is stored as its serialised ``gaps``, plus one row per distinct unresolved word.
_CHUNK_PARTS_SCHEMA = "chunk bigint, gaps binary, word string, slot int"

# Serialised gaps are split into rows of this size, because Spark reads thousands of rows per batch.
_PIECE_BYTES = 2**12

# Maximum Bloom filter size, in 64-bit cells. A saturated filter only sends more false positives to the join.
_MAX_SIEVE_CELLS = 2**20

_SCORE_SUMS_SCHEMA = (
    "id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double"
)

# Number of low bits in which ``monotonically_increasing_id`` stores a row's position within its partition.
_POSITION_BITS = 33


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head (``END_TOKEN`` first, then by descending count) and the word-to-clustering-unit mapping.

    The first ``own_units`` units are the frequent words, ``head_units`` of which are in the head. The remaining
    ``ending_units`` units are the suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    head_units: int
    own_units: int
    ending_units: int

    @property
    def n_units(self) -> int:
        return self.own_units + self.ending_units

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's head index (-1 if absent) and unit. Rare and non-head words get their suffix bucket."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        data, offsets = to_byte_buffers(words)
        suffixes = np.zeros(len(words), np.uint32)
        for suffix_len in range(1, _SUFFIX_BYTES + 1):
            long_enough = np.flatnonzero(np.diff(offsets) >= suffix_len)
            suffixes[long_enough] = (
                suffixes[long_enough] << 8 | data[offsets[long_enough + 1] - suffix_len]
            )
        bucket_units = (
            self.own_units
            + (suffixes * np.uint32(0x9E3779B1) >> 12) % self.ending_units
        )
        return indices, np.where(
            (indices >= 0) & (indices < self.head_units), indices, bucket_units
        ).astype(np.int32)


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram language model.

    ``vocabulary`` is the materialised ``word, n`` table, with ``n_words`` rows whose counts sum to ``n_tokens``.
    ``tail`` holds ``word, n, unit`` for the frequent words outside the head, and ``classes`` maps units to classes.
    ``steps[a, b]`` is log10(P(class b | class a) / smoothed token count of class b). Adding log10 of a word's
    smoothed count gives its log probability.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    lexicon: Lexicon
    tail: DataFrame
    classes: np.ndarray
    steps: np.ndarray


@dataclass(frozen=True)
class _TokenizedChunk:
    """The texts of ``rows`` as ``tokens``, which index into the distinct ``words`` and their head lookup results.

    A word outside the head defaults to a count of 0 and the unit of its suffix bucket. ``is_open`` marks the
    unresolved words, for which the join may overwrite both values.
    """

    rows: pa.RecordBatch
    words: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    is_open: np.ndarray

    def is_settled(self) -> np.ndarray:
        """Return a mask of the tokens for which both the token and its predecessor are resolved."""
        is_gap = self.is_open[self.tokens]
        return ~(is_gap | np.roll(is_gap, 1))


@dataclass(frozen=True)
class _ResolvedGaps:
    """A chunk's gaps after the join: each one's text index, count and unit, and the units ``before`` and ``after`` it.

    ``after`` is -1 if the next token is also a gap, so no bigram is counted twice. ``summary`` holds the partial
    aggregates of the other tokens.
    """

    summary: BatchColumns
    texts: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    before: np.ndarray
    after: np.ndarray


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    passes: int = 5,
    ending_units: int = 2048,
    head_words: int = 2**18,
    text_column: str = "text",
) -> ClassModel:
    """Train the model by counting all tokens and bigrams and clustering the words.

    Texts are split on ASCII whitespace, with A-Z lowercased and one ``END_TOKEN`` appended per row. A null text is
    treated as empty. Words seen at least ``MIN_FREQUENT_WORD_COUNT`` times are clustered individually, and rarer ones
    in ``ending_units`` suffix buckets. ``head_words`` limits the broadcast size without affecting any count or any
    word's unit. If the input is empty, the model treats every token as unknown.
    """
    if n_classes < 2 or head_words < 1 or ending_units < 1:
        raise ValueError("it takes two classes, a pool, and a head of one word")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = map_batches(texts, _count_words, "word string, n bigint")
    vocabulary = checkpoint(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    frequent_df, own_units = _frequent_words(vocabulary)
    lexicon = _build_lexicon(vocabulary, head_words, own_units, ending_units)
    tail = frequent_df.filter(col("unit") >= lexicon.head_units)
    lexicon_bc = spark.sparkContext.broadcast(lexicon)
    layout = ShardLayout(lexicon.n_units, vocabulary.agg(F.sum("n")).first()[0] or 0)
    with scratch_space(spark):
        packed_counts = _count_unit_bigrams(texts, lexicon_bc, tail, layout)
        classes, bigrams = cluster_units(
            aggregate_neighbour_counts(packed_counts, layout), layout, n_classes, passes
        )
    words_df = _with_rare_words(frequent_df, vocabulary)
    member_counts = map_batches(
        words_df,
        partial(_count_class_members, lexicon_bc, classes),
        "class int, n bigint",
    )
    class_sizes = np.zeros(n_classes, np.int64)
    for class_id, n in member_counts.groupBy("class").sum("n").collect():
        class_sizes[class_id] = n
    transitions = (bigrams + SMOOTHING) / (bigrams + SMOOTHING).sum(
        axis=1, keepdims=True
    )
    # Every class except that of END_TOKEN also emits the unknown word.
    emission_totals = bigrams.sum(axis=0) + SMOOTHING * np.append(
        1, class_sizes[1:] + 1
    )
    steps = np.log10(transitions / emission_totals)
    return ClassModel(
        vocabulary,
        int(bigrams.sum()),
        int(class_sizes.sum()),
        lexicon,
        tail,
        classes,
        steps,
    )


def score_documents(
    docs: DataFrame,
    model: ClassModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same under a
    smoothed unigram baseline. A null or empty text is scored as a single ``END_TOKEN``. Rows with a null or duplicate
    id are scored independently, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    lexicon_bc = spark.sparkContext.broadcast(model.lexicon)
    lookup_df = _with_rare_words(model.tail, model.vocabulary)
    n_tokens = col("n_tokens")
    log_counts = col("log_counts")
    log_unigram_total = np.log10(
        model.n_tokens + SMOOTHING * (model.n_words + 1)
    ).item()
    score = log_counts + col("log_classes")
    score_resolved, score_gaps = (
        partial(func, model.classes, model.steps)
        for func in (_score_resolved_tokens, _score_gaps)
    )
    with scratch_space(spark) as result_path:
        scored_df = _map_gaps(
            texts,
            partial(_lookup_head_words, lexicon_bc, None),
            lookup_df,
            score_gaps,
            _SCORE_SUMS_SCHEMA,
            score_resolved,
        ).select(
            col("id").alias(id_column),
            n_tokens,
            "n_known",
            (log_counts - n_tokens * log_unigram_total).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )
        return write_table(scored_df, result_path)


def _tokenize_batches(
    batches: BatchIterator,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk with its distinct tokens, each token's index into them, and per-text offsets."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words, tokens, offsets = split_words(pc.ascii_lower(chunk["text"]))
        words_with_end = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
        yield chunk, words_with_end, np.insert(
            tokens, offsets[1:], len(words)
        ), offsets + np.arange(len(offsets))


def _count_words(batches: BatchIterator) -> Iterator[BatchColumns]:
    return (
        (words, np.bincount(tokens))
        for _, words, tokens, _ in _tokenize_batches(batches)
    )


def _vocabulary_order() -> list[Column]:
    """Return the sort order shared by the head and the units, so that a frequent word's head index is its unit."""
    return [
        col("word") != END_TOKEN,
        octet_length("word") > _MAX_HEAD_WORD_LENGTH,
        desc("n"),
        col("word"),
    ]


def _frequent_words(vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """Return ``word, n, unit`` for ``END_TOKEN`` and each individually clustered word, plus the number of units."""
    frequent_df = vocabulary.filter(
        (col("n") >= MIN_FREQUENT_WORD_COUNT) | (col("word") == END_TOKEN)
    )
    ranked_df = checkpoint(
        frequent_df.orderBy(_vocabulary_order()).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    ranked_df = ranked_df.withColumn("part", shiftright("row", _POSITION_BITS))
    partition_ids, sizes = (
        column.to_numpy()
        for column in ranked_df.groupBy("part")
        .count()
        .toArrow()
        .sort_by("part")
        .columns
    )
    offsets_df = table_from_columns(
        vocabulary.sparkSession,
        "part bigint, first bigint",
        partition_ids,
        sizes.cumsum() - sizes,
    )
    unit = (col("first") + col("row") % 2**_POSITION_BITS).cast("int").alias("unit")
    return ranked_df.join(broadcast(offsets_df), "part").select("word", "n", unit), max(
        int(sizes.sum()), 1
    )


def _with_rare_words(frequent_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Union the ``word, n, unit`` rows with the rare words, which get a unit of -1."""
    rare_df = vocabulary.filter(
        (col("n") < MIN_FREQUENT_WORD_COUNT) & (col("word") != END_TOKEN)
    )
    return frequent_df.unionByName(rare_df.withColumn("unit", lit(-1)))


def _build_lexicon(
    vocabulary: DataFrame, size: int, own_units: int, ending_units: int
) -> Lexicon:
    short_words_df = vocabulary.filter(octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
    head = short_words_df.orderBy(_vocabulary_order()).limit(size).toArrow()
    if not head.num_rows:
        head = pa.table({"word": [END_TOKEN], "n": [0]})
    counts = head["n"].to_numpy()
    head_units = 1 + np.count_nonzero(counts[1:] >= MIN_FREQUENT_WORD_COUNT)
    return Lexicon(
        head["word"].combine_chunks(), counts, int(head_units), own_units, ending_units
    )


def _build_bloom_filter(words_df: DataFrame, n_words: int) -> np.ndarray:
    """Build a single-hash (CRC-32) Bloom filter over ``word``. It can give false positives but no false negatives."""
    bitset = np.zeros(min(n_words, _MAX_SIEVE_CELLS), np.int64)
    if n_words:
        bits_df = words_df.select(
            (crc32(col("word").cast("binary")) % (64 * len(bitset)))
            .cast("int")
            .alias("bit")
        )
        cells = (
            bits_df.groupBy(shiftright("bit", 6))
            .agg(bit_or(expr("shiftleft(1L, bit % 64)")))
            .toArrow()
        )
        bitset.put(*(column.to_numpy() for column in cells.columns))
    return bitset


def _might_contain(sieve: np.ndarray, words: pa.Array) -> np.ndarray:
    if not len(sieve):
        return np.zeros(len(words), bool)
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    cells, bits = np.divmod(
        np.fromiter(map(zlib.crc32, encoded), np.int64, len(words)) % (64 * len(sieve)),
        64,
    )
    return (sieve[cells] >> bits & 1).astype(bool)


def _lookup_head_words(
    lexicon: Broadcast, sieve: Broadcast | None, batches: BatchIterator
) -> Iterator[_TokenizedChunk]:
    """Tokenise the batches and look up each word in the head, marking the misses as unresolved.

    If the Bloom filter ``sieve`` is given, only the misses that it might contain are marked.
    """
    for rows, words, tokens, offsets in _tokenize_batches(batches):
        indices, units = lexicon.value.look_up(words)
        is_unresolved = indices < 0
        counts = np.where(indices >= 0, lexicon.value.counts[indices], 0)
        if sieve is not None:
            is_unresolved[indices < 0] = _might_contain(
                sieve.value, words.filter(indices < 0)
            )
        yield _TokenizedChunk(
            rows, words, tokens, offsets, counts, units, is_unresolved
        )


def _map_gaps(
    texts: DataFrame,
    tokenize: Callable[[BatchIterator], Iterable[_TokenizedChunk]],
    lookup_df: DataFrame,
    func: Callable[[_ResolvedGaps], Iterable[BatchColumns]],
    schema: str,
    summarize: Callable[[_TokenizedChunk], BatchColumns] = lambda chunk: (),
) -> DataFrame:
    """Resolve the gaps of each chunk from ``tokenize`` by joining with ``lookup_df``, then apply ``func`` to them."""

    def serialize_chunks(batches: BatchIterator) -> Iterator[BatchColumns]:
        for chunk in tokenize(batches):
            yield from _serialize_chunk(chunk, summarize(chunk))

    parts_df = checkpoint(
        map_batches(
            texts.withColumn("row", monotonically_increasing_id()),
            serialize_chunks,
            _CHUNK_PARTS_SCHEMA,
        )
    )
    matches_df = (
        parts_df.select("chunk", "slot", "word")
        .join(lookup_df.hint("merge"), "word")
        .drop("word")
    )
    combined_df = (
        parts_df.filter(col("gaps").isNotNull())
        .drop("word")
        .unionByName(matches_df, allowMissingColumns=True)
    )
    return map_groups(
        combined_df, "chunk", lambda batches: func(_deserialize_gaps(batches)), schema
    )


def _serialize_chunk(
    chunk: _TokenizedChunk, summary: BatchColumns
) -> Iterator[BatchColumns]:
    chunk_id = chunk.rows["row"][0].as_py()
    words = chunk.words.filter(chunk.is_open)
    gaps = np.flatnonzero(chunk.is_open[chunk.tokens])
    units = np.where(chunk.is_open, -1, chunk.units)
    text_indices = np.searchsorted(chunk.offsets, gaps, side="right") - 1
    slots = (np.cumsum(chunk.is_open) - 1)[chunk.tokens[gaps]]
    # A chunk always ends with END_TOKEN, which is never a gap and wraps around as the first token's predecessor.
    columns = (
        text_indices,
        slots,
        units[chunk.tokens[gaps - 1]],
        units[chunk.tokens[gaps + 1]],
        chunk.units[chunk.is_open],
    )
    payload = pickle.dumps((summary, [_compress(column) for column in columns]))
    fragments = [
        payload[start : start + _PIECE_BYTES]
        for start in range(0, len(payload), _PIECE_BYTES)
    ]
    yield np.full(len(fragments), chunk_id), fragments, pa.nulls(
        len(fragments)
    ), np.arange(len(fragments))
    yield np.full(len(words), chunk_id), pa.nulls(len(words)), words, np.arange(
        len(words)
    )


def _deserialize_gaps(batches: BatchIterator) -> _ResolvedGaps:
    rows = pa.concat_batches(list(batches))
    fragments = rows.filter(rows["gaps"].is_valid()).sort_by("slot")
    matches = rows.filter(rows["gaps"].is_null())
    summary, columns = pickle.loads(b"".join(fragments["gaps"].to_pylist()))
    text_indices, slots, before, after, units = (
        _decompress(*column) for column in columns
    )
    counts = np.zeros(len(units), np.int64)
    matched_slots = matches["slot"].to_numpy()
    matched_units = matches["unit"].to_numpy()
    counts[matched_slots], units[matched_slots] = matches["n"].to_numpy(), np.where(
        matched_units >= 0, matched_units, units[matched_slots]
    )
    before = np.where(before >= 0, before, np.roll(units[slots], 1))
    return _ResolvedGaps(
        summary, text_indices, counts[slots], units[slots], before, after
    )


def _compress(values: np.ndarray) -> tuple[int, list[bytes]]:
    """Return the number of values and their zstd-compressed byte planes, which compress well separately."""
    planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return len(values), [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    ]


def _decompress(size: int, planes: list[bytes]) -> np.ndarray:
    columns = [
        np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8) for plane in planes
    ]
    return np.column_stack(columns).ravel().view("<i4")


def _count_unit_bigrams(
    texts: DataFrame, lexicon: Broadcast, tail: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Count all unit bigrams as ``PACKED_COUNTS_SCHEMA`` rows. Only words that might be in ``tail`` need a join.

    Their gaps are extracted in a separate scan, so all other bigram counts can be shuffled without a checkpoint.
    """
    n_tail = lexicon.value.own_units - lexicon.value.head_units
    tokenize = partial(
        _lookup_head_words,
        lexicon,
        texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(tail, n_tail)),
    )
    packed_counts = map_batches(
        texts,
        lambda batches: count_bigrams(
            map(_resolved_bigrams, tokenize(batches)), layout
        ),
        PACKED_COUNTS_SCHEMA,
    )
    if not n_tail:
        return packed_counts
    return packed_counts.union(
        _map_gaps(
            texts,
            tokenize,
            tail,
            partial(_count_gap_bigrams, layout),
            PACKED_COUNTS_SCHEMA,
        )
    )


def _resolved_bigrams(chunk: _TokenizedChunk) -> np.ndarray:
    units = chunk.units[chunk.tokens]
    is_resolved = chunk.is_settled()
    return np.stack([np.roll(units, 1)[is_resolved], units[is_resolved]])


def _count_gap_bigrams(
    layout: ShardLayout, gaps: _ResolvedGaps
) -> Iterator[BatchColumns]:
    incoming = np.stack([gaps.before, gaps.units])
    outgoing = np.stack([gaps.units, gaps.after])
    return count_bigrams([incoming, outgoing[:, gaps.after >= 0]], layout)


def _count_class_members(
    lexicon: Broadcast, classes: np.ndarray, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for batch in map(pa.concat_batches, buffer_by_size(batches, _CHUNK_BYTES)):
        units = batch["unit"].to_numpy()
        yield np.unique(
            classes[
                np.where(units >= 0, units, lexicon.value.look_up(batch["word"])[1])
            ],
            return_counts=True,
        )


def _score_resolved_tokens(
    classes: np.ndarray, steps: np.ndarray, chunk: _TokenizedChunk
) -> BatchColumns:
    """Return partial ``_SCORE_SUMS_SCHEMA`` sums per text, excluding gap counts and transitions to and from gaps."""
    token_classes = classes[chunk.units][chunk.tokens]
    per_token = (
        (chunk.counts > 0).astype(np.int64)[chunk.tokens],
        np.where(chunk.is_open, 0, np.log10(chunk.counts + SMOOTHING))[chunk.tokens],
        np.where(
            chunk.is_settled(), steps[np.roll(token_classes, 1), token_classes], 0
        ),
    )
    sums = [np.add.reduceat(values, chunk.offsets[:-1]) for values in per_token]
    return chunk.rows["id"].to_pylist(), np.diff(chunk.offsets), *sums


def _score_gaps(
    classes: np.ndarray, steps: np.ndarray, gaps: _ResolvedGaps
) -> Iterator[BatchColumns]:
    (ids, n_tokens, *sums), gap_classes = gaps.summary, classes[gaps.units]
    per_gap = (
        gaps.counts > 0,
        np.log10(gaps.counts + SMOOTHING),
        steps[classes[gaps.before], gap_classes]
        + np.where(gaps.after >= 0, steps[gap_classes, classes[gaps.after]], 0),
    )
    gap_sums = (np.bincount(gaps.texts, values, len(ids)) for values in per_gap)
    yield ids, n_tokens, *[
        partial_sum + gap_sum.astype(partial_sum.dtype)
        for partial_sum, gap_sum in zip(sums, gap_sums)
    ]
