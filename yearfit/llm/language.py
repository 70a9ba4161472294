"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest context in which it
was observed, with an escape cost for each longer one (method C, with exclusion). Counts are fixed during scoring, so
a byte's cost depends only on its n-gram (the byte plus its full context), and each distinct n-gram in a chunk is
scored once. The predicted language is the one that encodes the whole text in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from yearfit.llm.batches import (
    BatchIterator,
    BatchColumns,
    chunk_udf,
    map_batches,
    to_byte_buffers,
    iter_text_chunks,
    text_or_empty,
)
from yearfit.operators.sampling import uniform_draw
from yearfit.operators.small import collect_bounded, table_from_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

# Pads the context of a text's first bytes. This value never occurs in UTF-8.
_PADDING_BYTE = 0xFF

# Maximum number of n-grams held in memory at once; longer texts are processed in multiple blocks.
_SLAB = 2**20

# Approximate size of the lookup table that caches the costs of the most frequent n-grams.
_TABLE_ENTRIES = 2**21

_PREDICTION_SCHEMA = "struct<lang: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth of a context tree, and the counts of the bytes that followed them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of a node's bytes in its parent (the next shorter context), where they are excluded after an escape.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """One language's contexts, shortest first. N-grams are packed into integers, with the last byte lowest."""

    levels: tuple[_TreeLevel, ...]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> Self:
        levels = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, node_idx, escapes = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.ones(len(level_ngrams))
            if levels:
                parent_counts = levels[-1].counts[
                    np.searchsorted(levels[-1].grams, _last_bytes(level_ngrams, depth))
                ]
            totals = np.bincount(node_idx, level_counts)
            excluded = np.bincount(node_idx, parent_counts)
            levels.append(
                _TreeLevel(
                    level_ngrams, level_counts, contexts, totals, escapes, excluded
                )
            )
        return cls(tuple(levels))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte. Unseen bytes fall back to a uniform distribution."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            node_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_byte = _search_sorted(level.grams, suffixes)
            weight = np.where(
                has_byte, level.counts[ngram_idx], level.escapes[node_idx]
            )[has_context]
            rows = pending[has_context]
            node_idx = node_idx[has_context]
            bits[rows] += np.log2(
                (level.totals[node_idx] - excluded[rows] + level.escapes[node_idx])
                / weight
            )
            excluded[rows] = level.excluded[node_idx]
            pending = pending[~has_byte]
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree and a negative log prior (in bits) for each language, in alphabetical order."""

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    prior_bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text under each language, with shape (n_texts, n_languages)."""
        lengths, (cached_ngrams, cached_costs) = (
            np.zeros((len(texts), len(self.trees))),
            self._cost_table,
        )
        for ngrams, rows, starts in _iter_ngram_blocks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            cache_idx = cached_ngrams.get_indexer(unique_ngrams)
            misses = np.flatnonzero(cache_idx < 0)
            for lang_idx, tree in enumerate(self.trees):
                bits = cached_costs[lang_idx].take(cache_idx)
                bits[misses] = tree.bits(unique_ngrams[misses])
                lengths[rows, lang_idx] += np.add.reduceat(bits.take(inverse), starts)
        return lengths

    def guess(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text, as a struct of ``lang``, ``score`` and ``bits_per_byte``."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            valid_idx = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            )
            lengths = self.code_lengths(texts)[valid_idx]
            costs = lengths + self.prior_bits
            best = costs.argmin(axis=1)
            labels[valid_idx] = np.array(self.languages, object)[best]
            scores[valid_idx] = 1 / np.exp2(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
            bits_per_byte[valid_idx] = (
                lengths[np.arange(len(valid_idx)), best]
                / pc.binary_length(texts).to_numpy()[valid_idx]
            )
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits_per_byte"])

    @cached_property
    def _cost_table(self) -> tuple[pd.Index, list[np.ndarray]]:
        """The most frequent n-grams of each language, and their precomputed costs under every tree."""
        top_k = 1 + _TABLE_ENTRIES // len(self.trees) ** 2
        leaves = [tree.levels[-1] for tree in self.trees]
        ngrams = np.unique(
            np.concatenate(
                [leaf.grams[np.argsort(-leaf.counts)[:top_k]] for leaf in leaves]
            )
        )
        return pd.Index(ngrams), [tree.bits(ngrams) for tree in self.trees]


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 16 * 2**20,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on rows with a label and non-empty text. If there are none, return a model with no languages.

    Priors are computed from all such rows. The trees are built from a sample of whole, deduplicated texts totalling
    about ``sample_bytes``, split evenly across languages and with at least one text per language.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be between 0 and 6")
    df = labelled_df.select(
        col(label_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    df = df.where(col("lang").isNotNull() & (col("text") != "")).withColumn(
        "draw", uniform_draw(0, "text")
    )
    stats_df = df.groupBy("lang").agg(
        count("*"), F.sum(octet_length("text")), F.min("draw")
    )
    labels, *stats = (
        collect_bounded(stats_df, MAX_LANGUAGES, "languages").sort_by("lang").columns
    )
    if not len(labels):
        return LanguageModel(order, (), (), np.zeros(0))
    n_texts, n_bytes, min_draw = (column.to_numpy() for column in stats)
    languages = tuple(labels.to_pylist())
    sample_rates = np.maximum(sample_bytes / len(languages) / n_bytes, min_draw)
    rates_df = table_from_columns(
        labelled_df.sparkSession, "lang string, rate double", languages, sample_rates
    )
    sample_df = (
        df.join(broadcast(rates_df), "lang")
        .where(col("draw") <= col("rate"))
        .select("lang", "text")
    )
    ngrams_df = map_batches(
        sample_df.distinct(),
        partial(_count_ngrams, languages, order),
        "tree int, gram bigint, n bigint",
    )
    totals = collect_bounded(
        ngrams_df.groupBy("tree", "gram").sum("n"),
        2 * sample_bytes + _SLAB,
        "distinct grams",
    )
    tree_idx, ngrams, counts = (column.to_numpy() for column in totals.columns)
    trees = tuple(
        ContextTree.of(ngrams[tree_idx == k], counts[tree_idx == k], order)
        for k in range(len(languages))
    )
    return LanguageModel(order, languages, trees, -np.log2(n_texts / n_texts.sum()))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add or replace the ``output`` column with each text's ``lang``, posterior ``score`` and ``bits_per_byte``.

    The result is (``und``, 0, null) if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Texts are not truncated, and each row is scored independently, including
    duplicates. Other columns are preserved, and empty input produces empty output.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        output,
        chunk_udf(lambda: bc_model.value.guess, _PREDICTION_SCHEMA)(
            text_or_empty(text_column)
        ),
    )


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows confidently identified as one of the model's languages, leaving the schema unchanged.

    Drops texts that are undetermined, that are ambiguous between languages, or that even the best tree cannot
    encode within ``max_bits_per_byte``, such as those in an unknown script.
    """
    temp_column = "language" + "_" * max(map(len, docs.columns))
    prediction = col(temp_column)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        identify_language(docs, model, text_column, temp_column)
        .where(is_confident)
        .drop(temp_column)
    )


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (256**n - 1)


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return positions, keys[positions] == queries


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams (one per byte), with the row indices and start offsets of the texts in each block."""
    data, offsets = to_byte_buffers(texts)
    padded = np.concatenate([np.full(8, _PADDING_BYTE, np.uint8), data])
    # Sliding window of big-endian words, one ending at each input byte.
    words = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    for block_start in range(0, len(data), _SLAB):
        ngrams = words[block_start : block_start + _SLAB].astype(np.int64)
        for depth in range(order):
            pad_idx = offsets[:-1][np.diff(offsets) > depth] + depth - block_start
            ngrams[pad_idx[(pad_idx >= 0) & (pad_idx < len(ngrams))]] |= -(
                256 ** (depth + 1)
            )
        bounds = np.clip(offsets - block_start, 0, len(ngrams))
        rows = np.flatnonzero(np.diff(bounds))
        yield _last_bytes(ngrams, order + 1), rows, bounds[rows]


def _count_ngrams(
    languages: tuple[str, ...], order: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for chunk in iter_text_chunks(batches):
        for language in chunk["lang"].unique():
            for ngrams, _, _ in _iter_ngram_blocks(
                chunk["text"].filter(pc.equal(chunk["lang"], language)), order
            ):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield np.full(
                    len(unique_ngrams), languages.index(language.as_py())
                ), unique_ngrams, counts
