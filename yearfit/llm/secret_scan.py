"""Secret detection: find keys, tokens and passwords in text.

Regex rules match assignments, access key ids and long hex strings; these matches are always reported. Any other
long run of key characters is scored by two character-level Markov models, one for random strings and one for
ordinary identifiers. It is reported with kind ``random`` if the log-likelihood ratio clearly favours the first.
Otherwise its long slash-delimited segments are scored separately, so a key embedded in a path is still detected.
"""

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from yearfit.llm.batches import (
    binary_array,
    chunk_udf,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_byte_buffers,
    text_or_empty,
)
from yearfit.llm.spans import SPANS_TYPE, Span
from yearfit.operators.blocks import sum_blocks
from yearfit.operators.small import table_from_rows
from yearfit.session import checkpoint

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

# Candidates are maximal runs of ALPHABET characters that are at least MIN_LENGTH long.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
MIN_LENGTH = 16

# Symbol 0 represents any character outside the alphabet, and also pads the context at the start of a token.
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(value)) + 1 for value in range(256)], np.uint8
)
_BYTE_TO_SYMBOL_NO_SLASH = _BYTE_TO_SYMBOL * (np.arange(256) != ord("/"))
_NUM_SYMBOLS = len(ALPHABET) + 1

# Pseudo-count given to the lower-order distribution when smoothing a higher-order one.
_SMOOTHING_WEIGHT = 30

# Cap on the total weight of corpus words per synthetic identifier. Without it, a large vocabulary would dominate
# the training data and identifiers in code would be classified as random.
_WORDS_PER_IDENTIFIER = 5

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_TOKEN_PATTERNS = {
    "access": re.compile(rb"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(rb"[0-9a-f]{16,}"),
}

# Common key encodings: hex, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common words in source code identifiers.
_CODE_WORDS = (
    "abstract access account adapter application array async attribute authentication background base buffer builder "
    "cache callback channel check class client column command component configuration connection container content "
    "context controller count create current customer data database default delete description development directory "
    "document download element engine environment error event exception execute factory field file filter find format "
    "function generator get global group handler header http image implementation import index information initialize "
    "input instance interface international item java json key language layout length library list listener load local "
    "manager map maximum message method model module name network node notification null number object option output "
    "package page parameter parser path pointer pool position process product project property provider public query "
    "queue read record register remove repository request resource response result retry schema search security server "
    "service session set size source standard start state storage stream string support system table template test "
    "thread timeout transaction type update user utility validate value variable version view window worker write"
).split()


@dataclass(frozen=True)
class SecretModel:
    """Per-trigram log-likelihood ratios in bits (random vs. ordinary) and the thresholds for reporting a secret."""

    evidence: np.ndarray
    min_bits: float = 10.0
    min_bits_per_char: float = 0.5

    def log_ratios(self, tokens: pa.Array) -> np.ndarray:
        """Return the base-2 log-likelihood ratio of each token. Positive values indicate a random string."""
        trigrams, token_indices = _encode_trigrams(tokens)
        return np.bincount(token_indices, self.evidence[trigrams], len(tokens))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by kind."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[:=]")
        ).to_pylist():
            matches = _ASSIGNMENT_PATTERN.finditer(texts[row].as_py())
            spans_by_row[row] = [
                Span("assign", *match.span())
                for match in matches
                if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
            ]
        tokens, rows, starts = _extract_candidate_tokens(texts)
        for kind, pattern in _TOKEN_PATTERNS.items():
            for token_idx in pc.indices_nonzero(
                pc.match_substring_regex(tokens, pattern.pattern)
            ).to_pylist():
                matches, start = pattern.finditer(tokens[token_idx].as_py()), int(
                    starts[token_idx]
                )
                spans_by_row[rows[token_idx]] += [
                    Span(kind, start + match.start(), start + match.end())
                    for match in matches
                ]
        segments, token_indices, segment_starts = _extract_candidate_tokens(
            tokens, _BYTE_TO_SYMBOL_NO_SLASH
        )
        for candidates in (tokens, rows, starts), (
            segments,
            rows[token_indices],
            starts[token_indices] + segment_starts,
        ):
            for row, span in self._random_spans(*candidates):
                spans_by_row[row].append(span)
        return [
            sorted(
                _drop_covered_model_spans(spans),
                key=lambda s: (s.start, KINDS.index(s.kind)),
            )
            for spans in spans_by_row
        ]

    def _random_spans(
        self, tokens: pa.Array, rows: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, Span]]:
        ratios = self.log_ratios(tokens)
        lengths = pc.binary_length(tokens).to_numpy()
        for token_idx in np.flatnonzero(
            ratios >= np.maximum(self.min_bits, self.min_bits_per_char * lengths)
        ):
            start = int(starts[token_idx])
            yield rows[token_idx], Span(
                "random",
                start,
                start + int(lengths[token_idx]),
                float(ratios[token_idx]),
                False,
            )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both second-order Markov models on ``token, is_secret`` rows, weighted by the optional ``weight`` column.

    Rows containing a null are ignored.
    """

    def count_trigrams(
        tokens: np.ndarray, is_secret: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        trigrams, token_indices = _encode_trigrams(pa.array(tokens, pa.string()))
        return np.bincount(
            trigrams + is_secret[token_indices] * _NUM_SYMBOLS**3,
            weights[token_indices],
            2 * _NUM_SYMBOLS**3,
        ).reshape(2, -1)

    weight = col("weight") if "weight" in samples.columns else lit(1)
    counts = sum_blocks(
        samples.select(
            "token", "is_secret", weight.cast("double").alias("weight")
        ).dropna(),
        count_trigrams,
    )
    if counts is None or not counts.any(axis=1).all():
        raise ValueError("the samples must include secrets and ordinary tokens")
    ordinary_probs, secret_probs = (
        _smooth_counts(class_counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
        for class_counts in counts
    )
    return SecretModel(
        np.log2(secret_probs / ordinary_probs).ravel().astype(np.float32)
    )


def generate_bootstrap_samples(
    docs: DataFrame, *, size: int = 12_000, seed: int = 0, text_column: str = "text"
) -> DataFrame:
    """Generate training samples for an unlabelled corpus: ``size`` synthetic keys and ``size`` synthetic identifiers.

    The distinct plain words in ``docs`` are added as negatives in lower, upper and title case, so that long words in
    the corpus's languages do not cause false positives. Runs of a single repeated character are also negatives.
    All corpus words share one ``weight``, which decreases as the vocabulary grows.
    """
    rng = random.Random(seed)
    keys = [
        "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 64)))
        for _ in range(size)
    ]
    rows = [(key, True) for key in keys] + [
        (_random_identifier(rng), False) for _ in range(size)
    ]
    rows += [(placeholder * 256, False) for placeholder in ALPHABET]
    texts = docs.select(text_or_empty(text_column).alias("text"))
    plain_words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Za-z][a-z]{3,14}(?![\w+/-])"), 0
    )
    words = checkpoint(texts.select(explode(plain_words).alias("word")).distinct())
    # A power-of-two weight keeps floating-point sums exact, and therefore independent of aggregation order.
    weight = 0.5 ** (words.count() // max(_WORDS_PER_IDENTIFIER * size, 1)).bit_length()
    case_variants = explode(array(lower("word"), upper("word"), initcap("word")))
    synthetic_df = table_from_rows(
        docs.sparkSession, "token string, is_secret boolean", rows
    ).coalesce(1)
    return synthetic_df.withColumn("weight", lit(1.0)).union(
        words.select(case_variants, lit(False), lit(weight))
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add or replace the ``output`` column with each text's secret spans, sorted by start and then in ``KINDS`` order.

    An assignment span extends from its keyword to the end of its value. Null or empty texts have no spans. Texts
    are not truncated, duplicate rows are scanned independently, other columns pass through unchanged, and empty
    input produces empty output.
    """
    return docs.withColumn(
        output, chunk_udf(lambda: model.spans, SPANS_TYPE)(text_or_empty(text_column))
    )


def _random_identifier(rng: random.Random) -> str:
    """Generate an identifier in a common naming convention, sometimes including a number or year."""
    words = rng.choices(_CODE_WORDS, k=rng.randint(2, 5))
    if rng.random() < 0.25:
        number = rng.choice(
            [rng.randrange(10), rng.randrange(300), rng.randint(1990, 2030)]
        )
        words.insert(
            rng.randint(1, len(words)), rng.choice(["", "", "v"]) + str(number)
        )
    case_fn = rng.choice([str.lower, str.capitalize, str.capitalize, str.upper])
    name = rng.choice(["", "", "", "_", "_", "-", "/"]).join(map(case_fn, words))
    return (
        name[0].lower() + name[1:]
        if case_fn is str.capitalize and rng.random() < 0.5
        else name
    )


def _encode_trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded trigram ending at each byte, and the index of the token containing that byte."""
    data, offsets = to_byte_buffers(tokens)
    symbols = _BYTE_TO_SYMBOL[data].astype(np.int32)
    token_indices = offsets_to_segment_ids(offsets)
    trigrams = symbols.copy()
    for lag in (1, 2):
        trigrams[lag:] += (
            symbols[:-lag]
            * _NUM_SYMBOLS**lag
            * (token_indices[lag:] == token_indices[:-lag])
        )
    return trigrams, token_indices


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return the next-symbol distribution for each context, interpolated with the next lower-order distribution."""
    lower_order_probs = (
        _smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _NUM_SYMBOLS
    )
    return (counts + _SMOOTHING_WEIGHT * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + _SMOOTHING_WEIGHT
    )


def _extract_candidate_tokens(
    texts: pa.Array, byte_to_symbol: np.ndarray = _BYTE_TO_SYMBOL
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the bytes, row indices and start offsets (in code points) of all candidate tokens in ``texts``."""
    data, offsets = to_byte_buffers(texts)
    data = np.insert(data, offsets, ord(" "))
    offsets = offsets + np.arange(1, len(offsets) + 1)
    delimiters = np.flatnonzero(byte_to_symbol.take(data) == 0)
    long_runs = np.flatnonzero(np.diff(delimiters) > MIN_LENGTH)
    starts = delimiters[long_runs] + 1
    ends = delimiters[long_runs + 1]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    n_continuation_bytes = np.searchsorted(
        continuation_bytes, starts
    ) - np.searchsorted(continuation_bytes, offsets[rows])
    token_offsets = lengths_to_offsets(ends - starts)
    token_bytes = data[
        np.arange(token_offsets[-1])
        + np.repeat(starts - token_offsets[:-1], ends - starts)
    ]
    return (
        binary_array(token_bytes, token_offsets),
        rows,
        starts - offsets[rows] - n_continuation_bytes,
    )


def _drop_covered_model_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield all spans except model spans contained in a rule span or an earlier model span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, not span.by_rule)):
        if span.by_rule or span.end > max_end:
            yield span
            max_end = max(max_end, span.end)
