"""Naive reference implementations of the corpus operators."""

import base64
import hashlib
import re
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from yearfit.llm.queries import BYTE_BPE_RANKS, WORD_BPE_TOKENIZER
from yearfit.llm.tables import vocabulary_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def classes(ids: list[int], adjacency: np.ndarray) -> list[tuple[int, int]]:
    """Return each node's connected component id (the smallest reachable id) and its degree."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels, prev_labels = np.array(ids), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.minimum(labels, np.where(adjacency, labels, labels.max()).min(axis=1)),
            labels,
        )
    return list(zip(labels.tolist(), adjacency.sum(axis=1).tolist()))


def jaccard_classes(
    ids: list[int], texts: list, threshold_pct: int = 80, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
            if w
        }
        for w in map(words_of, texts)
    ]
    adjacency = np.array(
        [
            [
                bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)
                for b in shingle_sets
            ]
            for a in shingle_sets
        ]
    )
    return [
        (doc_id, len(shingles), *node_info)
        for doc_id, shingles, node_info in zip(
            ids, shingle_sets, classes(ids, adjacency)
        )
    ]


def pii_rule_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value: str) -> bool:
        luhn_digits = [
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        ]
        return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def secret_rule_spans(text: str | None) -> list[tuple]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(spans: list[tuple], kinds: tuple[str, ...]) -> tuple:
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))


@cache
def byte_bpe(name: str = BYTE_BPE_RANKS) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def tokenize_texts(texts: list, name: str = WORD_BPE_TOKENIZER) -> list[list[int]]:
    return [
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
