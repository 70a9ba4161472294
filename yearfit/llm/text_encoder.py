"""Batch text encoding with the ``tokenizers`` library, caching results so each distinct word is tokenized once.

Word-level encoding is exact for tokenizers that mark word ends, discard whitespace and ignore case, which is
verified on a probe input. Other tokenizers fall back to encoding full texts.
"""

import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from yearfit.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    to_byte_buffers,
    split_words,
    take_segments,
)
from yearfit.llm.piece_cache import PieceCache

# A *plain* word is a *stem* of Latin-1 letters plus any trailing ASCII punctuation. The two are cached separately.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PUNCTUATION = string.punctuation

_STEMS_PER_CALL = 128


@dataclass(frozen=True)
class TextEncoder:
    """Encoder for a tokenizer's JSON ``definition``. Broadcast it so each worker reuses one cache for a whole job."""

    definition: str

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. No special tokens are added."""
        if self.goes_by_words:
            return self._encode_by_words(texts)
        ids, counts = _encode_texts(self._tokenizer, texts)
        return ids, lengths_to_offsets(counts)

    @cached_property
    def goes_by_words(self) -> bool:
        """Whether words can be encoded independently. Added tokens must not span words or look like plain words."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not self._ends_word.any() or not all(
            re.fullmatch(r"<\S+>", token.content) for token in added_tokens
        ):
            return False
        letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(256))))
        words = [
            "".join(letters),
            *letters,
            *(f"Word{suffix}" for suffix in [*_PUNCTUATION, _PUNCTUATION]),
        ]
        probe = pa.array(
            [" ".join(words), " Two  words\tand\nmore,\x0b\x0cthen 42\r\n'tis ! "]
        )
        return np.array_equal(
            self._encode_by_words(probe)[0], _encode_texts(self._tokenizer, probe)[0]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _stem_tokenizer(self) -> Tokenizer:
        """The same model without normalization or regex pre-tokenization, which are no-ops for lowercase stems."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(len(self._ends_word), slot_bits=21)

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, offsets = split_words(texts)
        is_plain = pc.match_substring_regex(
            words, f"^{_LETTER_PATTERN}+[{re.escape(_PUNCTUATION)}]*$"
        )
        data, word_offsets = to_byte_buffers(
            pc.if_else(is_plain, pc.utf8_lower(words), words)
        )
        piece_offsets = np.repeat(word_offsets, 2)[:-1]
        piece_offsets[1::2] += pc.binary_length(
            pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), words)
        ).to_numpy()
        ids, starts = self._cache.ids(
            binary_array(data, piece_offsets), self._encode_pieces
        )
        ids, starts = take_segments(ids, starts[::2], word_indices)
        return ids, starts[offsets]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode stems in space-joined batches, splitting the ids at word ends. Encode other pieces individually."""
        pieces = pieces.cast(pa.string())
        is_stem = pc.match_substring_regex(pieces, f"^{_LETTER_PATTERN}+$").to_numpy(
            zero_copy_only=False
        )
        stems = pieces.filter(is_stem)
        lines = pc.binary_join(
            list_array(stems, [*range(0, len(stems), _STEMS_PER_CALL), len(stems)]), " "
        )
        stem_ids, _ = _encode_texts(self._stem_tokenizer, lines)
        word_ends = np.flatnonzero(self._ends_word[stem_ids])
        if len(word_ends) != len(stems):
            return _encode_texts(self._tokenizer, pieces)
        other_ids, other_counts = _encode_texts(
            self._tokenizer, pieces.filter(~is_stem)
        )
        ids = np.empty(len(stem_ids) + len(other_ids), np.uint32)
        counts = np.empty(len(pieces), np.int64)
        counts[is_stem], counts[~is_stem] = np.diff(word_ends, prepend=-1), other_counts
        is_stem_token = np.repeat(is_stem, counts)
        ids[is_stem_token], ids[~is_stem_token] = stem_ids, other_ids
        return ids, counts


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text."""
    id_lists = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )
