"""Byte-level BPE encoding and decoding of text columns, using the merge ranks from a ``.tiktoken`` file."""

import base64
import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from yearfit.llm.batches import (
    binary_array,
    chunk_udf,
    list_array,
    flatten_lists,
    to_byte_buffers,
    text_or_empty,
)
from yearfit.llm.pair_merging import PairMerger
from yearfit.llm.piece_cache import PieceCache
from yearfit.llm.pretokenize import class_table, piece_offsets


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE vocabulary whose token ids are also its merge ranks. Special tokens are not supported.

    Merged pieces are cached per process, so all tasks on a worker share the cache of a broadcast codec.
    """

    ranks: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a file with one base64-encoded token and its rank per line. Only the driver opens the file."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{path} lacks a token for some single bytes")
        return cls(ranks, class_table())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffers(texts)
        piece_bounds = piece_offsets(data, offsets, self.classes)
        ids, id_offsets = self._cache.ids(
            binary_array(data, piece_bounds), self._merger.merge
        )
        return list_array(
            ids.astype(np.int32), id_offsets[np.searchsorted(piece_bounds, offsets)]
        )

    def decode(self, id_lists: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Decode each list of token ids, returning its bytes and the start offset of each token within them."""
        ids, offsets = flatten_lists(id_lists)
        if (
            ids.dtype.kind != "i"
            or len(ids)
            and not 0 <= ids.min() <= ids.max() < len(self._merger.tokens)
        ):
            raise ValueError("an id is null or outside the vocabulary")
        tokens = self._merger.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is missing from the vocabulary")
        data, token_offsets = to_byte_buffers(tokens)
        relative_offsets = token_offsets[:-1] - np.repeat(
            token_offsets[offsets[:-1]], np.diff(offsets)
        )
        return binary_array(data, token_offsets[offsets]), list_array(
            relative_offsets, offsets
        )

    @cached_property
    def _merger(self) -> PairMerger:
        return PairMerger(self.ranks)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(len(self._merger.tokens), slot_bits=19)


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    output_column: str = "tokens",
) -> DataFrame:
    """Add or replace ``output_column`` with a struct of each text's token ``ids`` and their UTF-8 byte ``offsets``.

    A null or empty text produces no tokens. Texts are not truncated, duplicate rows are encoded independently,
    other columns pass through, and empty input produces empty output.
    """
    encode = _codec_udf(
        docs,
        codec,
        _encode_with_offsets,
        "struct<ids: array<int>, offsets: array<int>>",
    )
    return docs.withColumn(output_column, encode(text_or_empty(text_column)))


def decode_ids(
    docs: DataFrame,
    codec: BytePairCodec,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode token ids into the binary ``output_column``, replacing it if it already exists.

    A null list decodes to empty bytes. An unknown id fails the job.
    """
    decode = _codec_udf(
        docs,
        codec,
        lambda worker_codec, id_lists: worker_codec.decode(id_lists)[0],
        "binary",
    )
    return docs.withColumn(output_column, decode(col(ids_column)))


def encode_and_decode(
    docs: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    output_column: str = "tokens",
) -> DataFrame:
    """Like ``encode_texts``, but ``output_column`` holds the ``ids`` and the ``decoded_sha256`` of their decoded bytes.

    The round trip runs in one pass, so verifying that an encoding is lossless sends no text back to the JVM.
    """
    round_trip = _codec_udf(
        docs,
        codec,
        _encode_with_decoded_digest,
        "struct<ids: array<int>, decoded_sha256: string>",
    )
    return docs.withColumn(output_column, round_trip(text_or_empty(text_column)))


def _codec_udf(
    docs: DataFrame, codec: BytePairCodec, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF. A fresh copy of the codec is broadcast to avoid serialising its driver-side cache."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(codec.ranks, codec.classes)
    )
    return chunk_udf(lambda: partial(func, codec_bc.value), return_type)


def _encode_with_offsets(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    return pa.StructArray.from_arrays([ids, codec.decode(ids)[1]], ["ids", "offsets"])


def _encode_with_decoded_digest(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    data, offsets = to_byte_buffers(codec.decode(ids)[0])
    digests = [
        hashlib.sha256(data[start:stop]).hexdigest()
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.StructArray.from_arrays(
        [ids, pa.array(digests, pa.string())], ["ids", "decoded_sha256"]
    )
