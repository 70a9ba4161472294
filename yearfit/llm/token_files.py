"""Read and write a corpus as binary shards of Simple-8b encoded token ids, sorted by ascending document id.

A dataset is a directory containing ``shards/*.s8b`` and the Parquet table ``manifest``, which lists the shards and
their global token offsets. Every task attempt writes unique file names and Spark commits the manifest, so files
from failed attempts are never read. A shard is a sequence of little-endian 64-bit integers:

    words           the Simple-8b words of all blocks
    block_words     the word offset of each block, then the total word count
    block_tokens    the token offset of each block, then the total token count
    doc_ids         the id of each document
    doc_tokens      the token offset of each document, then the total token count
    footer          the counts of words, blocks, documents and leading null-id documents, then MAGIC
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit

from yearfit.functions.bisection import count_at_most
from yearfit.llm import simple8b
from yearfit.llm.batches import (
    BatchIterator,
    BatchColumns,
    slice_by_offsets,
    list_array,
    map_batches,
    lengths_to_offsets,
    iter_text_chunks,
    text_or_empty,
)
from yearfit.llm.text_encoder import TextEncoder
from yearfit.operators.ordering import running_totals
from yearfit.session import checkpoint, qualify_path, scratch_space, write_table

MAGIC = int.from_bytes(b"S8BIDS01", "little")

# Roll over to a new shard once the current one reaches this many tokens.
SHARD_TOKENS = 2**26

_TOKENS_PER_READ = 2**19
_SAMPLES_PER_RANGE = 100
_MANIFEST_SCHEMA = "file string, start bigint, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write a new dataset at ``path`` and return its manifest.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are added. Executors write through
    PyArrow, so ``path`` must be on a shared filesystem, HDFS or an object store that PyArrow supports.

    A null or empty text encodes to just ``end_id``. Null ids sort first, rows with duplicate ids are all written,
    ordered by text, and other columns are ignored. Empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    sorted_texts = _repartition_by_id_range(texts).sortWithinPartitions("id", "text")
    write_fn = partial(
        _write_partition,
        qualify_path(spark, f"{path}/shards"),
        encoder,
        end_id,
        shard_tokens,
    )
    with scratch_space(spark):
        shards = checkpoint(
            map_batches(
                sorted_texts,
                write_fn,
                "part int, file string, n_docs bigint, n_tokens bigint",
            )
        )
        totals = running_totals(
            shards, {"stop": "n_tokens"}, expr("part div 1024"), ["part", "file"]
        )
        manifest = totals.select(
            "file", (col("stop") - col("n_tokens")).alias("start"), "n_docs", "n_tokens"
        )
        return write_table(manifest, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every document; ``start`` is its global token offset."""
    return _read_shards(spark, path, list_array, "ids array<bigint>")


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        packed = ids.astype("<u4")
        return [
            zlib.crc32(packed[start:stop]) for start, stop in pairwise(offsets.tolist())
        ]

    return _read_shards(spark, path, compute_checksums, "ids_crc32 bigint")


@dataclass(frozen=True)
class Shard:
    """An open shard file. Only its index is loaded into memory."""

    file: pa.NativeFile
    block_words: np.ndarray
    block_tokens: np.ndarray
    doc_ids: pa.Array
    doc_tokens: np.ndarray

    @classmethod
    def open(cls, file: pa.NativeFile) -> Self:
        footer = (
            np.frombuffer(file.read_at(40, file.size() - 40), "<i8").tolist()
            if file.size() >= 40
            else [0]
        )
        if footer[-1] != MAGIC:
            raise ValueError("the file is cut short or is no shard of token ids")
        n_words, n_blocks, n_docs, n_null_ids, _ = footer
        lengths = [n_blocks + 1, n_blocks + 1, n_docs, n_docs + 1]
        index = np.frombuffer(file.read_at(8 * sum(lengths), 8 * n_words), "<i8")
        block_words, block_tokens, doc_ids, doc_tokens = np.split(
            index, np.cumsum(lengths[:-1])
        )
        return cls(
            file,
            block_words,
            block_tokens,
            pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
            doc_tokens,
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading and decoding only the blocks that overlap the range."""
        first_block = np.searchsorted(self.block_tokens, start, side="right") - 1
        word_start, word_stop = self.block_words[
            [first_block, np.searchsorted(self.block_tokens, stop)]
        ].tolist()
        ids = simple8b.decode(
            np.frombuffer(
                self.file.read_at(8 * (word_stop - word_start), 8 * word_start), "<u8"
            )
        )
        return ids[
            start
            - self.block_tokens[first_block] : stop
            - self.block_tokens[first_block]
        ]


def _repartition_by_id_range(texts: DataFrame) -> DataFrame:
    """Range-partition by id. Avoids ``repartitionByRange``, which would rescan all texts just to sample the ids."""
    n_rows = max(texts.count(), _SAMPLES_PER_RANGE)
    n_ranges = min(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows // _SAMPLES_PER_RANGE,
    )
    sample = (
        texts.select("id")
        .dropna()
        .sample(n_ranges * _SAMPLES_PER_RANGE / n_rows, seed=0)
        .toArrow()["id"]
    )
    lower_bounds = [
        ids[0].item()
        for ids in np.array_split(np.sort(sample.to_numpy()), n_ranges)[1:]
        if len(ids)
    ]
    bounds_col = from_json(lit(str(lower_bounds)), "array<bigint>")
    return texts.withColumn(
        "range", count_at_most(bounds_col, n_ranges, col("id"))
    ).repartitionById(n_ranges, "range")


def _write_partition(
    uri: str, encoder: Broadcast, end_id: int, shard_tokens: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    partition_id = TaskContext.get().partitionId()
    fs, shard_dir = FileSystem.from_uri(uri)

    def encode_chunks() -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoder.value.encode(chunk["text"])
            yield chunk["id"], np.insert(
                ids.astype(np.uint32), offsets[1:], end_id
            ), np.diff(offsets) + 1

    chunks = encode_chunks()
    for shard_index, first_chunk in enumerate(chunks):
        filename = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}.s8b"
        fs.create_dir(shard_dir)
        with fs.open_output_stream(f"{shard_dir}/{filename}") as file:
            n_docs, n_tokens = _write_shard(
                file, chain([first_chunk], chunks), shard_tokens
            )
        yield [partition_id], [filename], [n_docs], [n_tokens]


def _write_shard(
    file: pa.NativeFile, chunks: Iterator[tuple], shard_tokens: int
) -> tuple[int, int]:
    """Write chunks until the shard is full, and return its document and token counts."""
    block_words = []
    block_tokens = []
    doc_ids = []
    doc_lengths = []
    n_words = n_tokens = n_null_ids = 0
    for chunk_doc_ids, ids, lengths in chunks:
        words, block_starts = simple8b.encode(ids)
        file.write(words.astype("<u8"))
        block_words.append(n_words + block_starts)
        block_tokens.append(
            n_tokens + np.arange(len(block_starts)) * simple8b.BLOCK_VALUES
        )
        doc_ids.append(chunk_doc_ids.fill_null(0).to_numpy().copy())
        doc_lengths.append(lengths)
        n_words = n_words + len(words)
        n_tokens = n_tokens + len(ids)
        n_null_ids = n_null_ids + chunk_doc_ids.null_count
        if n_tokens >= shard_tokens:
            break
    doc_tokens = lengths_to_offsets(np.concatenate(doc_lengths))
    footer = [
        n_words,
        sum(map(len, block_words)),
        len(doc_tokens) - 1,
        n_null_ids,
        MAGIC,
    ]
    index = [
        *block_words,
        [n_words],
        *block_tokens,
        [n_tokens],
        *doc_ids,
        doc_tokens,
        footer,
    ]
    file.write(np.concatenate(index).astype("<i8"))
    return len(doc_tokens) - 1, n_tokens


def _read_shards(
    spark: SparkSession, path: str, build_column: Callable, column_ddl: str
) -> DataFrame:
    uri = qualify_path(spark, f"{path}/shards")

    def read_partition(batches: BatchIterator) -> Iterator[BatchColumns]:
        fs, shard_dir = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                shard = Shard.open(file)
                for doc_slice in slice_by_offsets(shard.doc_tokens, _TOKENS_PER_READ):
                    offsets = shard.doc_tokens[doc_slice.start : doc_slice.stop + 1]
                    values = build_column(
                        shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield shard.doc_ids[doc_slice], entry["start"] + offsets[
                        :-1
                    ], np.diff(offsets), values

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return map_batches(
        partitioned_manifest,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}",
    )
