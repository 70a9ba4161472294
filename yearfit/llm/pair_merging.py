"""Byte pair encoding (BPE) of pre-tokenised pieces: merge the lowest-ranked adjacent pair first, leftmost on ties."""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from yearfit.llm.batches import lengths_to_offsets, to_byte_buffers

# Pieces of up to this many bytes use vectorised merging, one per matrix row. Its cost is quadratic in piece length.
MAX_ROW_WIDTH = 48

_NO_RANK = 2**31 - 1


class PairMerger:
    """Applies BPE merges for a vocabulary whose token ids are also merge ranks. ``tokens`` maps each id to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(self._key(left, right))
        self._joined = np.append(merged, _NO_RANK).astype(np.int32)

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each piece. Pieces must be non-empty."""
        data, offsets = to_byte_buffers(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each piece's token ids are written starting at its byte offset; unused positions stay -1.
        merged = np.full(len(data), -1, np.int32)
        merged[starts] = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        is_short, is_long = (
            (merged[starts] < 0) & mask
            for mask in (lengths <= MAX_ROW_WIDTH, lengths > MAX_ROW_WIDTH)
        )
        for row_starts, ids in self._merge_rows(
            data, starts[is_short], lengths[is_short]
        ):
            merged[row_starts[:, None] + np.arange(ids.shape[1])] = ids
        for start, length in zip(starts[is_long], lengths[is_long]):
            ids = self._merge_long(data[start : start + length].tobytes())
            merged[start : start + len(ids)] = ids
        return merged[merged >= 0], np.diff(lengths_to_offsets(merged >= 0)[offsets])

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (len(self.tokens) + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._joined[
            self._pairs.get_indexer(self._key(left, right).ravel())
        ].reshape(left.shape)

    def _merge_rows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the start offsets and token ids of fully merged pieces, grouped by token count in descending order.

        Each row holds a piece's tokens between two sentinels that never merge. Each step merges one pair in every
        row, and the pieces that are one byte shorter are then appended to the matrix.
        """
        max_width = lengths.max(initial=0)
        row_starts = starts[:0]
        ids = np.zeros((0, max_width + 2), np.int32)
        ranks = np.zeros((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_ids = np.full((len(new_starts), width + 2), len(self.tokens), np.int32)
            new_ids[:, 1:-1] = self._byte_ids[
                data[new_starts[:, None] + np.arange(width)]
            ]
            row_starts = np.append(row_starts, new_starts)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank(new_ids[:, :-1], new_ids[:, 1:])])
            pos = ranks.argmin(axis=1)
            yield row_starts[pos == 0], ids[pos == 0, 1:-1]

            active = np.flatnonzero(pos)
            keep_mask = (np.arange(width + 2) != pos[:, None]) & (pos[:, None] > 0)
            row_starts, pos, merged_ids, rows = (
                row_starts[active],
                pos[active],
                ranks[active, pos[active]],
                np.arange(len(active)),
            )
            ids = ids[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            ids[rows, pos] = merged_ids
            ranks[rows, pos - 1] = self._rank(ids[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._rank(merged_ids, ids[rows, pos + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a piece of any length in near-linear time, using a heap of pairs over a linked list of tokens."""
        get_rank, size = self._ranks.get, len(piece)
        # Per byte offset: the end of the token starting there (0 if none), and the start of the previous token.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : ends[stop]])) is not None
            ):
                heapq.heappush(heap, (rank, start, ends[stop]))
        return [
            get_rank(piece[start:stop])
            for start, stop in zip(range(size), ends)
            if stop
        ]
