"""BPE merges that convert pre-token bytes into token ids using a ranked vocabulary."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchside.llm.arrays import RaggedArray

Ranks = dict[bytes, int]

# Pre-tokens up to this many bytes are merged in a vectorised batch; longer ones individually.
_MAX_SHORT_TOKEN_BYTES = 64
_NO_MERGE = (1 << 31) - 1


def tokens_by_id(ranks: Ranks) -> pa.Array:
    """Return token bytes indexed by id, with nulls for ids missing from the vocabulary."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )


class MergeTable(NamedTuple):
    """A vocabulary with a sorted lookup table from mergeable id pairs to merged token ids."""

    ranks: Ranks
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Ranks) -> MergeTable:
        """Build the table from a vocabulary, which must contain all 256 single-byte tokens."""
        merge_rules = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        pairs, merged = np.array([(-1, _NO_MERGE), *merge_rules]).T.copy()
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(ranks, tokens_by_id(ranks), byte_ids, pairs, merged)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as little-endian 32-bit integers."""
        raw = RaggedArray.of_bytes(pre_tokens, np.uint8)
        vocab_ids = (
            pc.index_in(pre_tokens.cast(self.tokens.type), self.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = vocab_ids >= 0
        is_long = raw.lengths > _MAX_SHORT_TOKEN_BYTES
        initial_ids = RaggedArray(self.byte_ids[raw.values], raw.offsets)
        initial_ids.values[raw.offsets[:-1][in_vocab]] = vocab_ids[in_vocab]
        ids = self._merge_all(
            initial_ids.where((raw.places == 0) | ~(in_vocab | is_long)[raw.owners])
        )
        long_pre_tokens = pre_tokens.filter(is_long).cast(pa.binary()).to_pylist()
        long_ids = [
            np.array(merge_bytes(pre_token, self.ranks), "<i4").tobytes()
            for pre_token in long_pre_tokens
        ]
        batch_ids = RaggedArray(ids.values.astype("<i4"), ids.offsets).to_bytes()
        return pc.replace_with_mask(batch_ids, is_long, pa.array(long_ids, pa.binary()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left << 32 | right).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        idx = np.searchsorted(self.pairs, unique_pairs, "right") - 1
        return np.where(self.pairs[idx] == unique_pairs, self.merged[idx], _NO_MERGE)[
            pairs.indices
        ]

    def _merge_all(self, initial_ids: RaggedArray) -> RaggedArray:
        """Repeatedly merge the lowest-rank pair in every pre-token, breaking ties leftmost."""
        ids, offsets = initial_ids
        ranks = self._rank(ids, np.roll(ids, -1))
        while len(ids):
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            if not can_merge.any():
                break
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions] = ranks[positions]
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            positions -= np.arange(len(positions))
            offsets[1:] -= np.cumsum(can_merge)
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._rank(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )
        return RaggedArray(ids, offsets)


def merge_bytes(pre_token: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token by merging adjacent pairs in rank order, breaking ties leftmost.

    A heap of candidate merges keeps this fast for pre-tokens of any length.
    """
    if pre_token in ranks:
        return [ranks[pre_token]]
    size = len(pre_token)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size - 1))
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int, end: int) -> None:
        rank = ranks.get(pre_token[start:end])
        if rank is not None:
            heapq.heappush(merge_heap, (rank, start, end))

    for start in range(size - 1):
        push_candidate(start, start + 2)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = token_end[start]
        if middle == size or token_end[middle] != end:
            continue
        token_end[start], token_end[middle] = end, size
        if start > 0:
            push_candidate(prev_start[start], end)
        if end < size:
            prev_start[end] = start
            push_candidate(start, token_end[end])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : token_end[start]]])
        start = token_end[start]
    return ids
