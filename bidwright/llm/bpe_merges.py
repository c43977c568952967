"""Batched BPE merging of pre-tokenized pieces, split first at boundaries that no merge can cross."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from bidwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from bidwright.llm.words import text_bytes

# Fragments up to this many bytes use the vectorized merge; longer ones are merged individually with a heap.
SHORT_FRAGMENT_LENGTH = 48

_REMOVED = -1
_LOW_32_MASK = (1 << 32) - 1


def byte_alphabet() -> str:
    """Return each byte's vocabulary character: itself if visible, otherwise a substitute from U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


class MergeRules:
    """The merge rules of a byte-level vocabulary. `suffix` marks the tokens that end a piece.

    A merge across two adjacent bytes produces a token containing both. A byte pair that occurs in no token
    is therefore a guaranteed token boundary, and the fragments on either side can be merged independently.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        rules: Sequence[Sequence[str]],
        suffix: str = "",
    ) -> None:
        alphabet = byte_alphabet()
        if any(
            char not in vocabulary or char + suffix not in vocabulary
            for char in alphabet
        ):
            raise ValueError("the vocabulary must have a token for every byte")
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array([vocabulary[char + suffix] for char in alphabet])

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self.spellings = {
            token_id: bytes(map(char_to_byte.get, token.removesuffix(suffix)))
            for token, token_id in vocabulary.items()
            if char_to_byte.keys() >= set(token)
        }
        self.joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair for token in self.spellings.values() for pair in zip(token, token[1:])
        }:
            self.joinable[left, right] = True

        ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(rules)
        }
        self._no_rule = ranks[np.iinfo(np.int64).max] = len(rules)
        self._pairs, self._ranks = np.array(sorted(ranks.items())).T.copy()
        self._results = np.array(
            [vocabulary[left + right] for left, right in rules], np.int64
        )

    def fragment_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece offsets in `data`, plus the offset of every guaranteed token boundary between them."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as the concatenated token ids of its fragments."""
        data, offsets = text_bytes(pieces)
        symbols = self._inner_ids[data]
        last_positions = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]

        boundaries = self.fragment_offsets(data, offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        is_long = lengths > SHORT_FRAGMENT_LENGTH
        self._merge_side_by_side(symbols, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._merge_by_heap(symbols[start : start + length])
        is_token = symbols != _REMOVED
        return to_list_array(
            symbols[is_token].astype(np.int32),
            lengths_to_offsets(segment_sums(is_token, offsets)),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], self._no_rule)

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place. Each vectorized pass merges the leftmost lowest-rank pair of every active fragment."""
        positions = concat_ranges(starts, lengths)
        ranks = self._rank(symbols[positions], symbols[np.roll(positions, -1)])
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_rule
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), offsets[:-1]
            )
            is_active = best >> 32 != self._no_rule
            idx = best[is_active] & _LOW_32_MASK
            merged = symbols[positions[idx]] = self._results[ranks[idx]]
            symbols[positions[idx + 1]] = _REMOVED
            ranks[idx - 1] = self._rank(symbols[positions[idx - 1]], merged)
            ranks[idx] = self._rank(
                merged, symbols[positions.take(idx + 2, mode="wrap")]
            )
            keep_mask = np.repeat(is_active, lengths)
            keep_mask[idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[is_active] - 1

    def _merge_by_heap(self, symbols: np.ndarray) -> None:
        """Merge one fragment in place in O(n log n), in the same order as the vectorized merge."""
        size = len(symbols)
        tokens = symbols.tolist()
        get_rank = self._rank_by_pair.get
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), self._no_rule]
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        heap = sorted(zip(ranks, range(size)))
        while heap[0][0] != self._no_rule:
            rank, idx = heapq.heappop(heap)
            if ranks[idx] != rank:
                continue
            removed_idx = next_idx[idx]
            tokens[idx], tokens[removed_idx] = self._results.item(rank), _REMOVED
            ranks[idx] = ranks[removed_idx] = self._no_rule
            next_idx[idx], prev_idx[next_idx[removed_idx]] = next_idx[removed_idx], idx
            for left in (prev_idx[idx], idx):
                if left >= 0 and next_idx[left] < size:
                    ranks[left] = get_rank(
                        tokens[left] << 32 | tokens[next_idx[left]], self._no_rule
                    )
                    heapq.heappush(heap, (ranks[left], left))
        symbols[:] = tokens

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))
