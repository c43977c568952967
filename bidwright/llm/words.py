"""Words and word n-grams of many texts at once. A word is a run of anything but ASCII white space."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bidwright.llm.arrays import mix64, lengths_to_offsets, concat_ranges, segment_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 over the golden ratio: an odd multiplier without structure.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """The number of words of a text, 0 for null, with built-in functions only."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets of the texts. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """The words of a column of texts, numbered through all texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words `offsets[t]` up to `offsets[t + 1]`.
    With `fold_case`, the letters A to Z count as a to z.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        data, self.byte_offsets = text_bytes(texts)
        self.data = (
            data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
            if fold_case
            else data
        )
        self.in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = self.in_word[1:] & self.in_word[:-1]
        joined[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~joined[:-1])
        self.ends = np.flatnonzero(self.in_word & ~joined[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def piece(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            spare_bits = (8 * np.maximum(8 - left, 0)).view(np.uint64)
            return mix64(
                (eight_bytes_at[starts] << spare_bits)
                + left.view(np.uint64) * _GOLDEN_RATIO_64
            )

        hashes = piece(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        n_more = (lengths[long] - 1) // 8
        word = np.repeat(long, n_more)
        skipped = 8 * concat_ranges(np.ones_like(n_more), n_more)
        more = piece(self.starts[word] + skipped, lengths[word] - skipped)
        hashes[long] += segment_sums(more, lengths_to_offsets(n_more), np.uint64)
        return hashes

    def ngram_hashes(self, n: int) -> np.ndarray:
        """For each word, a hash of the `n` words from it on, or of as many as its text still has."""
        slots = np.arange(len(self)) + np.repeat(
            np.arange(len(self.counts)) * (n - 1), self.counts
        )
        spaced = np.zeros(len(self) + (len(self.counts) + 1) * (n - 1), np.uint64)
        spaced[slots] = self.hashes
        size = len(spaced) - (n - 1)
        total = spaced[:size].copy()
        for step in range(1, n):
            total *= _GOLDEN_RATIO_64
            total += spaced[step : step + size]
        return mix64(total[slots])

    def windows(self, n: int, or_whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The text and first word of each run of `n` words. With `or_whole`, a shorter text is one run."""
        n_windows = np.maximum(
            self.counts - n + 1, np.minimum(self.counts, int(or_whole))
        )
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.offsets[:-1], n_windows
        )
