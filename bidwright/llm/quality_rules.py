"""Text quality rules based on simple counts and length-dependent compression ratio bounds."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from bidwright.llm.frames import apply_text_udf, with_struct_fields
from bidwright.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, compression_ratio double, "
    "min_ratio double, max_ratio double, repetitive_share double, incompressible_share double"
)

# Fixed overhead of a single-block zstandard frame, independent of the text.
_FRAME_BYTES = 9


@dataclass(frozen=True)
class CompressionBands:
    """Acceptable compression ratios (compressed bytes / original bytes) for prose.

    `limits` holds (length in bytes, min ratio, max ratio) points, interpolated linearly in log length. Each chunk
    of `chunk_bytes` is checked the same way. A text is rejected if chunks that violate the same bound make up more
    than `max_odd_share` of its bytes, even if its overall ratio is within bounds.
    """

    # Wide enough for prose in Latin, Cyrillic and CJK scripts. Repetitive text falls below, and Base64 above.
    limits: tuple[tuple[int, float, float], ...] = (
        (32, 0.50, 1.00),
        (128, 0.38, 1.00),
        (256, 0.33, 0.95),
        (512, 0.29, 0.84),
        (1024, 0.25, 0.76),
        (4096, 0.20, 0.66),
        (16384, 0.17, 0.60),
        (65536, 0.15, 0.57),
        (1 << 20, 0.12, 0.55),
    )
    chunk_bytes: int = 2048
    max_odd_share: float = 0.3
    level: int = 3

    def band(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable ratio for each text length."""
        breakpoints, min_ratios, max_ratios = np.array(self.limits).T
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(breakpoints), min_ratios), np.interp(
            log_lengths, np.log(breakpoints), max_ratios
        )


def apply_quality_rules(
    docs: DataFrame,
    bands: CompressionBands | None = None,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics for each full `text`, a `kept` flag, and the rejection `reason`, if any.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
      an earlier line) and `n_repeat_words` (words covered by 5-grams that occur more than once).
    - `base_failed`: the text has fewer than `min_words` words, or more than `max_repeat_percent` are repeated.
    - `compression_ratio` with its bounds `min_ratio` and `max_ratio`, and the fractions of bytes in chunks below
      and above their bounds, `repetitive_share` and `incompressible_share`.

    Rows are evaluated independently in one pass without a shuffle, so duplicates get the same result and empty
    input returns no rows. Null text is treated as empty: its metrics are 0 and it has too few words. Other
    columns are preserved unless an output column has the same name.
    """
    bands = bands or CompressionBands()
    with_metrics = with_struct_fields(
        docs,
        apply_text_udf(
            _METRICS_SCHEMA,
            partial(_compute_metrics, bands),
            F.col("text").cast("binary"),
        ),
    )
    is_short = F.col("n_words") < min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    ratio = F.col("compression_ratio")
    max_outlier_share = bands.max_odd_share
    reason = (
        F.when(is_short, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(
            (ratio < F.col("min_ratio"))
            | (F.col("repetitive_share") > max_outlier_share),
            "repetitive",
        )
        .when(
            (ratio > F.col("max_ratio"))
            | (F.col("incompressible_share") > max_outlier_share),
            "incompressible",
        )
    )
    return with_metrics.withColumns(
        {
            "base_failed": is_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _compute_metrics(
    bands: CompressionBands, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    words = Words(texts)
    data = words.data.tobytes()
    offsets = words.byte_offsets
    raw_texts = [
        data[start:end] for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    starts_code_point = words.data & 0xC0 != 0x80
    return (
        words.counts,
        segment_sums(words.in_word & starts_code_point, offsets),
        np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        np.array([_count_duplicate_lines(text) for text in raw_texts]),
        _count_repeated_words(words),
        *_compression_metrics(bands, memoryview(data), offsets),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, ngram_starts = words.windows(REPEAT_WINDOW)
    keys = words.ngram_hashes(REPEAT_WINDOW)[ngram_starts] + text_idx.view(np.uint64)
    order = np.argsort(keys)
    occurrences = np.diff(run_offsets(keys[order]))
    repeat_starts = ngram_starts[order[np.repeat(occurrences > 1, occurrences)]]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.offsets,
    )


def _compression_metrics(
    bands: CompressionBands, data: memoryview, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    compress = zstandard.ZstdCompressor(bands.level, write_content_size=False).compress

    def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = np.array(
            [
                len(compress(data[start:end]))
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        )
        return np.clip((sizes - _FRAME_BYTES) / np.maximum(ends - starts, 1), 0, 1)

    lengths = np.diff(offsets)
    n_chunks = -(-lengths // bands.chunk_bytes)
    starts = np.repeat(offsets[:-1], n_chunks) + bands.chunk_bytes * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    ends = np.minimum(starts + bands.chunk_bytes, np.repeat(offsets[1:], n_chunks))
    chunk_ratios, (min_ratios, max_ratios) = compute_ratios(starts, ends), bands.band(
        ends - starts
    )

    def compute_byte_share(is_outlier: np.ndarray) -> np.ndarray:
        return segment_sums(
            (ends - starts) * is_outlier, lengths_to_offsets(n_chunks)
        ) / np.maximum(lengths, 1)

    text_ratios = compute_ratios(offsets[:-1], offsets[1:])
    return (
        text_ratios,
        *bands.band(lengths),
        compute_byte_share(chunk_ratios < min_ratios),
        compute_byte_share(chunk_ratios > max_ratios),
    )
