"""Find the word shingles shared between texts in a corpus.

Shingles that occur in exactly the same texts are interchangeable, so they are aggregated into one
*bundle*. A passage shared by two texts becomes one row instead of hundreds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm import arrays
from bidwright.llm.frames import group_round_robin, store
from bidwright.llm.words import Words

# Bytes of text per inverted index chunk. Each bucket receives roughly one chunk's worth of shingles.
CHUNK_BYTES = 6 << 20

_POSTINGS_SCHEMA = (
    "bucket long, shingles binary, owners binary, n_texts binary, "
    "members array<struct<owner: long, node: long, weight: long>>"
)
_COUNTS_SCHEMA = "owner long, node long, weight long, bundle long, frequency long"


def shared_shingles(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's shingle set `size` and its bundles.

    `texts` must be materialised and have the columns `node` (positive and unique), `text` and `n_bytes`.
    A bundle row holds the `node`, `bundle` id, `weight` (shingle count) and `frequency` (document frequency).
    Shingles unique to one text count towards its size but belong to no bundle.

    Each chunk emits a shingle once, with an *owner* id representing all texts in the chunk that contain it.
    This limits skew: even a shingle found in every text adds only one entry per chunk to its bucket.
    """
    n_buckets = (texts.agg(F.sum("n_bytes")).first()[0] or 0) // CHUNK_BYTES + 1
    postings = texts.select("node", "text").mapInArrow(
        partial(_build_postings, shingle_words, n_buckets), _POSTINGS_SCHEMA
    )
    counts = store(
        group_round_robin(postings, "bucket", n_buckets).applyInArrow(
            _bundle_shingles, _COUNTS_SCHEMA
        )
    )
    members = counts.filter("node IS NOT NULL")
    bundles = (
        counts.filter("node IS NULL")
        .groupBy("owner", "bundle", "frequency")
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = members.groupBy("node").agg(F.sum("weight").alias("size"))
    return sizes, bundles.join(members.select("owner", "node"), "owner").drop("owner")


def _shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes, with a parallel array of node ids."""
    words = Words(batch["text"], fold_case=True)
    text_idx, window_starts = words.windows(shingle_words, or_whole=True)
    shingles = words.ngram_hashes(shingle_words)[window_starts]
    for start, end in pairwise(arrays.run_offsets(text_idx).tolist()):
        shingles[start:end].sort()
    unique_idx = arrays.run_offsets(shingles, text_idx)[:-1]
    return (
        shingles[unique_idx],
        np.asarray(batch["node"]).view(np.uint64)[text_idx[unique_idx]],
    )


def _build_postings(
    shingle_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.slice_batches(batches, CHUNK_BYTES):
        shingle_sets = [
            _shingle_sets(batch, shingle_words)
            for batch in arrays.slice_batches([chunk])
        ]
        shingles, nodes = map(np.concatenate, zip(*shingle_sets))
        if not len(shingles):
            continue
        order = np.argsort(shingles)
        shingles, nodes = shingles[order], nodes[order]
        offsets = arrays.run_offsets(shingles)
        run_starts = offsets[:-1]
        n_texts = np.diff(offsets)
        owners = np.where(
            n_texts == 1,
            nodes[run_starts],
            np.add.reduceat(arrays.mix64(nodes), run_starts),
        )
        members = (
            _count_row_occurrences(owner=np.repeat(owners, n_texts), node=nodes)
            .to_struct_array()
            .combine_chunks()
        )

        buckets = arrays.assign_buckets(shingles[run_starts], n_buckets)
        bounds = arrays.run_offsets(buckets)
        yield pa.record_batch(
            {
                "bucket": buckets[bounds[:-1]],
                "shingles": arrays.pack_segments(
                    shingles[run_starts], bounds, arrays.pack_ascending
                ),
                "owners": arrays.pack_segments(owners, bounds),
                "n_texts": arrays.pack_segments(n_texts, bounds),
                # Spread the owner-to-node mapping evenly across the rows so that one pass produces both tables.
                "members": arrays.to_list_array(
                    members, np.linspace(0, len(members), len(bounds)).astype(np.int32)
                ),
            }
        )


def _bundle_shingles(bucket: pa.Table) -> pa.Table:
    """Group shared shingles into bundles. A bundle id is the sum of its node hashes, so it is stable across buckets."""
    shingles, _ = arrays.unpack_segments(bucket["shingles"], arrays.unpack_ascending)
    order = np.argsort(shingles)
    offsets = arrays.run_offsets(shingles[order])
    n_texts = arrays.unpack_segments(bucket["n_texts"])[0][order]
    frequencies = np.add.reduceat(n_texts, offsets[:-1])
    n_entries = np.diff(offsets)
    is_shared = np.repeat(frequencies > 1, n_entries)
    owners = arrays.unpack_segments(bucket["owners"])[0].view(np.uint64)[
        order[is_shared]
    ]
    frequencies, n_entries = frequencies[frequencies > 1], n_entries[frequencies > 1]
    hash_sums = np.where(n_texts[is_shared] == 1, arrays.mix64(owners), owners)
    bundles = arrays.segment_sums(
        hash_sums, arrays.lengths_to_offsets(n_entries), np.uint64
    )
    counts = _count_row_occurrences(
        owner=owners,
        bundle=np.repeat(bundles, n_entries),
        frequency=np.repeat(frequencies, n_entries),
    )
    members = pa.Table.from_struct_array(bucket["members"].combine_chunks().flatten())
    return pa.concat_tables([members, counts], promote_options="default")


def _count_row_occurrences(**columns: np.ndarray) -> pa.Table:
    """Return the distinct rows of the given 64-bit columns, with their occurrence counts as `weight`."""
    table = pa.table({name: values.view(np.int64) for name, values in columns.items()})
    counts = table.group_by(list(columns), use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.select([*columns, "count_all"]).rename_columns([*columns, "weight"])
