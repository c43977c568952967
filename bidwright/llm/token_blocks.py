"""Encode a corpus as blocks of token ids, using a sharded vocabulary that need not fit on one machine.

Blocks exchange packed arrays with the vocabulary shards, with one entry per distinct word per block,
so even very frequent words add almost no shuffle volume.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm import arrays
from bidwright.llm.frames import store, working_tables
from bidwright.llm.words import Words

BLOCK_BYTES = 6 << 20

# Number of corpus tokens per vocabulary shard.
SHARD_TOKENS = 1_500_000

_END_TOKEN = 0

_DOCUMENTS_SCHEMA = "doc_ids array<long>, trains binary, lengths binary, tokens binary"
_RAW_BLOCK_SCHEMA = (
    f"{_DOCUMENTS_SCHEMA}, words binary, counts binary, n_tokens long, n_training long"
)
_REQUEST_SCHEMA = "shard long, block long, words binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard long, block long, ranks binary, counts binary, n_words long, n_trained long"
)
_ENCODED_BLOCK_SCHEMA = (
    f"block long, {_DOCUMENTS_SCHEMA}, numbers binary, counts binary"
)


class TokenBlocks(NamedTuple):
    """Materialized token blocks, each containing whole documents.

    Each row holds `doc_ids` plus packed per-document training flags (`trains`) and `lengths`. Its `tokens`
    index into a block-local vocabulary, which holds the ascending global token ids (`numbers`) and their
    `counts` across all training documents. Token ids for shard s start at s * `shard_width`.
    """

    blocks: DataFrame
    n_shards: int
    shard_width: int
    n_training_tokens: int
    n_training_words: int


def build_token_blocks(docs: DataFrame) -> TokenBlocks:
    """Tokenize `docs` (`doc_id`, `trains`, binary `text`) into blocks of word tokens.

    ASCII letters are lowercased, and an end token is appended to each document.
    """
    with working_tables(docs.sparkSession) as store_result:
        raw_blocks = store(
            docs.mapInArrow(_tokenize_blocks, _RAW_BLOCK_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        n_tokens, n_training = (
            total or 0
            for total in raw_blocks.agg(F.sum("n_tokens"), F.sum("n_training")).first()
        )
        n_shards = n_tokens // SHARD_TOKENS + 1

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_vocab_requests(block, n_shards)
                for block in arrays.iter_records(batches)
            )

        requests = raw_blocks.select("block", "words", "counts").mapInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        responses = store(
            requests.groupBy("shard").applyInArrow(
                _resolve_vocab_requests, _RESPONSE_SCHEMA
            )
        )
        shard_width, n_training_words = (
            total or 0
            for total in responses.agg(F.max("n_words"), F.sum("n_trained")).first()
        )

        def assign_token_ids(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            block_responses = block_responses.sort_by("shard")
            ranks, offsets = arrays.unpack_segments(
                block_responses["ranks"], arrays.unpack_ascending
            )
            token_ids = arrays.pack_ascending(
                np.repeat(
                    np.asarray(block_responses["shard"]) * shard_width, np.diff(offsets)
                )
                + ranks
            )
            counts = arrays.pack(arrays.unpack_segments(block_responses["counts"])[0])
            return block.append_column("numbers", pa.array([token_ids])).append_column(
                "counts", pa.array([counts])
            )

        docs_by_block = raw_blocks.select(
            "block", "doc_ids", "trains", "lengths", "tokens"
        ).groupBy("block")
        blocks = store_result(
            docs_by_block.cogroup(responses.groupBy("block")).applyInArrow(
                assign_token_ids, _ENCODED_BLOCK_SCHEMA
            )
        )
    return TokenBlocks(
        blocks, n_shards, max(shard_width, 1), n_training, n_training_words
    )


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(chunk["text"], fold_case=True)
        return np.insert(words.hashes, words.offsets[1:], _END_TOKEN), words.counts + 1

    for block in arrays.slice_batches(batches, BLOCK_BYTES):
        hashes, lengths = map(
            np.concatenate, zip(*map(hash_tokens, arrays.slice_batches([block])))
        )
        words, tokens = np.unique(hashes, return_inverse=True)
        is_training = np.asarray(block["trains"])
        counts = np.bincount(
            tokens[np.repeat(is_training, lengths)], minlength=len(words)
        )
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(
                    block["doc_id"], np.array([0, block.num_rows])
                ),
                "trains": [arrays.pack(is_training)],
                "lengths": [arrays.pack(lengths)],
                "tokens": [arrays.pack(tokens)],
                "words": [arrays.pack_ascending(words)],
                "counts": [arrays.pack(counts)],
                "n_tokens": [len(tokens)],
                "n_training": [counts.sum()],
            }
        )


def _build_vocab_requests(block: dict, n_shards: int) -> pa.RecordBatch:
    words = arrays.unpack_ascending(block["words"]).view(np.uint64)
    shards = arrays.assign_buckets(words, n_shards)
    shard_offsets = arrays.run_offsets(shards)
    return pa.record_batch(
        {
            "shard": shards[shard_offsets[:-1]],
            "block": np.full(len(shard_offsets) - 1, block["block"]),
            "words": arrays.pack_segments(words, shard_offsets, arrays.pack_ascending),
            "counts": arrays.pack_segments(
                arrays.unpack(block["counts"]), shard_offsets
            ),
        }
    )


def _resolve_vocab_requests(questions: pa.Table) -> pa.Table:
    """Return each requested word's rank within the shard and its total count.

    Only the first row carries the shard's vocabulary sizes (`n_words`, `n_trained`).
    """
    requested_words, offsets = arrays.unpack_segments(
        questions["words"], arrays.unpack_ascending
    )
    words, ranks = np.unique(requested_words.view(np.uint64), return_inverse=True)
    totals = np.bincount(ranks, arrays.unpack_segments(questions["counts"])[0]).astype(
        np.int64
    )
    is_first = np.arange(questions.num_rows) == 0
    return pa.table(
        {
            "shard": questions["shard"],
            "block": questions["block"],
            "ranks": arrays.pack_segments(ranks, offsets, arrays.pack_ascending),
            "counts": arrays.pack_segments(totals[ranks], offsets),
            "n_words": is_first * len(words),
            "n_trained": is_first * np.count_nonzero(totals),
        }
    )
