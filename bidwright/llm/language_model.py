"""Document scoring with a hierarchical Pitman-Yor bigram model, fitted to the corpus by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow
it. Each table adds a customer to the shared root restaurant, whose base distribution is uniform over the
vocabulary plus one unknown token.

Nothing is pruned or broadcast. The vocabulary is partitioned into slices, and bigrams are partitioned into a grid
of cells by the slices of their two words. A Gibbs sweep resamples all cells in parallel, given the totals of their
two slices, and then all slices of the root. Within a sweep, cells use the root state from the previous sweep.
"""

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bidwright.llm.bigram_grid import (
    RESPONSE_SCHEMA,
    CELL_SCHEMA,
    CONTEXT,
    DISH,
    REQUEST_SCHEMA,
    SCORE_SCHEMA,
    COUNTS_SCHEMA,
    TOTALS_SCHEMA,
    BigramGrid,
    Sweep,
)
from bidwright.llm.frames import group_round_robin, store
from bidwright.llm.restaurants import PitmanYor
from bidwright.llm.token_blocks import TokenBlocks, build_token_blocks

# Approximate maximum number of words per slice. Bounds the size of the arrays sent to each cell.
SLICE_WORDS = 4_000_000


def score_documents(
    docs: DataFrame,
    trains: Column,
    context_prior: PitmanYor = PitmanYor(discount=0.8, strength=30.0),
    root_prior: PitmanYor = PitmanYor(discount=0.6, strength=1.0),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows of `docs` (`doc_id`, `text`) where `trains` is true, and score every row.

    A text is tokenised into words (ASCII lowercased, identified by 64-bit hash) plus an end-of-text token.
    Each token's predictive probability is averaged over `samples` Gibbs sweeps following `burn_in` sweeps.

    Returns `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10
    probabilities `score` and `base_score` (smoothed unigram baseline), and `perplexity`. Null text is treated as
    empty, null ids are kept, and null in `trains` is false. Duplicate rows are counted and returned separately.
    Without training rows, all scores are 0. The result depends only on the input rows and `seed`.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("burn_in must not be negative, and samples must be positive")
    columns = [
        F.col("doc_id").cast("long"),
        F.coalesce(trains, F.lit(False)),
        F.col("text").cast("binary"),
    ]
    corpus = build_token_blocks(docs.select(columns).toDF("doc_id", "trains", "text"))
    shards_per_slice = max(
        min(isqrt(corpus.n_shards), SLICE_WORDS // corpus.shard_width), 1
    )
    n_slices = -(-corpus.n_shards // shards_per_slice)
    width = shards_per_slice * corpus.shard_width
    grid = BigramGrid(
        n_slices,
        width,
        corpus.n_training_tokens,
        corpus.n_training_words,
        context_prior,
        root_prior,
        seed,
    )

    requests = corpus.blocks.drop("doc_ids", "counts").mapInArrow(
        grid.ask, REQUEST_SCHEMA
    )
    cells = store(
        _group_by_cell(requests, grid).applyInArrow(
            lambda cell_requests: grid.count(cell_requests), CELL_SCHEMA
        )
    )
    chain = _run_gibbs_sampler(grid, cells, burn_in + samples)[burn_in:]
    scores = _score(grid, corpus, requests, chain)
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {
            "train_tokens": F.lit(corpus.n_training_tokens).cast("long"),
            "perplexity": perplexity,
        }
    )


def _run_gibbs_sampler(
    grid: BigramGrid, cells: DataFrame, n_sweeps: int
) -> list[tuple[Sweep, DataFrame]]:
    """Return the initial state and each subsequent sweep, paired with its materialised slice totals."""

    def sum_counts(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield grid.add_up(counts)

    # A singleton bigram always has exactly one table, so only repeated bigrams need resampling.
    by_slice = cells.select(F.inline("lone")).groupBy("slice", "role")
    singletons = store(by_slice.applyInArrow(sum_counts, COUNTS_SCHEMA))
    repeated = cells.drop("lone")

    def run_sweep(
        prev_sweep: Sweep | None, totals: DataFrame | None
    ) -> tuple[Sweep, DataFrame]:
        def resample_cell(cell: pa.Table, slice_totals: pa.Table) -> pa.Table:
            return grid.reseat(cell, slice_totals, prev_sweep)

        def sample_root(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield grid.seat_root(counts, prev_sweep)

        if prev_sweep is None:
            counts = repeated.mapInArrow(grid.seat_first, COUNTS_SCHEMA)
        else:
            counts = (
                _group_by_cell(repeated, grid)
                .cogroup(_replicate_to_cells(totals, grid))
                .applyInArrow(resample_cell, COUNTS_SCHEMA)
            )
        totals = store(
            counts.union(singletons)
            .groupBy("slice", "role")
            .applyInArrow(sample_root, TOTALS_SCHEMA)
        )
        root_counts = (
            totals.filter(F.col("role") == DISH)
            .select("n_customers", "n_tables")
            .collect()
        )
        sweep_number = 0 if prev_sweep is None else prev_sweep.number + 1
        return (
            Sweep(
                sweep_number,
                sum(row[0] for row in root_counts),
                sum(row[1] for row in root_counts),
            ),
            totals,
        )

    chain = [run_sweep(None, None)]
    for _ in range(n_sweeps):
        chain.append(run_sweep(*chain[-1]))
    return chain


def _score(
    grid: BigramGrid,
    corpus: TokenBlocks,
    requests: DataFrame,
    chain: list[tuple[Sweep, DataFrame]],
) -> DataFrame:
    sweeps, totals = zip(*chain)

    def score_requests(cell_requests: pa.Table, slice_totals: pa.Table) -> pa.Table:
        return grid.answer(cell_requests, slice_totals, sweeps)

    def aggregate_scores(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return grid.sum_up(block, block_responses)

    slice_totals = _replicate_to_cells(reduce(DataFrame.union, totals), grid)
    responses = store(
        _group_by_cell(requests, grid)
        .cogroup(slice_totals)
        .applyInArrow(score_requests, RESPONSE_SCHEMA)
    )
    return (
        corpus.blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(aggregate_scores, SCORE_SCHEMA)
    )


def _group_by_cell(df: DataFrame, grid: BigramGrid) -> GroupedData:
    return group_round_robin(df, "cell", grid.n_slices**2)


def _replicate_to_cells(totals: DataFrame, grid: BigramGrid) -> GroupedData:
    """Replicate each slice's context totals across its grid row, and its next-word (`DISH`) totals down its column."""
    own_slice = F.col("slice")
    other_slice = F.col("other")
    cell = F.when(
        F.col("role") == CONTEXT, own_slice * grid.n_slices + other_slice
    ).otherwise(other_slice * grid.n_slices + own_slice)
    replicated = totals.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(grid.n_slices - 1)))
    )
    return _group_by_cell(
        replicated.select(cell.alias("cell"), "sweep", "role", "customers", "tables"),
        grid,
    )
