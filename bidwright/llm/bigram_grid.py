"""Task-level operations of the Pitman-Yor bigram model on text blocks, bigram cells and vocabulary slices."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bidwright.llm import arrays
from bidwright.llm.restaurants import PitmanYor

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1

# Word roles in the Chinese restaurant process: a restaurant's context, or a dish in the root restaurant.
CONTEXT, DISH = 0, 1

REQUEST_SCHEMA = "cell long, block long, bigrams binary, counts binary"
RESPONSE_SCHEMA = "cell int, block long, log_probabilities binary"
COUNTS_SCHEMA = "slice long, role long, places binary, customers binary, tables binary"
CELL_SCHEMA = (
    f"cell long, bigrams binary, counts binary, lone array<struct<{COUNTS_SCHEMA}>>"
)
TOTALS_SCHEMA = "sweep long, slice long, role long, customers binary, tables binary, n_customers long, n_tables long"
SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"

# IDs of independent random number streams.
_CONTEXT_OPENNESS, _CONTEXT_SEATING, _ROOT_OPENNESS, _ROOT_SEATING = range(4)


class Sweep(NamedTuple):
    """A sampling sweep's index and the root restaurant's customer and table counts after it."""

    number: int
    root_customers: int
    root_tables: int


@dataclass(frozen=True)
class BigramGrid:
    """Partitions bigrams into `n_slices` x `n_slices` cells, keyed within a cell by `context_idx * width + word_idx`.

    Sampling is seeded by sweep and grid position, so task retries are deterministic. Seating arrangements
    need not be stored, because they can be resampled from the previous sweep's totals.
    """

    n_slices: int
    width: int
    n_training_tokens: int
    n_training_words: int
    contexts: PitmanYor
    root: PitmanYor
    seed: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one request per block and cell, with its distinct bigrams and their counts in training documents."""
        for block in arrays.iter_records(batches):
            cells, bigrams, token_to_bigram = self._bigrams(block)
            is_training = np.repeat(
                arrays.unpack(block["trains"]) > 0, arrays.unpack(block["lengths"])
            )
            offsets = arrays.run_offsets(cells)
            yield pa.record_batch(
                {
                    "cell": cells[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block["block"]),
                    "bigrams": arrays.pack_segments(
                        bigrams, offsets, arrays.pack_ascending
                    ),
                    "counts": arrays.pack_segments(
                        np.bincount(
                            token_to_bigram[is_training], minlength=len(bigrams)
                        ),
                        offsets,
                    ),
                }
            )

    def count(self, requests: pa.Table) -> pa.Table:
        """Return a cell's repeated bigrams and their counts, with the aggregated singleton counts in `lone`."""
        cell = requests["cell"][0].as_py()
        bigrams, counts, _, _ = _merge_requests(requests)
        singletons = self._tallies(
            cell, bigrams[counts == 1], counts[counts == 1], counts[counts == 1]
        )
        return pa.table(
            {
                "cell": [cell],
                "bigrams": [arrays.pack_ascending(bigrams[counts > 1])],
                "counts": [arrays.pack(counts[counts > 1])],
                "lone": arrays.to_list_array(
                    singletons.to_struct_array().combine_chunks(),
                    np.array([0, singletons.num_rows]),
                ),
            }
        )

    def seat_first(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts for the initial seating, which has `customers ** discount` tables per bigram."""
        for cell in arrays.iter_records(batches):
            bigrams = arrays.unpack_ascending(cell["bigrams"])
            counts = arrays.unpack(cell["counts"])
            tables = (counts**self.contexts.discount).astype(np.int64)
            yield from self._tallies(cell["cell"], bigrams, counts, tables).to_batches()

    def reseat(
        self, repeated: pa.Table, slices: pa.Table, prev_sweep: Sweep
    ) -> pa.Table:
        """Resample the tables of a cell's repeated bigrams and return the new partial counts."""
        cell = slices["cell"][0].as_py()
        bigrams, _ = arrays.unpack_segments(
            repeated["bigrams"], arrays.unpack_ascending
        )
        counts, _ = arrays.unpack_segments(repeated["counts"])
        return self._tallies(
            cell,
            bigrams,
            counts,
            self._draw_tables(cell, bigrams, counts, slices, prev_sweep),
        )

    def add_up(self, partial_counts: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Aggregate the partial counts of one (slice, role) group into a single row."""
        slice_id, role, customers, tables = self._dense(partial_counts)
        indices = arrays.pack_ascending(np.arange(self.width))
        packed = {
            "places": [indices],
            "customers": [arrays.pack(customers)],
            "tables": [arrays.pack(tables)],
        }
        return pa.record_batch({"slice": [slice_id], "role": [role], **packed})

    def seat_root(
        self, partial_counts: Iterator[pa.RecordBatch], prev_sweep: Sweep | None
    ) -> pa.RecordBatch:
        """Compute the totals of one (slice, role) group. For `DISH`, also initialise or resample the root's tables."""
        slice_id, role, customers, tables = self._dense(partial_counts)
        if role == DISH and prev_sweep is None:
            tables = np.minimum(customers, 1)
        elif role == DISH:
            new_table_scale = self.root.draw_openness(
                prev_sweep.root_tables, self._random(prev_sweep, _ROOT_OPENNESS, 0)
            )
            new_table_weight = new_table_scale / (self.n_training_words + 1)
            tables = self.root.draw_tables(
                customers,
                new_table_weight,
                self._random(prev_sweep, _ROOT_SEATING, slice_id),
            )
        totals = {
            "sweep": 0 if prev_sweep is None else prev_sweep.number + 1,
            "slice": slice_id,
            "role": role,
            "customers": arrays.pack(customers),
            "tables": arrays.pack(tables),
            "n_customers": customers.sum(),
            "n_tables": tables.sum(),
        }
        return pa.RecordBatch.from_pylist([totals])

    def answer(
        self, requests: pa.Table, slices: pa.Table, sweeps: Sequence[Sweep]
    ) -> pa.Table:
        """Return log10 of each requested bigram's mean predictive probability over all `sweeps` but the first."""
        responses = requests.select(["cell", "block"])
        if not requests.num_rows:
            return responses.append_column(
                "log_probabilities", pa.array([], pa.binary())
            )
        cell = requests["cell"][0].as_py()
        bigrams, counts, inverse, offsets = _merge_requests(requests)
        (context, word), is_repeated = np.divmod(bigrams, self.width), counts > 1
        tables = np.minimum(counts, 1)
        prob_sum = np.zeros(len(bigrams))
        for prev_sweep, sweep in pairwise(sweeps):
            tables[is_repeated] = self._draw_tables(
                cell, bigrams[is_repeated], counts[is_repeated], slices, prev_sweep
            )
            context_customers, context_tables = _unpack_totals(slices, sweep, CONTEXT)
            root_probs = self._in_root(word, slices, sweep)
            prob_sum += self.contexts.predictive(
                counts,
                tables,
                context_customers[context],
                context_tables[context],
                root_probs,
            )
        log_probs = np.log10(prob_sum / (len(sweeps) - 1)).astype(np.float32)
        return responses.append_column(
            "log_probabilities",
            arrays.pack_segments(log_probs.view(np.uint32)[inverse], offsets),
        )

    def sum_up(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        """Sum token log probabilities into unigram and bigram scores for each document in a block."""
        (block,) = blocks.to_pylist()
        log_probs = (
            arrays.unpack_segments(responses.sort_by("cell")["log_probabilities"])[0]
            .astype(np.uint32)
            .view(np.float32)
        )
        lengths, counts, tokens = (
            arrays.unpack(block[name]) for name in ("lengths", "counts", "tokens")
        )
        offsets = arrays.lengths_to_offsets(lengths)
        unigram_log_probs = np.log10(
            (counts + SMOOTHING)
            / (self.n_training_tokens + SMOOTHING * (self.n_training_words + 1))
        )
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "trains": arrays.unpack(block["trains"]) > 0,
                "n_tokens": lengths,
                "n_known": arrays.segment_sums((counts > 0)[tokens], offsets),
                "base_score": arrays.segment_sums(
                    unigram_log_probs[tokens], offsets, np.float64
                ),
                "score": arrays.segment_sums(
                    log_probs[self._bigrams(block)[2]], offsets, np.float64
                ),
            }
        )

    def _bigrams(self, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cells and keys of a block's distinct bigrams in ascending order, and each token's bigram index.

        Every text ends in the same token, which therefore also serves as the context of a text's first word.
        """
        tokens = arrays.unpack(block["tokens"])
        slice_ids, indices = np.divmod(
            arrays.unpack_ascending(block["numbers"]), self.width
        )
        pairs, token_to_pair = np.unique(
            np.roll(tokens, 1) << 32 | tokens, return_inverse=True
        )
        context, word = pairs >> 32, pairs & 0xFFFFFFFF
        cells = slice_ids[context] * self.n_slices + slice_ids[word]
        order = np.argsort(
            cells.astype(np.min_scalar_type(self.n_slices**2)), kind="stable"
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (
            cells[order],
            (indices[context] * self.width + indices[word])[order],
            inverse_order[token_to_pair],
        )

    def _draw_tables(
        self,
        cell: int,
        bigrams: np.ndarray,
        counts: np.ndarray,
        slices: pa.Table,
        prev_sweep: Sweep,
    ) -> np.ndarray:
        if not len(bigrams):
            return counts
        context, word = np.divmod(bigrams, self.width)
        _, context_tables = _unpack_totals(slices, prev_sweep, CONTEXT)
        # All cells in a grid row share this seed, since they hold partitions of the same restaurants.
        row_rng = self._random(prev_sweep, _CONTEXT_OPENNESS, cell // self.n_slices)
        new_table_scale = self.contexts.draw_openness(context_tables, row_rng)
        new_table_weight = new_table_scale[context] * self._in_root(
            word, slices, prev_sweep
        )
        return self.contexts.draw_tables(
            counts, new_table_weight, self._random(prev_sweep, _CONTEXT_SEATING, cell)
        )

    def _in_root(self, word: np.ndarray, slices: pa.Table, sweep: Sweep) -> np.ndarray:
        customers, tables = _unpack_totals(slices, sweep, DISH)
        base_prob = 1 / (self.n_training_words + 1)
        return self.root.predictive(
            customers[word],
            tables[word],
            sweep.root_customers,
            sweep.root_tables,
            base_prob,
        )

    def _tallies(
        self, cell: int, bigrams: np.ndarray, customers: np.ndarray, tables: np.ndarray
    ) -> pa.Table:
        """Sum a cell's customers and tables by context, and its tables by word to give the root's customers."""
        counts_by_role = {
            CONTEXT: (customers, tables),
            DISH: (tables, np.zeros_like(tables)),
        }
        rows = []
        for role, slice_id, indices in zip(
            counts_by_role, divmod(cell, self.n_slices), np.divmod(bigrams, self.width)
        ):
            sums = [np.bincount(indices, counts) for counts in counts_by_role[role]]
            nonzero = np.flatnonzero(sums[0])
            packed = {
                name: arrays.pack(values[nonzero])
                for name, values in zip(("customers", "tables"), sums)
            }
            rows.append(
                {
                    "slice": slice_id,
                    "role": role,
                    "places": arrays.pack_ascending(nonzero),
                    **packed,
                }
            )
        return pa.Table.from_pylist(rows)

    def _dense(
        self, partial_counts: Iterator[pa.RecordBatch]
    ) -> tuple[int, int, np.ndarray, np.ndarray]:
        """Sum a group's rows incrementally, and return its slice, role and dense customer and table counts."""
        totals = np.zeros((2, self.width), np.int64)
        for record in arrays.iter_records(partial_counts):
            indices = arrays.unpack_ascending(record["places"])
            for total, name in zip(totals, ("customers", "tables")):
                total[indices] += arrays.unpack(record[name])
        return record["slice"], record["role"], *totals

    def _random(
        self, prev_sweep: Sweep, stream: int, grid_index: int
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed, prev_sweep.number, stream, grid_index])


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate a cell's requested bigrams. Return them with summed counts, inverse indices and request offsets."""
    requested, offsets = arrays.unpack_segments(
        requests["bigrams"], arrays.unpack_ascending
    )
    bigrams, inverse = np.unique(requested, return_inverse=True)
    counts = np.bincount(inverse, arrays.unpack_segments(requests["counts"])[0]).astype(
        np.int64
    )
    return bigrams, counts, inverse, offsets


def _unpack_totals(
    slices: pa.Table, sweep: Sweep, role: int
) -> tuple[np.ndarray, np.ndarray]:
    (row,) = np.flatnonzero(
        (np.asarray(slices["sweep"]) == sweep.number)
        & (np.asarray(slices["role"]) == role)
    )
    return arrays.unpack(slices["customers"][row].as_py()), arrays.unpack(
        slices["tables"][row].as_py()
    )
