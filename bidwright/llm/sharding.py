"""Partition ordered rows into shards, minimising the maximum shard size using only built-in Spark functions."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.llm.frames import spare_name, store
from bidwright.llm.prefix_sums import with_prefix_sums

# Ranges with at most this many offsets are collected in full. Larger ones are split into at most this many bins.
PAGE_OFFSETS = 1024


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group: Column, order: Sequence[Column]
) -> DataFrame:
    """Add each row's `shard` (0 to `n_shards` - 1) and `slot` (its consecutive index within the shard).

    Rows are sorted by `group`, then `order`. Shards are contiguous and never split a group. Binary search
    finds the minimum capacity at which greedy packing needs at most `n_shards`, and no shard exceeds it.
    Any slack at that capacity is used to position the boundaries so that shard sizes are balanced.

    Null and negative sizes count as 0, and null is a valid group key. Tied rows get consecutive slots.
    Shards are empty only if there are too few groups of positive size. Empty input returns no rows.
    Existing columns are preserved unless an output column has the same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key, weight, offset, row_num = map(
        spare_name, ("group", "size", "offset", "number")
    )
    df = df.withColumns({key: group, weight: F.greatest(size.cast("long"), F.lit(0))})
    df = store(
        with_prefix_sums(
            df, {offset: F.col(weight), row_num: F.lit(1)}, [F.col(key), *order]
        )
    )
    agg_exprs = [
        F.min(offset).alias("offset"),
        F.min(row_num).alias("first_row"),
        F.sum(weight).alias("size"),
    ]
    groups = store(df.groupBy(key).agg(*agg_exprs).drop(key))

    boundaries = minimax_cuts(groups, n_shards)
    row_at = dict(
        groups.filter(F.col("offset").isin(boundaries))
        .groupBy("offset")
        .agg(F.min("first_row"))
        .collect()
    )
    first_rows = [0, *(row_at[boundary] for boundary in boundaries)]
    shard = _find_interval(F.col(row_num), first_rows, 0)
    sharded = df.withColumns(
        {
            "shard": shard,
            "slot": F.col(row_num) - F.lit(first_rows).cast("array<long>")[shard],
        }
    )
    return sharded.drop(key, weight, offset, row_num)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to one new directory per shard. File names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def minimax_cuts(groups: DataFrame, n_shards: int) -> list[int]:
    """Return the start offset of every shard after the first, given groups with `offset` and `size` columns.

    The search runs on a coarse histogram of the offsets. Spark then refines the ranges it visited, and the
    search repeats until it uses only exact offsets. The amount collected to the driver grows with the shard
    count and the logarithm of the data size.
    """
    total, max_group_size, count = groups.agg(
        F.sum("size"), F.max("size"), F.count("*")
    ).first()
    if not total:
        return []
    histogram = _OffsetHistogram(groups, total, count)
    while True:
        boundaries = _balanced_cuts(
            histogram, n_shards, _smallest_capacity(histogram, n_shards, max_group_size)
        )
        if not histogram.refine():
            return boundaries


class _OffsetRange(NamedTuple):
    """A range of `count` offsets from `first` to `last` that differ only in their lowest `bits` bits."""

    first: int
    last: int
    count: int
    bits: int


class _OffsetHistogram:
    """Histogram of valid shard boundaries. Every offset in an unrefined range is assumed to be valid."""

    def __init__(self, groups: DataFrame, total: int, count: int) -> None:
        self.total = total
        self._offsets = groups.filter(F.col("offset") < total).select("offset")
        self._doubts = {_OffsetRange(0, total, count, total.bit_length())}
        self._stretches = [_OffsetRange(total, total, 1, 0)]
        self.refine()

    def around(self, position: int) -> tuple[int, int]:
        """Return the nearest valid boundaries at or below, and at or above, `position`."""
        position = min(max(position, 0), self.total)
        index = (
            bisect_right(
                self._stretches, position, key=lambda offset_range: offset_range.first
            )
            - 1
        )
        offset_range = self._stretches[index]
        if position > offset_range.last:
            return offset_range.last, self._stretches[index + 1].first
        if offset_range.first < position < offset_range.last:
            self._doubts.add(offset_range)
        return position, position

    def refine(self) -> bool:
        """Refine all ranges that gave approximate lookups in a single job. Return False if there were none."""
        if not self._doubts:
            return False
        requests = defaultdict(list)
        for first, _, count, bits in self._doubts:
            split_bits = min(2 * count // PAGE_OFFSETS, PAGE_OFFSETS - 1).bit_length()
            requests[
                bits, 0 if count <= PAGE_OFFSETS else max(bits - split_bits, 0)
            ].append(first >> bits)
        cases = [
            F.when(F.shiftright("offset", bits).isin(bins), shift)
            for (bits, shift), bins in requests.items()
        ]
        matched = self._offsets.withColumn("bits", F.coalesce(*cases)).filter(
            "bits IS NOT NULL"
        )
        subranges = matched.groupBy("bits", F.expr("shiftright(offset, bits)")).agg(
            F.min("offset").alias("first"),
            F.max("offset").alias("last"),
            F.count("*").alias("count"),
        )
        refined = [
            _OffsetRange(*row)
            for row in subranges.select(*_OffsetRange._fields).collect()
        ]
        self._stretches = sorted(
            [
                *refined,
                *(known for known in self._stretches if known not in self._doubts),
            ]
        )
        self._doubts = set()
        return True


def _smallest_capacity(
    hist: _OffsetHistogram, n_shards: int, max_group_size: int
) -> int:
    mean = -(-hist.total // n_shards)
    low = max(mean, max_group_size)
    high = mean + max_group_size
    while low < high:
        capacity, end_offset = (low + high) // 2, 0
        for _ in range(n_shards):
            end_offset = hist.around(end_offset + capacity)[0]
        low, high = (
            (low, capacity) if end_offset == hist.total else (capacity + 1, high)
        )
    return low


def _balanced_cuts(hist: _OffsetHistogram, n_shards: int, capacity: int) -> list[int]:
    """Choose boundaries closest to an even split, within the limits set by backward and forward greedy packing.

    Each boundary leaves at least one group per remaining shard, as long as enough groups remain.
    """
    earliest, latest = [hist.total], [hist.total]
    for _ in range(n_shards - 1):
        earliest.append(hist.around(earliest[-1] - capacity)[1])
        latest.append(hist.around(latest[-1] - 1)[0])
    boundaries, start = [], 0
    for n_remaining in range(n_shards - 1, 0, -1):
        target = start + (hist.total - start) // (n_remaining + 1)
        below, above = hist.around(target)
        nearest = min(
            below if target - below <= above - target else above, latest[n_remaining]
        )
        start = min(
            max(nearest, earliest[n_remaining], hist.around(start + 1)[1]),
            hist.around(start + capacity)[0],
        )
        if start == hist.total:
            break
        boundaries.append(start)
    return boundaries


def _find_interval(value: Column, starts: Sequence[int], base: int) -> Column:
    """Build a binary search expression for `base` plus the index of the last of the sorted `starts` <= `value`."""
    if len(starts) == 1:
        return F.lit(base)
    mid = len(starts) // 2
    lower = _find_interval(value, starts[:mid], base)
    upper = _find_interval(value, starts[mid:], base + mid)
    return F.when(value < starts[mid], lower).otherwise(upper)
