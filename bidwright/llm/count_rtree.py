"""An R-tree for Jaccard similarity search over sets summarised as count vectors."""

import numpy as np

from bidwright.llm.arrays import concat_ranges

FAN_OUT = 8


def is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether sets with the given sizes and overlap have a Jaccard similarity of at least `threshold_pct`."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class CountRTree:
    """An R-tree that indexes each set as a point whose coordinates are its element counts per hash bucket.

    Two sets share at most the smaller count in each bucket, so the sum of element-wise minima is an upper
    bound on their overlap. Using a bounding box's upper corner extends the bound to every set in the box.
    The tree is bulk-loaded bottom-up, with points sorted by their largest bucket and then by set size.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = np.lexsort((sizes, points.argmax(axis=1)))
        # Each level stores only what the bound needs: every node's upper corner and minimum set size.
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > 1:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FAN_OUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs not pruned by the bound, as arrays of query and indexed set positions."""
        queries = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for corners, min_sizes in self._levels:
            n_children = np.minimum(len(min_sizes) - nodes * FAN_OUT, FAN_OUT)
            queries = np.repeat(queries, n_children)
            nodes = concat_ranges(nodes * FAN_OUT, n_children)
            max_overlap = np.minimum(points[queries], corners[nodes]).sum(axis=1)
            is_candidate = is_similar(
                max_overlap,
                sizes[queries],
                np.maximum(min_sizes[nodes], max_overlap),
                threshold_pct,
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
        return queries, self._order[nodes]
