"""K-d tree partitioning of feature space into cells with roughly equal point counts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tastevin.functions.arrays import apply_to_points, to_matrix

# The tree is sent to every task at ten bytes per cell, so cap it at 2^22 cells.
MAX_DEPTH = 22
# Tree levels added per pass over the data, and points sampled for each new cell.
LEVELS_PER_PASS = 11
SAMPLE_PER_CELL = 64


def depth_for(n_points: int, cell_points: int) -> int:
    """Return the tree depth at which even splits leave at most ``cell_points`` points per cell."""
    return (max(n_points - 1, 0) // cell_points).bit_length()


class Cells(NamedTuple):
    """A k-d tree stored as a complete binary tree, where node ``i`` has children ``2i, 2i + 1``.

    A point goes to the right child when its value on the node's axis exceeds the split threshold.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def uncut(cls, depth: int) -> "Cells":
        """Create an unsplit tree of ``2^depth`` cells, the first of which covers all space."""
        return cls(np.zeros(2**depth, np.int16), np.full(2**depth, np.inf))

    @classmethod
    def of_matrix(cls, points: np.ndarray, depth: int) -> "Cells":
        """Build a tree from median splits, choosing each axis by spread and split balance."""
        cells = cls.uncut(depth)
        stack = [(1, points)]
        while stack:
            node, subset = stack.pop()
            if node >= cells.count:
                continue
            sample = subset[:: len(subset) // 512 + 1]
            medians = np.sort(sample, axis=0)[len(sample) // 2]
            # Points that tie with the median may all go to either side.
            thresholds = np.array([medians, np.nextafter(medians, -np.inf)])
            balance = 0.5 - np.abs((sample[:, None] > thresholds).mean(axis=0) - 0.5)
            scores = balance * np.abs(sample - medians).mean(axis=0)
            if scores.max() > 0:
                threshold_idx, axis = np.unravel_index(scores.argmax(), scores.shape)
                cells.axes[node], cells.cuts[node] = (
                    axis,
                    thresholds[threshold_idx, axis],
                )
                above = subset[:, axis] > cells.cuts[node]
                stack += [(2 * node, subset[~above]), (2 * node + 1, subset[above])]
        return cells

    @classmethod
    def of_table(cls, points: DataFrame, n_points: int, depth: int) -> "Cells":
        """Build a tree from a DataFrame. Each pass splits all cells in parallel using samples.

        Sampling only affects where the splits fall; the join is correct for any splits.
        """
        return cls.uncut(0).refined(points, n_points, depth)

    def refined(self, points: DataFrame, n_points: int, depth: int) -> "Cells":
        """Return this tree, subdivided as needed to reach ``depth`` (capped at ``MAX_DEPTH``)."""
        cells = self
        while (levels := min(LEVELS_PER_PASS, min(depth, MAX_DEPTH) - cells.depth)) > 0:
            sample_size = SAMPLE_PER_CELL * max(cells.count << levels, 256)
            stride = max(1, n_points // sample_size)
            sample = points.filter(f"pmod(xxhash64('cuts', row_id), {stride}) = 0")
            cells = cells._subdivided(sample, levels)
        return cells

    @property
    def count(self) -> int:
        """The number of cells."""
        return len(self.cuts)

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf cell."""
        return self.count.bit_length() - 1

    def inside(self, cell: int, depth: int) -> "Cells":
        """Return the subtree rooted at ``cell`` on level ``depth``."""
        levels = range(self.depth - depth)
        level_nodes = (
            ((2**depth + cell) << level) + np.arange(2**level) for level in levels
        )
        nodes = np.concatenate([[0], *level_nodes])
        return Cells(self.axes[nodes], self.cuts[nodes])

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.count

    def column(self) -> Column:
        """Return a column expression for the cell id of each row's ``point``."""
        return (
            apply_to_points(self.locate, col("point")).cast("int")
            if self.depth
            else lit(0)
        )

    def within(
        self, points: np.ndarray, radii: np.ndarray, power: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of points whose radius overlaps it in the given norm."""
        root_box = np.repeat([[-np.inf], [np.inf]], points.shape[1], 1)
        by_axis = points.T.copy()
        budgets = radii**power * (1 + 1e-9) + np.finfo(float).tiny
        stack = [(1, root_box, np.arange(len(points)), budgets)]
        while stack:
            node, box, rows, budgets = stack.pop()
            if node >= self.count:
                yield node - self.count, rows
                continue
            axis, threshold = self.axes[node], self.cuts[node]
            if threshold == np.inf:
                stack.append((2 * node, box, rows, budgets))
                continue
            values = by_axis[axis].take(rows)
            axis_cost = np.abs(values - values.clip(*box[:, axis])) ** power
            for side in (0, 1):
                child_box = box.copy()
                child_box[1 - side, axis] = threshold
                remaining = budgets - (
                    np.abs(values - values.clip(*child_box[:, axis])) ** power
                    - axis_cost
                )
                if len(in_range := np.flatnonzero(remaining >= 0)):
                    stack.append(
                        (
                            2 * node + side,
                            child_box,
                            rows.take(in_range),
                            remaining.take(in_range),
                        )
                    )

    def _subdivided(self, sample: DataFrame, levels: int) -> "Cells":
        max_rows = 2 * SAMPLE_PER_CELL * max(1 << levels, 256)

        def split_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Cap the rows: with skewed splits, as in sparse data, one cell gets most of the sample.
            rows = next(batches).sort_by("turn")[:max_rows]
            for batch in batches:
                rows = pa.concat_batches([rows, batch]).sort_by("turn")[:max_rows]
            subtree = Cells.of_matrix(to_matrix(rows["point"]), levels)
            # Map to global node ids: a node at subtree level l shifts by 2^l per preceding cell.
            nodes = np.arange(1, subtree.count)
            strides = np.repeat(2 ** np.arange(levels), 2 ** np.arange(levels))
            nodes = nodes + (self.count + rows["cell"][0].as_py() - 1) * strides
            yield pa.record_batch(
                {"node": nodes, "axis": subtree.axes[1:], "cut": subtree.cuts[1:]}
            )

        sort_key = xxhash64("row_id").alias("turn")
        grouped = sample.select(self.column().alias("cell"), sort_key, "point").groupBy(
            "cell"
        )
        splits = grouped.applyInArrow(
            split_cell, "node bigint, axis smallint, cut double"
        ).toArrow()
        tree = Cells.uncut(self.depth + levels)
        tree.axes[: self.count], tree.cuts[: self.count] = self
        nodes = splits["node"].to_numpy()
        tree.axes[nodes], tree.cuts[nodes] = splits["axis"], splits["cut"]
        return tree
