"""Blockwise distance computation and top-k selection for one task's bounded queries and points."""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastevin.functions.arrays import to_matrix
from tastevin.operators.neighbors.cells import Cells

# Minkowski power of each supported distance metric.
METRICS = {"euclidean": 2, "manhattan": 1}

# Maximum queries and stored points per chunk, and pairs per matrix product (to fit the CPU cache).
BLOCK_QUERIES = 2048
BLOCK_POINTS = 1024
PRODUCT_PAIRS = 2**17
# Batch size for computing exact distances of candidate pairs.
MEASURED_PAIRS = 2**12
# Once more candidate pairs than this are buffered, prune to the top k and tighten the radii.
PENDING_PAIRS = 2**19
# Fractions of a loose radius searched in successive passes, keyed by Minkowski power.
RINGS = {2: (0.3, 1.0), 1: (0.12, 1.0)}
# Maximum axes in a block's bounding polytope, which stores one extent per combination of signs.
OUTLINE_AXES = 11

# Block ids, each with the row indices of the queries to search in that block.
Visits = Iterator[tuple[int, np.ndarray]]


class Pairs(NamedTuple):
    """Row indices of queries and stored points, and the distance between them."""

    query: np.ndarray
    stored: np.ndarray
    distance: np.ndarray


class Tile:
    """An in-memory index of stored points. Queries scan only the ``blocks`` within their radius.

    A point never matches a query from the same fold.
    """

    def __init__(self, rows: pa.RecordBatch, k: int, blocks: Cells | None = None):
        self.k, self.blocks = k, blocks or Cells.uncut(0)
        self.points = to_matrix(rows["point"]) if len(rows) else np.empty((0, 0))
        self.ids, self.labels, self.folds = (
            rows[name].to_numpy() for name in ("row_id", "label", "fold")
        )
        block_ids = self.blocks.locate(self.points) if len(rows) else np.empty(0, int)
        self.order = np.argsort(block_ids, kind="stable")
        self.starts = np.searchsorted(
            block_ids[self.order], np.arange(self.blocks.count + 1)
        )
        self._outlines, self._screens = {}, {}

    def radii(self, queries: np.ndarray, folds: np.ndarray, power: int) -> np.ndarray:
        """Return a radius per query containing at least k matches, or infinity if none is known."""
        radii = np.full(len(queries), np.inf)
        if len(self.points) < self.k:
            return radii
        span = min(len(self.points), max(4 * self.k, BLOCK_POINTS))
        n_candidates = min(span, 2 * self.k)
        for block, rows in self.blocks.within(queries, np.zeros(len(queries)), power):
            stored_rows = self.order[
                min(self.starts[block], len(self.points) - span) :
            ][:span]
            centre = self.points[stored_rows[0]]
            stored = self.points[stored_rows] - centre
            for query_rows in _iter_chunks(rows, PRODUCT_PAIRS // span + 1):
                scores = (
                    np.square(stored).sum(axis=1)
                    - 2 * (queries[query_rows] - centre) @ stored.T
                )
                np.putmask(
                    scores, self.folds[stored_rows] == folds[query_rows, None], np.inf
                )
                closest = stored_rows[
                    np.argpartition(scores, n_candidates - 1)[:, :n_candidates]
                ]
                distances = _minkowski_distances(
                    self.points[closest] - queries[query_rows, None], power
                )
                distances[self.folds[closest] == folds[query_rows, None]] = np.inf
                radii[query_rows] = np.minimum(
                    radii[query_rows], np.sort(distances)[:, self.k - 1]
                )
        return radii

    def nearest(
        self,
        queries: np.ndarray,
        folds: np.ndarray,
        power: int,
        radii: np.ndarray,
        loose=True,
    ) -> Pairs:
        """Return up to k matches within each query's radius, sorted by query, distance and id.

        If a query has k matches, its entry in ``radii`` is set in place to the k-th distance. With
        ``loose``, the nearest blocks are searched first to tighten the radii for the rest.
        """
        top_k = Pairs(np.empty(0, int), np.empty(0, int), np.empty(0))
        visited = {}
        for fraction in RINGS[power] if loose and self.blocks.depth else [1.0]:
            visits = self._unsearched(queries, fraction * radii, power, visited)
            buffer, n_buffered = [top_k], 0
            for pairs in self._candidates(queries, radii, power, visits):
                different_fold = self.folds[pairs.stored] != folds[pairs.query]
                buffer.append(Pairs(*(column[different_fold] for column in pairs)))
                n_buffered += len(buffer[-1].query)
                if n_buffered > PENDING_PAIRS:
                    buffer = [self._best(buffer, radii)]
                    n_buffered = 0
            top_k = self._best(buffer, radii)
        return top_k

    def _unsearched(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        power: int,
        visited: dict[int, np.ndarray],
    ) -> Visits:
        """Yield each block with its new in-range queries, marking them in its ``visited`` bitmap."""
        for block, rows in self.blocks.within(queries, radii, power):
            seen = np.zeros(len(queries), bool)
            if block in visited:
                seen = np.unpackbits(visited[block]).view(bool)
                rows = rows[~seen[rows]]
            seen[rows] = True
            visited[block] = np.packbits(seen)
            yield block, rows

    def _candidates(
        self, queries: np.ndarray, radii: np.ndarray, power: int, visits: Visits
    ) -> Iterator[Pairs]:
        """Yield batches of the pairs that lie within their query's radius."""
        by_axis = queries.T.copy()
        for block, rows in visits:
            for stored_rows, bounds, prefilter in self._parts(block, power):
                points = self.points.take(stored_rows, 0)
                for query_rows in _iter_chunks(
                    bounds.reached_by(by_axis, radii, rows, power), BLOCK_QUERIES
                ):
                    query_points = queries.take(query_rows, 0)
                    query_radii = radii[query_rows]
                    for flat_idx in _iter_chunks(
                        prefilter.close_pairs(query_points, query_radii), MEASURED_PAIRS
                    ):
                        query_idx = flat_idx // len(stored_rows)
                        stored_idx = flat_idx - query_idx * len(stored_rows)
                        distance = _minkowski_distances(
                            points.take(stored_idx, 0)
                            - query_points.take(query_idx, 0),
                            power,
                        )
                        in_range = np.flatnonzero(distance <= query_radii[query_idx])
                        yield Pairs(
                            query_rows[query_idx[in_range]],
                            stored_rows[stored_idx[in_range]],
                            distance[in_range],
                        )

    def _parts(
        self, block: int, power: int
    ) -> list[tuple[np.ndarray, "_Outline", "_Screen"]]:
        """Split a block's row indices into chunks, each with its cached bounds and prefilter."""
        block_rows = self.order[self.starts[block] : self.starts[block + 1]]
        chunks = list(_iter_chunks(block_rows, BLOCK_POINTS))
        if block not in self._outlines:
            self._outlines[block] = [_Outline(self.points[rows]) for rows in chunks]
        if (block, power) not in self._screens:
            self._screens[block, power] = [
                _Screen(self.points[rows], power) for rows in chunks
            ]
        return list(zip(chunks, self._outlines[block], self._screens[block, power]))

    def _best(self, candidates: list[Pairs], radii: np.ndarray) -> Pairs:
        """Keep each query's top k pairs, and tighten its radius in place to the k-th distance."""
        query_idx, stored_idx, distance = _top_k_candidates(
            Pairs(*map(np.concatenate, zip(*candidates))), self.k
        )
        sort_key = (
            query_idx * len(query_idx) + np.unique(distance, return_inverse=True)[1]
        )
        order = np.argsort(sort_key)
        # Multi-key sorts are slow, so sort by id only to break ties in distance.
        tie_starts = np.flatnonzero(np.diff(sort_key[order]) == 0)
        tie_positions = np.flatnonzero(
            np.bincount(np.append(tie_starts, tie_starts + 1))
        )
        tied = order[tie_positions]
        order[tie_positions] = tied[
            np.lexsort((self.ids[stored_idx[tied]], sort_key[tied]))
        ]
        counts = np.bincount(query_idx)
        ranks = np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts)
        kth_idx = order[ranks == self.k - 1]
        top_k_idx = order[ranks < self.k]
        radii[query_idx[kth_idx]] = distance[kth_idx]
        return Pairs(query_idx[top_k_idx], stored_idx[top_k_idx], distance[top_k_idx])


class _Outline:
    """A bounding polytope: the extent of stored points from their centre along each diagonal.

    In high dimensions a radius overlaps most bounding boxes only at an empty corner. With ``s``
    the signs of ``q - centre``, the Manhattan distance from ``q`` to ``x`` is at least
    ``s * (q - x)``, so the largest ``s * x`` can prune all points at once. The Euclidean distance
    is at least that bound divided by the norm of ``s``.
    """

    def __init__(self, stored: np.ndarray):
        stored = stored[:, :OUTLINE_AXES].T
        self.centre = stored.mean(axis=1, keepdims=True)
        self.bits = 2 ** np.arange(len(stored), dtype=np.uint16)[:, None]
        offsets = stored - self.centre
        scale = np.maximum(_minkowski_distances(offsets.T, 1).max(), 1e-140)
        projections = (offsets.T / scale).astype(np.float32) @ _diagonals(len(stored)).T
        extents = np.append(
            projections.max(axis=0), -projections.min(axis=0)[::-1]
        ).astype(float)
        # The tolerance exceeds the worst-case rounding error of this sum in single precision.
        self.extents = (extents + (len(stored) + 8) * 2.0**-23) * scale

    def reached_by(
        self, by_axis: np.ndarray, radii: np.ndarray, rows: np.ndarray, power: int
    ) -> np.ndarray:
        """Filter the query indices in ``rows`` to those whose radius may contain a stored point."""
        offsets = by_axis[:OUTLINE_AXES].take(rows, 1, mode="clip")
        offsets -= self.centre
        diagonal = ((offsets > 0) * self.bits).sum(axis=0, dtype=np.uint16)
        norms = np.abs(offsets, out=offsets).sum(axis=0) * (1 - 1e-9)
        norm_factor = len(offsets) ** (1 - 1 / power)
        out_of_range = norms > self.extents.take(diagonal) + norm_factor * radii.take(
            rows
        )
        # A query whose norm overflows cannot be pruned.
        return rows.compress(~out_of_range | (norms == np.inf))


class _Screen:
    """A prefilter that computes distance lower bounds as one single-precision matrix product.

    Squared Euclidean distance is already such a product. For Manhattan distance, ``|x - q|`` is
    at least ``slope * (x - q)`` for any slope in [-1, 1]. A query uses one slope for the points
    above an axis's median and another for the rest, which is exact for a half that lies well to
    one side of the query.
    """

    def __init__(self, stored: np.ndarray, power: int):
        stored, self.power = stored.T.copy(), power
        q1, self.centre, q3 = np.sort(stored).T[
            np.arange(1, 4) * stored.shape[1] // 4, :, None
        ]
        stored -= self.centre
        norms = _minkowski_distances(stored.T, power)
        self.extent = max(norms.max(), 1e-140)
        self.steepness = 2 / np.maximum(q3 - q1, 1e-9 * self.extent)
        stored /= self.extent
        if power == 2:
            terms = [stored, np.square(norms / self.extent)]
        else:
            terms = [np.maximum(stored, 0), np.minimum(stored, 0), stored > 0]
        self.terms = np.nan_to_num(
            np.vstack([*terms, np.ones_like(norms)], dtype=np.float32)
        )

    def close_pairs(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return flat indices of the query-by-point matrix where the bound is within the radius."""
        factors = self._factors(queries.T.copy() - self.centre, radii)
        n_points = self.terms.shape[1]
        step = max(1, PRODUCT_PAIRS // n_points)
        # The mask is sparse, so scan it eight entries at a time as 64-bit words.
        words = np.zeros(len(factors) * n_points // 8 + 1, np.uint64)
        mask = words.view(bool)[: len(factors) * n_points].reshape(-1, n_points)
        for start in range(0, len(factors), step):
            np.less_equal(
                factors[start : start + step] @ self.terms,
                0,
                out=mask[start : start + step],
            )
        word_idx = np.flatnonzero(words != 0)
        byte_idx = np.flatnonzero(words[word_idx].view(bool))
        return 8 * word_idx[byte_idx >> 3] + (byte_idx & 7)

    def _factors(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the query-side factors of ``bound - radius``, scaled so no term exceeds about 1.

        The constant's tolerance exceeds the worst-case rounding error, so no close pair is missed.
        """
        norms = _minkowski_distances(queries.T, self.power)
        scale = 1 / (self.extent + norms)
        scaled_extent = self.extent * scale
        radii = np.minimum(radii, 2 / scale) * scale
        if self.power == 2:
            factors = [queries * (-2 * scaled_extent * scale), np.square(scaled_extent)]
            constant = np.square(norms * scale) - np.square(radii)
        else:
            offsets = queries * self.steepness
            scaled = queries * scale
            slope_above, slope_below = (
                np.clip(side - offsets, -1, 1) for side in (1, -1)
            )
            factors = [
                slope_above * scaled_extent,
                slope_below * scaled_extent,
                (slope_below - slope_above) * scaled,
            ]
            constant = -(slope_below * scaled).sum(axis=0) - radii
        tolerance = (len(self.terms) + 8) * 2.0**-21
        matrix = np.vstack([*factors, constant - tolerance], dtype=np.float32).T
        # If a query's norm overflows, none of its pairs can be pruned.
        matrix[scale == 0] = 0
        return matrix


@cache
def _diagonals(axes: int) -> np.ndarray:
    """Return sign vectors that encode their row index in binary.

    Only the lower half is generated; the upper half consists of their negations.
    """
    return (
        np.float32(np.arange(2 ** (axes - 1))[:, None] >> np.arange(axes) & 1) * 2 - 1
    )


def _top_k_candidates(pairs: Pairs, k: int) -> Pairs:
    """Return each query's top k pairs by the high 32 bits of their distance, including ties.

    Truncating lets query and distance pack into one integer key, which sorts several times faster.
    """
    keys = pairs.query << 32 | pairs.distance.view(np.int64) >> 32
    counts = np.bincount(pairs.query)
    cutoffs = np.sort(keys)[counts.cumsum() - counts + np.minimum(counts, k) - 1]
    top_k_idx = np.flatnonzero(keys <= cutoffs[pairs.query])
    return Pairs(*(column[top_k_idx] for column in pairs))


def _iter_chunks(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _minkowski_distances(differences: np.ndarray, power: int) -> np.ndarray:
    """Compute exact distances from coordinate differences, so equal points give exactly zero."""
    if power == 1:
        return np.abs(differences).sum(axis=-1)
    return np.sqrt(np.square(differences).sum(axis=-1))
