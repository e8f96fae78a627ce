"""b-bit MinHash (Li and König, 2010): LSH band keys, packed signatures and similarity edges."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevin.llm.symbols import (
    Words,
    segment_bounds,
    concat_ranges,
    iter_text_chunks,
    mix64,
    whitespace_alphabet,
)

_BANDED_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
)
_FULL_SKETCH_SCHEMA = (
    f"{_BANDED_SKETCH_SCHEMA}, signature array<bigint>, shingles array<bigint>"
)
# Prune pairs whose estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching and locality-sensitive hashing (LSH) for near-duplicate detection.

    Each document is represented as a set of 64-bit hashes of ``shingle_words``-word shingles.
    Two documents match if their Jaccard similarity is at least ``threshold``. The signature stores
    the lowest ``bits`` bits of each of the ``permutations`` MinHash values. The band layout limits
    the LSH false negative rate to ``miss_rate`` for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 384
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and a shingle must have a word"
            )
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "Signatures take 1, 2, 4 or 8 bits a minimum and fill 64-bit words"
            )
        self.band_layout()

    def band_layout(self) -> tuple[int, int]:
        """Return ``(n_bands, band_size)`` for the largest band size that meets ``miss_rate``."""
        for band_size in range(self.permutations, 0, -1):
            for n_bands in range(1, self.permutations // band_size + 1):
                if (1 - self.threshold**band_size) ** n_bands <= self.miss_rate:
                    return n_bands, band_size
        raise ValueError("Too few permutations for this threshold and miss rate")

    def reaches_threshold(self, intersection_size, union_size):
        """Check the Jaccard threshold using integer arithmetic. Accepts ints, arrays or Columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from matching b-bit fields, correcting for collisions."""
        diff_bits = signature ^ other_signatures
        for shift in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatch_rate = (
            np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.permutations
        )
        return 1 - mismatch_rate / (1 - 2.0**-self.bits)

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity a candidate needs for exact verification."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_rate = (1 - self.threshold) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_rate * (1 - mismatch_rate) / self.permutations)
            / no_collision_prob
        )
        return self.threshold - _STANDARD_ERRORS * std_error

    def sketch(self, texts: DataFrame, in_full: bool = False) -> DataFrame:
        """Compute the shingle count, ``digest`` and band keys for each ``(doc_id, text)`` row.

        ``in_full`` adds the packed ``signature`` and the set of hashed ``shingles``.
        """

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            alphabet = whitespace_alphabet()
            for batch in batches:
                for chunk in iter_text_chunks(batch["text"]):
                    words = Words.of(batch["text"][chunk], alphabet)
                    columns = self._columns(
                        *words.shingle_sets(self.shingle_words), in_full
                    )
                    yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})

        schema = _FULL_SKETCH_SCHEMA if in_full else _BANDED_SKETCH_SCHEMA
        return texts.select("doc_id", "text").mapInArrow(sketch_batches, schema)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges between ``component`` ids in a tile of one or two blocks of full sketches.

        With two blocks, only cross-block pairs are compared. Candidates that share a band and pass
        the estimated similarity cutoff are verified by exact Jaccard similarity. Pairs that are
        already connected are skipped, so there are fewer edges than input rows.
        """
        tile = tile.sort_by("doc_id")
        bands, signatures = (
            _flatten_to_numpy(tile[name]).reshape(len(tile), -1)
            for name in ("bands", "signature")
        )
        block_ids = tile["block"].to_numpy()
        component_ids = tile["component"].to_numpy().copy()
        shingle_sets = _ShingleSets(
            _flatten_to_numpy(tile["shingles"]), tile["n_shingles"].to_numpy()
        )
        left = np.flatnonzero(block_ids == block_ids.min())
        right = np.flatnonzero(block_ids == block_ids.max())
        min_estimate, edges = self.least_estimate(), []
        for row in left:
            candidates = right[row + 1 :] if len(left) == len(tile) else right
            candidates = candidates[component_ids[candidates] != component_ids[row]]
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            estimates = self.estimate(signatures[row], signatures[candidates])
            candidates = candidates[
                np.argsort(-estimates)[: np.sum(estimates >= min_estimate)]
            ]
            # Verify the best candidates first: one match lets us skip the rest of its component.
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 8
                matches = batch[
                    self.reaches_threshold(*shingle_sets.overlaps(row, batch))
                ]
                for matched_component in set(component_ids[matches].tolist()):
                    edges.append((component_ids[row], matched_component))
                    component_ids[component_ids == matched_component] = component_ids[
                        row
                    ]
                candidates = candidates[component_ids[candidates] != component_ids[row]]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": src, "other": dst})

    def _columns(self, shingles: np.ndarray, bounds: np.ndarray, in_full: bool) -> dict:
        min_hashes = self._minima(shingles, bounds)
        shingle_sets = (
            shingles[start:stop] for start, stop in pairwise(bounds.tolist())
        )
        columns = {
            "n_shingles": np.diff(bounds),
            "digest": [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in shingle_sets
            ],
            "bands": _matrix_to_list_array(self._band_keys(min_hashes)),
        }
        if in_full:
            columns["signature"] = _matrix_to_list_array(self._packed(min_hashes))
            columns["shingles"] = pa.ListArray.from_arrays(
                bounds, shingles.view(np.int64)
            )
        return columns

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a row of MinHash values per set, rehashed by position to avoid low-bit bias."""
        positions = np.arange(self.permutations, dtype=np.uint64)
        multipliers = (
            mix64((positions << 32) + np.uint64(self.seed + 1)).astype(np.uint32) | 1
        )
        values = shingles.astype(np.uint32)
        non_empty = bounds[1:] > bounds[:-1]
        starts = bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        segment_minima = np.empty((self.permutations, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, segment_minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        min_hashes = np.zeros((len(non_empty), self.permutations), np.uint64)
        min_hashes[non_empty] = segment_minima.T
        return mix64(min_hashes | (positions << 32))

    def _band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        n_bands, band_size = self.band_layout()
        return (
            min_hashes[:, : n_bands * band_size]
            .reshape(-1, n_bands, band_size)
            .sum(axis=2)
        )

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(min_hashes), -1, len(shifts)
        )
        return (fields << shifts).sum(axis=2)


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded so that membership tests are array lookups."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        encoded = pa.array(shingles).dictionary_encode()
        self.members = encoded.indices.to_numpy()
        self.sizes = sizes
        self.bounds = segment_bounds(sizes)
        self.marks = np.zeros(len(encoded.dictionary), bool)

    def overlaps(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``row`` with each of ``other_rows``."""
        row_shingles = self.members[self.bounds[row] : self.bounds[row + 1]]
        sizes = self.sizes[other_rows]
        self.marks[row_shingles] = True
        is_shared = self.marks[
            self.members[concat_ranges(self.bounds[other_rows], sizes)]
        ]
        self.marks[row_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, segment_bounds(sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, sizes + len(row_shingles) - intersection_sizes


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    bounds = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel().view(np.int64))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().view(np.uint64)
