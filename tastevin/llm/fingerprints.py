"""Document fingerprints using one-permutation MinHash, with built-in functions and no shuffle.

Each shingle is hashed once. The top bits of a hash select its bin, and each bin keeps its minimum
(Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017), and
only a few low bits of each bin are stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tastevin.llm.expressions import bind, split_on_whitespace

_MAX_DIRECT_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins`` fields of ``bits`` bits from ``shingle_words``-word shingles.

    Text is lowercased and split on whitespace. A text with fewer words forms a single shingle, so
    null, empty and blank texts share one fingerprint, which is dissimilar to all others.
    """

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8
    seed: int = 42

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "A field has 1, 2, 4, 8 or 16 bits and a shingle at least one word"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("The bins must be a power of two that fills a 64-bit word")

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed from the full ``text``.

        All rows, including duplicates, and all other columns are preserved.
        """
        return documents.withColumn("fingerprint", self.fingerprint("text"))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a text, packed into an array of 64-bit words."""
        word_hashes = F.transform(
            split_on_whitespace(lower(text)), lambda word: xxhash64(word)
        )
        minima = bind(bind(word_hashes, self._sorted_shingles), self._bin_minima)
        return bind(bind(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints.

        Corrects for random field collisions, which occur with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = lit(
            _to_signed_int64((2**64 - 1) // (2**self.bits - 1))
        ).cast("bigint")

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff = left_word.bitwiseXOR(right_word)
            for shift in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(shiftrightunsigned(diff, 1 << shift))
            return bit_count(diff.bitwiseAND(low_bit_mask))

        counts = zip_with(left, right, count_mismatches)
        mismatches = aggregate(counts, lit(0), lambda total, count: total + count)
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return bind(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _sorted_shingles(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                lit(self.seed), F.slice(word_hashes, start, self.shingle_words)
            )

        last_start = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
        return sort_array(F.transform(sequence(lit(1), last_start), hash_shingle))

    def _bin_of(self, value: Column) -> Column:
        return shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum. Sorting groups hashes by bin, so the minimum comes first."""
        return F.filter(
            hashes,
            lambda value, i: ~self._bin_of(value).eqNullSafe(
                self._bin_of(get(hashes, i - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """Return a value per bin, filling each empty bin from the first non-empty bin it probes.

        A bin's probe sequence is the same for all texts. After the direct probes, it falls back to
        a per-bin random ranking of all bins and takes the first non-empty one without iterating.
        """
        bin_ids = sequence(lit(0), lit(self.bins - 1))
        by_bin = map_from_arrays(
            F.transform(minima, lambda value: self._bin_of(value)), minima
        )
        sparse = bind(
            by_bin, lambda lookup: F.transform(bin_ids, lambda bin_id: lookup[bin_id])
        )

        def fill_bin(values: Column, bin_value: Column, bin_id: Column) -> Column:
            def with_probe_rank(value: Column) -> Column:
                rank = xxhash64(
                    lit(self.seed), bin_id, self._bin_of(value) + _MAX_DIRECT_PROBES
                )
                return struct(rank.alias("turn"), value.alias("value"))

            probed = (
                values[self._bin_of(xxhash64(lit(self.seed), bin_id, lit(attempt)))]
                for attempt in range(_MAX_DIRECT_PROBES)
            )
            return coalesce(
                bin_value,
                *probed,
                array_min(F.transform(minima, with_probe_rank)).value
            )

        return bind(
            sparse,
            lambda values: F.transform(values, lambda v, i: fill_bin(values, v, i)),
        )

    def _packed(self, values: Column) -> Column:
        """Pack values into 64-bit words. Rehashing with the bin ID decorrelates copied values."""
        fields_per_word = 64 // self.bits

        def append_field(word: Column, bin_id: Column) -> Column:
            field = xxhash64(values[bin_id], bin_id).bitwiseAND(2**self.bits - 1)
            return shiftleft(word, self.bits).bitwiseOR(field)

        def pack_word(first_bin: Column) -> Column:
            bin_ids = sequence(first_bin, first_bin + fields_per_word - 1)
            return aggregate(bin_ids, lit(0).cast("bigint"), append_field)

        return F.transform(
            sequence(lit(0), lit(self.bins - 1), lit(fields_per_word)), pack_word
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))


def _to_signed_int64(word: int) -> int:
    return word - (word >> 63 << 64)
