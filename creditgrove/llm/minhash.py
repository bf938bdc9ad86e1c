"""One-permutation MinHash document fingerprints, using only DataFrame functions and no shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification: each copies the first non-empty bin in its own random
probe sequence (Shrivastava, 2017). As in b-bit MinHash, only the lowest bits of each bin are stored, and the
similarity estimate is corrected for the resulting random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.evaluation import evaluate_once

# Number of random probes per empty bin. If they all miss, it is cheaper to rank all non-empty bins instead.
PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters. Fingerprints are comparable only if they were computed with the same parameters."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        are_powers_of_two = self.bins.bit_count() == self.bits.bit_count() == 1
        if (
            self.shingle_words < 1
            or not are_powers_of_two
            or not 0 < self.bits <= 32
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words, with at most 32 bits"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a text, with its bins packed into an array of 64-bit words.

        The text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
        single shingle. This includes empty and null texts, which therefore have the same fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        shingles = evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingles
        )
        return evaluate_once(
            evaluate_once(self._bin_minima(shingles), self._densified), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate shingle Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = F.lit(
            _to_signed_int64(sum(1 << offset for offset in range(0, 64, self.bits)))
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda total, count: total + count,
        )
        expected_if_disjoint = self.bins * (1 - 2.0**-self.bits)
        return evaluate_once(
            1 - mismatches / expected_if_disjoint,
            lambda value: F.when(value < 0, 0.0).otherwise(value),
        )

    def _shingles(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: self._even(
                F.xxhash64(F.slice(words, start, self.shingle_words))
            ),
        )

    @staticmethod
    def _even(value: Column) -> Column:
        return value.bitwiseAND(F.lit(2**63 - 2))

    def _bin_minima(self, shingles: Column) -> Column:
        """Return each bin's minimum hash, or null if it is empty. Hashes are even, and an odd sentinel ends each bin."""
        shift = 64 - self.bins.bit_length()
        sentinels = F.sequence(F.lit(2**shift - 1), F.lit(2**63 - 1), F.lit(2**shift))

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    F.shiftright(
                        value.bitwiseXOR(F.get(sorted_hashes, index - 1)), shift
                    )
                    != 0
                )

            return F.filter(sorted_hashes, is_bin_start)

        minima = evaluate_once(
            F.sort_array(F.concat(shingles, sentinels)), take_first_per_bin
        )
        return F.transform(
            minima,
            lambda value: F.when(value.bitwiseAND(1) == 0, F.shiftright(value, 1)),
        )

    def _densified(self, minima: Column) -> Column:
        last_bin = self.bins - 1

        def fill_empty_bin(index: Column, source_bins: Column) -> Column:
            probed = [
                minima[F.hash(index, F.lit(attempt)).bitwiseAND(last_bin)]
                for attempt in range(PROBES)
            ]
            ranked = F.transform(
                source_bins,
                lambda source: F.xxhash64(index, source)
                .bitwiseAND(~last_bin)
                .bitwiseOR(source),
            )
            value = F.coalesce(
                *probed, minima[F.array_min(ranked).bitwiseAND(last_bin).cast("int")]
            )
            # Rehash with the target bin index, so that bins copied from the same source collide independently.
            return F.xxhash64(index, value)

        non_empty_bins = F.filter(
            F.sequence(F.lit(0), F.lit(last_bin)),
            lambda index: minima[index].isNotNull(),
        )
        return evaluate_once(
            non_empty_bins,
            lambda source_bins: F.transform(
                minima,
                lambda value, index: F.coalesce(
                    value, fill_empty_bin(index, source_bins)
                ),
            ),
        )

    def _packed(self, values: Column) -> Column:
        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        bins_per_word = 64 // self.bits
        zero = F.lit(0).cast("long")
        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word))
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_word), zero, append_bits
            ),
        )


def with_fingerprints(docs: DataFrame, shape: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``, replacing any column of that name.

    No other column affects the result, so identical texts and duplicate rows get the same fingerprint. Null texts are
    treated as empty, and empty input produces no rows.
    """
    return docs.withColumn("fingerprint", shape.fingerprint(F.col("text")))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.array_join(
        F.transform(fingerprint, lambda word: F.lower(F.lpad(F.hex(word), 16, "0"))), ""
    )


def _to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value
