"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents' word shingles.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash per bin.
Empty bins are filled from non-empty ones by optimal densification (Shrivastava, 2017), and only the low bits of each
bin are stored (Li and König, 2010). Everything runs as per-row Spark expressions, with no shuffle or Python UDF.
"""

from __future__ import annotations

from ctypes import c_int64
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.evaluation import evaluate_once
from lakeload.functions.names import column
from lakeload.llm.text import split_words

_INDEPENDENT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` values of ``bits`` bits each, over lower-cased shingles of ``shingle_words`` words.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64-bit words, with at most 32 bits a bin"
            )

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of the full ``text_col`` as an array of longs, keeping all rows including duplicates.

        A text shorter than a shingle counts as one shingle. Null and wordless texts get the fingerprint of the empty
        shingle. An existing ``output_col`` is replaced, and all other columns pass through.
        """
        value = column(output_col)
        docs = docs.withColumn(output_col, split_words(F.lower(column(text_col))))
        # Each step references its input more than once, which keeps Spark from inlining it into the step's loop.
        for step in (
            self._sorted_hashes,
            self._bin_minima,
            self._all_bins,
            self._densified,
        ):
            docs = docs.withColumn(output_col, step(value))
        return docs.select(
            *map(column, docs.drop(output_col).columns),
            evaluate_once(**{output_col: self._packed(value)}),
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, given two fingerprints. Return null if either is null.

        The estimate is corrected for chance collisions: unrelated bins match with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = c_int64(
            sum(1 << shift for shift in range(0, 64, self.bits))
        ).value

        def add_mismatches(acc: Column, xor_bits: Column) -> Column:
            folded = _bitwise_or(
                [F.shiftrightunsigned(xor_bits, shift) for shift in range(self.bits)]
            )
            return acc + F.bit_count(folded.bitwiseAND(low_bit_mask))

        n_mismatches = F.aggregate(
            F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b)),
            F.lit(0),
            add_mismatches,
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(
            left.isNotNull() & right.isNotNull(), F.greatest(estimate, F.lit(0.0))
        )

    def _bin_of(self, hash_value: Column) -> Column:
        """Return the bin index from a hash's high bits, offset so that sorted hashes map to ascending bins."""
        return (
            F.shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _sorted_hashes(self, tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - self.shingle_words + 1, F.lit(1))
        )
        return F.sort_array(
            F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(tokens, start, self.shingle_words)),
            )
        )

    def _bin_minima(self, hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda value, i: ~self._bin_of(value).eqNullSafe(
                self._bin_of(F.get(hashes, i - 1))
            ),
        )

    def _all_bins(self, minima: Column) -> Column:
        """Return a struct of ``minima`` and ``slots``: the same values indexed by bin, with nulls for empty bins."""

        def pad_nulls(prev_hash: Column, end_bin: Column) -> Column:
            return F.array_repeat(
                F.lit(None).cast("bigint"),
                end_bin - F.coalesce(self._bin_of(prev_hash) + 1, F.lit(0)),
            )

        def build_slots(min_hash: Column, i: Column) -> Column:
            return F.array_append(
                pad_nulls(F.get(minima, i - 1), self._bin_of(min_hash)), min_hash
            )

        slots = F.concat(
            F.flatten(F.transform(minima, build_slots)),
            pad_nulls(F.element_at(minima, -1), F.lit(self.bins)),
        )
        return F.struct(minima.alias("minima"), slots.alias("slots"))

    def _densified(self, binned: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence, shared by all texts.

        After a fixed number of independent probes, all bins are tried in hash order, which guarantees termination. The
        copied value is rehashed with its new bin index; otherwise one chance collision would repeat in every copy.
        """

        def fill_empty_bin(bin_id: Column) -> Column:
            probes = (
                self._bin_of(F.xxhash64(bin_id, F.lit(attempt)))
                for attempt in range(_INDEPENDENT_PROBES)
            )
            ranked = F.transform(
                binned["minima"],
                lambda min_hash: F.struct(
                    F.xxhash64(bin_id, -1 - self._bin_of(min_hash)).alias("rank"),
                    min_hash.alias("value"),
                ),
            )
            candidates = (F.get(binned["slots"], probe) for probe in probes)
            return F.xxhash64(
                F.coalesce(*candidates, F.array_min(ranked)["value"]), bin_id
            )

        return F.transform(
            binned["slots"],
            lambda min_hash, bin_id: F.coalesce(min_hash, fill_empty_bin(bin_id)),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack(start: Column) -> Column:
            low_bits = (
                F.get(values, start + i).bitwiseAND((1 << self.bits) - 1)
                for i in range(bins_per_long)
            )
            return _bitwise_or(
                [F.shiftleft(bits, i * self.bits) for i, bits in enumerate(low_bits)]
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(values) - 1, F.lit(bins_per_long)), pack
        )


def _bitwise_or(values: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)


def hex_digits(value: Column) -> Column:
    """Format a long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a single hexadecimal string."""
    return F.array_join(F.transform(fingerprint, hex_digits), "")
