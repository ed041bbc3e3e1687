"""Probe planning for Hamming distance search over 64-bit fingerprints.

Uses the general pigeonhole principle (Qin et al., "GPH: Similarity Search in Hamming Space", 2018): split the bits into
``m`` partitions with thresholds of at least -1 that sum to ``distance - m + 1``. Any two fingerprints within
``distance`` are then within the threshold in at least one partition. Thresholds are chosen per fingerprint to avoid
probing hot buckets. The estimates in this module affect only the cost of a search, never its result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

# Partition histograms are built over pieces of at most this many bits, which are assumed to be independent.
_PIECE_BITS = 13


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(-1, 64)


def bit_masks(bit_sets: Iterable[Iterable[int]]) -> np.ndarray:
    """Return an int64 bitmask for each set of bit positions."""
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))


def _piece_values(matrix: np.ndarray, piece: list[int]) -> np.ndarray:
    return matrix[:, piece] @ (1 << np.arange(len(piece)))


def _split_bits(bits: list[int]) -> list[list[int]]:
    return [
        piece.tolist()
        for piece in np.array_split(bits, math.ceil(len(bits) / _PIECE_BITS))
    ]


class Partition(NamedTuple):
    """A group of bit positions with one frequency table per piece. ``shares[i][e, v]`` is the fraction of fingerprints
    whose piece ``i`` is at Hamming distance exactly ``e`` from value ``v``."""

    bits: list[int]
    shares: list[np.ndarray]

    def shares_within(self, matrix: np.ndarray) -> np.ndarray:
        """Estimate the fraction of fingerprints within each radius of each ``bit_matrix`` row in this partition."""
        tables = zip(_split_bits(self.bits), self.shares)
        pmf, *other_pmfs = (
            table[:, _piece_values(matrix, piece)] for piece, table in tables
        )
        for other_pmf in other_pmfs:
            pmf = np.stack(
                [
                    (pmf[: radius + 1] * other_pmf[radius::-1]).sum(axis=0)
                    for radius in range(len(pmf))
                ]
            )
        return pmf.cumsum(axis=0)

    def flips(self, n_flips: int) -> np.ndarray:
        """Return all bitmasks that flip exactly ``n_flips`` of this partition's bits."""
        return bit_masks(combinations(self.bits, n_flips))


def choose_optimal_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds that guarantee full recall, per partition and fingerprint.

    ``costs[p][t + 1, f]`` is the cost of threshold ``t`` (from -1 to the distance) for fingerprint ``f`` in partition
    ``p``. Dynamic programming allocates ``distance + 1`` units across partitions, where threshold ``t`` uses ``t + 1``.
    """
    units = len(costs[0]) - 1
    fingerprint_indices = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(units + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(len(fingerprint_indices), units)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, fingerprint_indices])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


class ProbePlan(NamedTuple):
    """The bit ``partitions`` used to search ``size`` fingerprints for neighbours within ``distance``."""

    partitions: list[Partition]
    size: int
    distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe radius per partition and fingerprint; -1 means the partition is skipped."""
        matrix, costs = bit_matrix(fingerprints), []
        for partition in self.partitions:
            n_probes = np.array(
                [
                    [_hamming_ball_size(len(partition.bits), radius)]
                    for radius in range(self.distance + 1)
                ],
                float,
            )
            cost = self.size * partition.shares_within(matrix) + PROBE_COST * n_probes
            costs.append(np.vstack([np.zeros(len(fingerprints)), cost]))
        return choose_optimal_thresholds(costs)


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the cheapest partition count, assuming uniformly distributed fingerprints. Larger corpora get fewer,
    wider partitions, which need more probes but keep buckets small."""

    def estimate_cost(n_partitions: int) -> float:
        width, (units, remainder) = 64 // n_partitions, divmod(
            distance + 1, n_partitions
        )
        n_probes = sum(
            _hamming_ball_size(width, units - 1 + (i < remainder))
            for i in range(n_partitions)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_groups: int
) -> list[list[int]]:
    """Split the bits into ``n_groups`` equal-width groups, greedily adding the bit most correlated with each group.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits set. Concentrating the skew in a few partitions
    keeps the others selective.
    """
    joint = cooccurrence / max(n_fingerprints, 1)
    covariance = joint - np.outer(joint.diagonal(), joint.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(64))
    unassigned, groups = list(range(64)), []
    for width in map(len, np.array_split(unassigned, n_groups)):
        group: list[int] = []
        for _ in range(width):
            group.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def _frequencies_by_distance(
    frequencies: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((distance + 1, len(values)), np.float32)
    table[0] = frequencies[values]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to the ``bit_matrix`` of each batch and sum the resulting fixed-size count arrays."""
    empty_matrix = np.zeros((0, 64), np.uint8)

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(bit_matrix(batch["fingerprint"].to_numpy()))
                for batch in batches
            ),
            count_fn(empty_matrix),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts > 0].astype(np.int64)}
        )

    sums = (
        fingerprints.mapInArrow(count_batches, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    total = count_fn(empty_matrix)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def plan_probes(
    fingerprints: DataFrame, distance: int, n_partitions: int | None = None
) -> ProbePlan:
    """Partition the bits of ``fingerprint`` and build histograms over all rows. Only the counts reach the driver."""
    n_fingerprints = fingerprints.count()
    cooccurrence = _aggregate_bit_counts(
        fingerprints, lambda matrix: matrix.T.astype(float) @ matrix.astype(float)
    )
    groups = group_correlated_bits(
        cooccurrence,
        n_fingerprints,
        n_partitions or choose_partition_count(n_fingerprints, distance),
    )
    pieces = [piece for group in groups for piece in _split_bits(group)]

    def build_histograms(matrix: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_piece_values(matrix, piece), minlength=1 << _PIECE_BITS)
                for piece in pieces
            ]
        )

    frequencies = iter(
        _aggregate_bit_counts(fingerprints, build_histograms) / max(n_fingerprints, 1)
    )
    tables = [
        [
            _frequencies_by_distance(next(frequencies), len(piece), distance)
            for piece in _split_bits(group)
        ]
        for group in groups
    ]
    return ProbePlan(list(map(Partition, groups, tables)), n_fingerprints, distance)
