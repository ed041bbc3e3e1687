"""Connected components of 64-bit fingerprints within a small Hamming distance, found by exact search."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.pigeonhole import ProbePlan, bit_masks, plan_probes
from lakeload.operators.identity import connected_components
from lakeload.session import checkpoint, stored

# A bucket is verified in tiles of about this many probes by this many entries.
TILE_SIDE = 1024

# Approximate number of probes or edges that a task holds in memory at once.
ROWS_PER_STEP = 500_000

_POSTINGS = "part int, bucket bigint, fingerprint bigint, is_probe boolean"
_LINKS = "high bigint, low bigint"


def _build_postings(
    plan: ProbePlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each bit partition, emit every fingerprint's index entry and a probe for each bucket within its threshold."""
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        for part, (partition, thresholds) in enumerate(
            zip(plan.partitions, plan.thresholds(values))
        ):
            radii = range(thresholds.max(initial=-1) + 1)
            for fingerprints, radius, is_probe in [
                (values, 0, False),
                *((values[thresholds >= r], r, True) for r in radii),
            ]:
                flip_masks = partition.flips(radius)
                for chunk in np.array_split(
                    fingerprints,
                    1 + len(fingerprints) * len(flip_masks) // ROWS_PER_STEP,
                ):
                    buckets = (
                        (chunk & bit_masks([partition.bits]))[:, None] ^ flip_masks
                    ).ravel()
                    yield pa.record_batch(
                        {
                            "part": np.full(len(buckets), part, np.int32),
                            "bucket": buckets,
                            "fingerprint": chunk.repeat(len(flip_masks)),
                            "is_probe": np.full(len(buckets), is_probe),
                        }
                    )


def _build_bucket_tiles(postings: DataFrame) -> DataFrame:
    """Group postings into tiles of ``probes`` and ``entries`` that cover each probe-entry pair in a bucket once.

    Skewed buckets are split into a grid of tiles spread across tasks, so array sizes do not grow with the corpus.
    """
    is_probe = F.col("is_probe")
    fingerprint = F.col("fingerprint")
    grid_sizes = postings.groupBy("part", "bucket").agg(
        F.ceil(F.count_if(is_probe) / TILE_SIDE).alias("height"),
        F.ceil(F.count_if(~is_probe) / TILE_SIDE).alias("width"),
    )
    skewed_buckets = stored(
        grid_sizes.where(F.greatest("height", "width") > 1), "crowded-buckets"
    )
    height = F.greatest("height", F.lit(1))
    width = F.greatest("width", F.lit(1))
    row = F.pmod(F.xxhash64(fingerprint), height)
    column = F.pmod(F.xxhash64(fingerprint), width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    column_tiles = F.sequence(column, height * width - 1, width)
    return (
        postings.join(skewed_buckets, ["part", "bucket"], "left")
        .withColumn(
            "tile", F.explode(F.when(is_probe, row_tiles).otherwise(column_tiles))
        )
        .groupBy("part", "bucket", "tile")
        .agg(
            F.collect_list(F.when(is_probe, fingerprint)).alias("probes"),
            F.collect_list(F.when(~is_probe, fingerprint)).alias("entries"),
        )
        .where(F.array_max("probes") > F.array_min("entries"))
        .select("probes", "entries")
    )


def _link_to_roots(edges: np.ndarray) -> np.ndarray:
    """Given a 2 x N edge array, return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _reduce_edges(found: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce the edges in ``found`` to at most one per node in each output batch, preserving connectivity."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in found:
        if n_buffered > ROWS_PER_STEP:
            yield pa.record_batch(
                list(_link_to_roots(np.hstack(buffer))), ["high", "low"]
            )
            buffer, n_buffered = [], 0
        buffer.append(edges)
        n_buffered += edges.shape[1]
    yield pa.record_batch(list(_link_to_roots(np.hstack(buffer))), ["high", "low"])


def _verify_candidate_pairs(
    max_distance: int, tiles: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance``. Each fingerprint finds all its neighbours, so only the higher one emits."""
    for batch in tiles:
        for probes, entries in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            distances = np.bitwise_count((probes[:, None] ^ entries).view(np.uint64))
            probe_indices, entry_indices = np.nonzero(
                (distances <= max_distance) & (probes[:, None] > entries)
            )
            if len(probe_indices):
                yield np.stack([probes[probe_indices], entries[entry_indices]])


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _reduce_edges(
        np.stack([endpoints.to_numpy() for endpoints in batch.columns])
        for batch in batches
    )


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, n_bit_partitions: int | None = None
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the smallest fingerprint in its connected component. Two
    fingerprints share an edge if they differ in at most ``max_distance`` bits.

    The input is scanned several times and must be distinct and non-null. ``n_bit_partitions`` overrides the number of
    groups the bits are split into. Matching pairs are reduced in the task that verifies them, which emits only enough
    edges to preserve connectivity.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    fingerprints = fingerprints.select("fingerprint")
    postings = fingerprints.mapInArrow(
        partial(
            _build_postings, plan_probes(fingerprints, max_distance, n_bit_partitions)
        ),
        _POSTINGS,
    )
    edges = checkpoint(
        _build_bucket_tiles(postings).mapInArrow(
            lambda tiles: _reduce_edges(_verify_candidate_pairs(max_distance, tiles)),
            _LINKS,
        )
    )
    # Contracting edges within each partition needs no shuffle and saves passes over the whole graph.
    n_partitions = max(1, math.ceil(edges.count() / ROWS_PER_STEP))
    return connected_components(
        edges.coalesce(n_partitions).mapInArrow(_contract_edge_batches, _LINKS)
    ).toDF("fingerprint", "root")
