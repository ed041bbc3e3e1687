"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.hamming import find_hamming_components
from lakeload.llm.pigeonhole import bit_matrix
from lakeload.llm.rows import to_keyed_rows, row_key
from lakeload.llm.text import map_texts, shingles
from lakeload.operators.keys import look_up
from lakeload.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTES_PER_STEP = np.iinfo(np.uint16).max


def _simhash(data: bytes, shingle_size: int) -> int:
    words = data.lower().split()
    word_shingles = map(b" ".join, shingles(words, min(shingle_size, len(words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_STEP):
        bit_counts += bit_matrix(hashes[start : start + _VOTES_PER_STEP]).sum(
            axis=0, dtype=np.uint16
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little")
        .view(np.int64)
        .item()
    )


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of the text's XXH64 word shingle hashes.

    ASCII letters are lowercased, each shingle's words are joined by spaces, and every occurrence of a shingle counts.
    A text shorter than ``shingle_size`` words forms a single shingle; null or blank text has fingerprint 0.
    """
    return map_texts(
        text, lambda texts: [_simhash(data, shingle_size) for data in texts], "bigint"
    )


def _fingerprint_and_group(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``fingerprint`` per row, and the component ``root`` and ``first`` key per fingerprint."""
    fingerprints = checkpoint(
        docs.select(
            row_key(docs).alias("key"),
            simhash(F.col("text"), shingle_size).alias("fingerprint"),
        )
    )
    vertices = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = vertices.join(
        find_hamming_components(vertices, max_distance), "fingerprint", "left"
    )
    return fingerprints, components.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, SimHash ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its
    connected component. Two fingerprints are linked if their Hamming distance is at most ``max_distance``.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Null and blank texts form
    one group. Duplicate rows are preserved, rows that share an ID are grouped by their own text, and a group whose IDs
    are all null has a null ``component_id``. Other columns are ignored.
    """
    fingerprints, components = _fingerprint_and_group(
        docs.select("doc_id", "text"), shingle_size, max_distance
    )
    components = checkpoint(components)
    component_ids = components.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_lookup = look_up(components, component_ids, ["root"], "inner").select(
        "fingerprint", "component_id"
    )
    members = fingerprints.select("key.doc_id", "fingerprint")
    return look_up(members, component_lookup, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the smallest ``doc_id``.

    Null IDs sort last, and ties are broken by a hash of the row. All columns pass through unchanged.
    """
    _, components = _fingerprint_and_group(docs, shingle_size, max_distance)
    canonical_keys = components.groupBy("root").agg(F.min("first").alias("key"))
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
