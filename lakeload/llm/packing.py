"""Pack documents into training sequences of several allowed lengths, with little padding and no unnecessary splits.

Uses best-fit decreasing for bins of variable size and cost (Crainic et al., 2011), run once with each length as the
minimum capacity for new bins. Document pieces are shuffled into fixed-size shards that are packed in parallel, which
costs about one extra sequence per shard compared with packing globally.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.rows import with_running_totals
from lakeload.llm.text import word_count, split_words
from lakeload.operators.keys import look_up
from lakeload.session import checkpoint

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

# (bin id, bin capacity, item offset within the bin)
Placement = tuple[int, int, int]


def training_costs(
    lengths: Iterable[int], overhead: int = 64, attention_parity: int = 65536
) -> dict[int, float]:
    """Return the cost, in tokens, of each sequence length: a fixed ``overhead``, a linear token cost, and a quadratic
    attention cost that equals the token cost at length ``attention_parity``."""
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], min_capacity: int = 0
) -> list[Placement]:
    """Return the best-fit placement of each item in ``sizes``, which must be in descending order.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If none fits, a new bin
    is opened with the lowest cost per token among capacities that fit the item and are at least ``min_capacity``.
    Finally, each bin is resized to the cheapest of all capacities that fit its contents.
    """
    eligible = (capacity for capacity in costs if capacity >= min_capacity)
    by_unit_cost = sorted(
        eligible, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    loads: list[int] = []
    placements = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space, bin_id = next(
                capacity for capacity in by_unit_cost if capacity >= size
            ), len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in loads
    ]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def min_cost_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Placement]:
    """Return the cheapest ``best_fit`` packing over all values of ``min_capacity``, preferring the smallest on ties.

    The length with the lowest cost per token is only cheap when well filled. Items just over half that length would
    each waste the rest of a sequence, whereas several of them can fill a longer one.
    """

    def total_cost(placements: list[Placement]) -> float:
        return sum(
            {bin_id: costs[capacity] for bin_id, capacity, _ in placements}.values()
        )

    return min(
        (best_fit(sizes, costs, min_capacity) for min_capacity in sorted(costs)),
        key=total_cost,
    )


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _split_and_number_pieces(
    docs: DataFrame, size: Column, max_length: int
) -> DataFrame:
    """Split documents into pieces, indexed by ``slot`` in a pseudorandom order that is independent of partitioning."""
    doc_size = F.greatest(size.cast("bigint"), F.lit(0)).alias("doc_size")
    items = checkpoint(
        docs.select(
            "doc_id",
            _text_key(),
            doc_size,
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    n_pieces = F.greatest(F.ceil(F.col("doc_size") / max_length), F.lit(1))
    ranked = with_running_totals(
        items, ["text_key", "doc_id", "doc_size", "serial"], end=n_pieces
    )
    item_id = F.col("end") - n_pieces
    doc_offset = F.col("piece") * max_length
    return ranked.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_pieces - 1))
    ).select(
        "doc_id",
        "text_key",
        item_id.alias("item_id"),
        "doc_size",
        doc_offset.alias("doc_offset"),
        F.least(F.col("doc_size") - doc_offset, F.lit(max_length)).alias("n_tokens"),
        (item_id + F.col("piece")).alias("slot"),
    )


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    size: Column | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Build a packing plan for ``docs``, with one row per document piece.

    ``costs`` maps allowed sequence lengths to costs and defaults to ``training_costs(SEQUENCE_LENGTHS)``. ``size`` is
    a document's token count and defaults to its word count. Only documents exceeding the maximum length are split.

    Each row maps ``n_tokens`` tokens at ``doc_offset`` in document ``doc_id`` (of length ``doc_size``) to
    ``sequence_offset`` in sequence ``sequence_id`` (of length ``capacity``). Duplicate rows and rows with null or
    duplicate ids count as separate documents, identified by ``item_id``; ``text_key`` is a hash of the id and text.
    A document without tokens, such as a null text, yields one zero-length piece. Other columns are ignored, and the
    result is deterministic.
    """
    costs = dict(training_costs(SEQUENCE_LENGTHS) if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    pieces = _split_and_number_pieces(
        docs, word_count(F.col("text")) if size is None else size, max(costs)
    )
    piece_schema = pieces.drop("slot").schema
    passthrough_cols = piece_schema.fieldNames()

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("n_tokens", "descending"), ("slot", "ascending")]
        ).select(passthrough_cols)
        bin_ids, capacities, offsets = zip(
            *min_cost_fit(shard["n_tokens"].to_pylist(), costs)
        )
        first_id = key[0].as_py()
        shard = shard.append_column(
            "sequence_id", pa.array([first_id + bin_id for bin_id in bin_ids])
        )
        return shard.append_column("capacity", pa.array(capacities)).append_column(
            "sequence_offset", pa.array(offsets)
        )

    output_schema = f"{piece_schema.toNullable().toDDL()}, sequence_id bigint, capacity bigint, sequence_offset bigint"
    shards = pieces.withColumn(
        "first_slot", F.col("slot") - F.col("slot") % shard_pieces
    )
    return shards.groupBy("first_slot").applyInArrow(pack_shard, output_schema)


def assemble_sequences(
    docs: DataFrame, pieces: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build the sequences planned by ``pack_sequences``. Each row has ``sequence_id``, ``capacity``, the unpadded
    ``tokens``, and the ``doc_ids`` and ``lengths`` of its pieces for building attention masks.

    ``tokens`` is the token array whose size was used for packing, and defaults to the words of the text.
    """
    join_key = F.struct("doc_id", "text_key").alias("which")
    doc_tokens = (split_words(F.col("text")) if tokens is None else tokens).alias(
        "content"
    )
    unique_docs = (
        docs.select("doc_id", _text_key(), doc_tokens)
        .select(join_key, "content")
        .dropDuplicates(["which"])
    )
    piece_tokens = F.slice(
        "content", (F.col("doc_offset") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    piece = F.struct(
        "sequence_offset",
        "n_tokens",
        "doc_id",
        F.coalesce(piece_tokens, F.array()).alias("tokens"),
    )
    joined = look_up(pieces.select("*", join_key), unique_docs, ["which"], "inner")
    sequences = joined.groupBy("sequence_id", "capacity").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return sequences.withColumns(
        {
            "tokens": F.flatten("pieces.tokens"),
            "doc_ids": F.col("pieces.doc_id"),
            "lengths": F.col("pieces.n_tokens"),
        }
    ).drop("pieces")
