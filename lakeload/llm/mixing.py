"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents that restarts when exhausted. A document's virtual finish time is its
source's running token total divided by the source's weight. Sorting by finish time gives a stream in which every
segment contains the non-exhausted sources in proportion to their weights. The stream is truncated at the token budget.
Planning runs entirely in Spark SQL on rows without text, and no step collects a whole source into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.rows import to_keyed_rows, row_key, with_running_totals
from lakeload.llm.text import word_count
from lakeload.operators.keys import look_up
from lakeload.session import checkpoint, stored

MAX_REPEATS_IN_ONE_TASK = 100


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source").alias("queue")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = with_running_totals(
        docs.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        rank=F.lit(1),
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def _allocate_token_budget(
    sources: DataFrame, budget: int, total_weight: float, max_repeats: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing whatever exceeds a source's capacity (water-filling).

    Sources are sorted in order of exhaustion. Each gives a candidate level: the remaining tokens per unit of weight if
    all earlier sources contribute their full capacity. The highest candidate is the level that meets the budget.
    """
    weight = F.col("weight")
    capacity = F.when(
        F.col("weight") > 0, max_repeats * F.col("source_size")
    ).otherwise(0)
    running_totals = with_running_totals(
        sources,
        [F.try_divide(capacity, weight), "queue"],
        supplied=capacity,
        weighed=weight,
    )
    remaining_weight = F.greatest(total_weight - F.col("weighed"), F.lit(0.0)) + weight
    candidate_level = F.when(
        weight > 0, (budget - F.col("supplied") + capacity) / remaining_weight
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * level)
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``: ``queued`` has one row per document, and ``picks`` one per sampled occurrence."""

    docs: DataFrame
    queued: DataFrame
    picks: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: int | None = None,
        max_repeats: int = 3,
        size: Column | None = None,
        seed: int = 0,
    ) -> Mix:
        """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) using ``weights`` (``source``, ``weight``).

        ``size`` is a document's token count and defaults to its word count. ``budget`` defaults to the total size.
        Documents are sampled whole, at most ``max_repeats`` times. The mix stays within the budget, and each source
        deviates from its target by less than one of its documents. The result is deterministic for a given seed.

        A null source is treated as a regular source. Documents without tokens and sources without a positive weight
        are never sampled. Multiple weights for a source are summed. Duplicate rows and rows with null or duplicate ids
        count as separate documents.
        """
        n_tokens = F.greatest(
            (word_count(F.col("text")) if size is None else size).cast("bigint"),
            F.lit(0),
        )
        row_id = F.monotonically_increasing_id().alias("serial")
        doc_sizes = checkpoint(
            docs.select(
                row_key(docs).alias("key"),
                _source_join_key(),
                n_tokens.alias("size"),
                row_id,
            )
        )

        # The serial column only breaks ties between identical rows, so it cannot affect the result.
        sort_cols = ["queue", F.xxhash64(F.lit(seed), "key"), "key", "serial"]
        doc_offsets = checkpoint(
            with_running_totals(doc_sizes, sort_cols, end=F.col("size"))
        )
        source_sizes = doc_offsets.groupBy("queue").agg(
            F.sum("size").alias("source_size"), F.max("end").alias("source_end")
        )
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted_sources = source_sizes.join(
            source_weights, "queue", "left"
        ).withColumn("weight", F.greatest("weight", F.lit(0)))
        sources = stored(weighted_sources, "sources")
        total_size, total_weight = (
            total or 0
            for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
        )
        budget = total_size if budget is None else budget
        queued = doc_offsets.join(
            _allocate_token_budget(sources, budget, total_weight, max_repeats), "queue"
        )

        running_tokens = (
            F.col("end") - F.col("source_end") + F.col("epoch") * F.col("source_size")
        )
        candidates = (
            queued.withColumn(
                "epoch", F.explode(F.lit(list(range(1, max_repeats + 1))))
            )
            .where(
                (F.col("size") > 0) & (running_tokens - F.col("size") < F.col("target"))
            )
            .select(
                "key",
                "serial",
                "queue",
                "size",
                (running_tokens / F.col("weight")).alias("finish"),
            )
        )
        stream = with_running_totals(
            candidates, ["finish", "queue"], spent=F.col("size"), position=F.lit(1)
        )
        return cls(
            docs,
            queued,
            stream.where(F.col("spent") <= budget).select("key", "serial", "position"),
        )

    def shares(self) -> DataFrame:
        """Return per-document statistics: ``doc_id``, ``size``, the source's ``source_size`` and ``target``, the
        sampled token count including repeats (``taken``), and ``source``."""
        sampled_tokens = F.col("size") * F.zeroifnull("count")
        doc_counts = self.queued.join(
            self.picks.groupBy("serial").count(), "serial", "left"
        )
        return doc_counts.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens.alias("taken"),
            "queue.source",
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return the full input row for each sampled occurrence. If ``position_col`` is given, add or replace that
        column with the row's 1-based position in the stream.

        Texts are shuffled once. Only hot keys, with too many duplicates for one task, move again to mitigate skew.
        """
        unique_docs = to_keyed_rows(self.docs).dropDuplicates(["key"])
        hot_keys = stored(
            self.queued.groupBy("key")
            .count()
            .where(F.col("count") > MAX_REPEATS_IN_ONE_TASK),
            "hot-rows",
        )
        non_skewed = self.picks.join(hot_keys, "key", "left_anti").join(
            unique_docs, "key"
        )
        sampled = non_skewed.union(
            look_up(
                self.picks,
                unique_docs.join(hot_keys, "key", "left_semi"),
                ["key"],
                "inner",
            )
        )
        row = (
            F.col("row")
            if position_col is None
            else F.col("row").withField(position_col, F.col("position"))
        )
        return sampled.select(row.alias("row")).select("row.*")
