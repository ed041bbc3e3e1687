"""Identity resolution: group members into people using connected components over the bureau's person token (PIN)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.csv_text import field_at
from lakeload.functions.evaluation import evaluate_once
from lakeload.lake import MEMBER
from lakeload.operators.keys import look_up
from lakeload.session import checkpoint
from lakeload.sources.feed import BureauFeed, field_position
from lakeload.sources.header import MEMBER_FIELD, PIN_FIELD


def _lowest_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = look_up(edges_df, _lowest_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = look_up(edges_df, _lowest_neighbours(edges_df, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.where("unsettled").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (``high``, ``low``) with ``high > low``, connect each node to the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Each iteration halves long chains, the edge count never grows, and no adjacency list is materialized.
    """
    edges_df = checkpoint(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df


def member_pins(feed: BureauFeed) -> DataFrame:
    """Extract the member ID and ``pin`` from every record with a non-null member ID."""
    records_df = feed.records(
        member_at=field_position(MEMBER_FIELD), pin_at=field_position(PIN_FIELD)
    )
    line = F.col("line_text")
    member_pins_df = records_df.select(
        evaluate_once(
            member_uuid=field_at(line, F.col("member_at")),
            pin=field_at(line, F.col("pin_at")),
        )
    )
    return member_pins_df.where(F.col(MEMBER).isNotNull())


def identity_groups(member_pins_df: DataFrame) -> DataFrame:
    """Group the members from ``member_pins`` that are connected by shared PINs. Return each member with its group's
    smallest member ID, member count and PIN count.

    Members sharing a PIN are linked only to its smallest member ID, which avoids pairwise edges.
    """
    member_pins_df = checkpoint(member_pins_df.distinct())
    with_pin_df = member_pins_df.where(F.col("pin").isNotNull())
    min_members_df = with_pin_df.groupBy("pin").agg(F.min(MEMBER).alias("low"))
    edges_df = look_up(with_pin_df, min_members_df, ["pin"], "inner").select(
        F.col(MEMBER).alias("high"), "low"
    )
    roots_df = connected_components(edges_df.where(F.col("high") != F.col("low"))).toDF(
        MEMBER, "root"
    )

    # Attribute each PIN to its smallest member ID so it is counted only once in its group.
    pin_counts_df = member_pins_df.select(MEMBER, F.lit(0).alias("pins")).union(
        min_members_df.select("low", F.lit(1))
    )
    members_df = (
        pin_counts_df.groupBy(MEMBER)
        .agg(F.sum("pins").alias("pins"))
        .join(roots_df, MEMBER, "left")
    )
    members_df = checkpoint(
        members_df.select(
            MEMBER, F.coalesce("root", MEMBER).alias("group_member"), "pins"
        )
    )
    groups_df = members_df.groupBy("group_member").agg(
        F.count("*").alias("group_size"), F.sum("pins").alias("pin_count")
    )
    return look_up(members_df, groups_df, ["group_member"], "inner").select(
        MEMBER, "group_member", "group_size", "pin_count"
    )
