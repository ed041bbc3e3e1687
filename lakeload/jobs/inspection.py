"""Run data quality checks on delivered CSV files in place, before loading them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import attributes, delivery_checks, privacy, reconcile
from lakeload.sources.deliveries import find_deliveries, read_deliveries
from lakeload.sources.feed import BureauFeed

CHECKS: dict[str, Callable[[BureauFeed], DataFrame]] = {
    "shapes": delivery_checks.file_shapes,
    "types": delivery_checks.infer_types,
    "header-drift": delivery_checks.header_drift,
    "personal-columns": privacy.audit_headers,
    "leaks": privacy.find_leaks,
    "resent": reconcile.deliveries_against_earlier,
    "attributes": attributes.profile_attributes,
    "attribute-drift": attributes.attribute_drift,
}


def inspect_deliveries(
    spark: SparkSession, check_name: str, *sources: str
) -> DataFrame:
    """Run one of the ``CHECKS`` on the deliveries at or under ``sources``. The result identifies files by path.

    Blank lines are skipped on read, so they are not counted.
    """
    feed = read_deliveries(spark, find_deliveries(spark, *sources))
    result_df = CHECKS[check_name](feed).drop("blank_count")
    if "file_id" not in result_df.columns:
        return result_df
    return (
        feed.with_files(result_df)
        .select("file_path", *result_df.columns)
        .drop("file_id")
    )
