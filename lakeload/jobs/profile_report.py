"""Profile a Parquet dataset with any schema and save the result as an HTML report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators.privacy import DenyList, drop_columns
from lakeload.profiling.report import Profile
from lakeload.profiling.sampling import materialise_sample
from lakeload.sources.storage import Storage

log = logging.getLogger(__name__)


class SavedProfile(NamedTuple):
    """A computed profile and the path of its HTML report."""

    path: str
    profile: Profile


def profile_dataset(
    spark: SparkSession,
    source: str,
    report_root: str,
    profiler: Callable[[DataFrame], Profile] = Profile.of,
    sample_rows: int | None = None,
    deny_list: DenyList = DenyList(()),
) -> SavedProfile:
    """Profile ``source`` and write ``<report_root>/<UTC run timestamp>/profile.html``. Set ``sample_rows`` to profile
    only that many arbitrary rows. The report shows frequent values, so use ``deny_list`` to drop sensitive columns.
    """
    started_at = datetime.now(UTC)
    df = drop_columns(spark.read.parquet(source), deny_list)
    title = f"Profile of {source}"
    if sample_rows is not None:
        df = materialise_sample(df, sample_rows)
        title = f"{title} (at most {sample_rows:,} rows)"
    profile = profiler(df)
    path = f"{report_root}/{started_at:%Y-%m-%dT%H-%M-%S.%fZ}/profile.html"
    Storage(spark, path).write_text(path, profile.html(title))
    log.info("wrote %s", path)
    return SavedProfile(path, profile)
