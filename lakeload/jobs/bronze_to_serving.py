"""End-to-end pipeline from raw bureau files to the serving database: scrub, load scores and export."""

from __future__ import annotations

from datetime import date

from lakeload.errors import HeaderMismatch
from lakeload.jobs.score_load import load_by_path
from lakeload.jobs.scrub import scrub
from lakeload.jobs.serving_export import export_date
from lakeload.lake import Lake
from lakeload.sources.connections import Database


def bronze_to_serving(
    lake: Lake, source: str, database: Database, trade_date: date
) -> int:
    """Scrub the deliveries at or under ``source``, load the scrubbed copies, and export ``trade_date``.

    Each stage reads the previous stage's stored output, so the load never sees PII columns. Reruns skip files that
    are already scrubbed and unchanged. If the scrub rejects a file, nothing is loaded.
    Returns the number of rows exported.
    """
    report = scrub(lake.spark, source, resume=True)
    if report.refused:
        raise HeaderMismatch(
            f"the header's quoting is broken in {', '.join(report.refused)}"
        )
    load_by_path(lake, *report.outputs)
    return export_date(lake, database, trade_date)
