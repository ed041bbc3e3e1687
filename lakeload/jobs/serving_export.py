"""Export scores from the lake to the serving database. Exports are idempotent and never delete rows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from lakeload.lake import SCORE, SCORE_KEY, SCORE_SCHEMA, SCORES_BY_PATH, Lake
from lakeload.operators.reconcile import get_serving_changes
from lakeload.operators.score_history import get_max_score_per_key
from lakeload.session import checkpoint
from lakeload.sources.connections import Database
from lakeload.sources.database import DatabaseTable

log = logging.getLogger(__name__)


def get_serving_table(database: Database) -> DatabaseTable:
    """Return the serving database's score table, which has the same name as the lake table."""
    return DatabaseTable(database, SCORES_BY_PATH, SCORE_SCHEMA, SCORE_KEY)


def export_date(lake: Lake, database: Database, trade_date: date) -> int:
    """Upsert the scores for one trade date, reading only its partition, and return the number of rows exported.

    Rows without a member ID are dropped, and duplicate keys are deduplicated by keeping the highest score.
    """
    row_count = get_serving_table(database).upsert(
        get_max_score_per_key(lake.scores_by_path().read_days(trade_date, trade_date))
    )
    log.info("sent %d scores of %s", row_count, trade_date)
    return row_count


def export_changes(scores_df: DataFrame, database: Database) -> DataFrame:
    """Upsert the rows of ``scores_df`` (one per key) that are missing from the database or have changed.

    Returns the exported rows with their action and previous score. The database is queried only for the members and
    dates in ``scores_df``. The diff is materialised before any row is written, so read and write connections are never
    open at the same time.
    """
    table = get_serving_table(database)
    scores_df = checkpoint(scores_df.select(*SCORE_SCHEMA.names))
    changes_df = checkpoint(get_serving_changes(scores_df, table.look_up(scores_df)))
    log.info(
        "sent %d new or changed scores",
        table.upsert(changes_df.withColumnRenamed("new_score", SCORE)),
    )
    return changes_df


def backfill(lake: Lake, database: Database) -> DataFrame:
    """Sync all trade dates to the database and return the exported rows.

    Progress is inferred from the database itself: after a failure, the next run exports only the uncommitted rows.
    """
    return export_changes(get_max_score_per_key(lake.scores_by_path().read()), database)
