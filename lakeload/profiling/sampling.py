"""Sample a bounded number of rows from a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.names import column
from lakeload.session import stored

SAMPLE_ROWS = 1000
PREVIEW_ROWS = 20


def materialise_sample(df: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Materialise the first ``num_rows`` rows found, so that all downstream metrics describe the same sample.

    A single task streams the rows to shared storage and stops reading files once it has enough, whereas a plain limit
    launches a task for every file in the table. The sample therefore does not need to fit in memory.
    """
    return stored(df.coalesce(1).limit(num_rows), "sample")


def get_first_n_rows(
    df: DataFrame, order_by: Sequence[str], num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by`` (ascending, nulls last), with a 1-based ``row_position``.

    Each task keeps its own top N rows, which avoids a global sort.
    """
    sort_exprs = [column(name).asc_nulls_last() for name in order_by]
    top_n_df = df.orderBy(*sort_exprs).limit(num_rows)
    return top_n_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).alias("row_position"), "*"
    )
