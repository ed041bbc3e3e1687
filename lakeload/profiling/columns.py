"""Column classification by kind, and helpers to unpivot or aggregate all columns at once.

Per-column expressions are built as SQL strings. Otherwise, building the plan for a thousand-column table would take
longer than executing it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeload.functions.names import quote_name, quote_text
from lakeload.session import create_small_df

NUMERIC_KINDS = ("integer", "float")
SCALAR_KINDS = (*NUMERIC_KINDS, "string", "boolean", "datetime")

_KINDS_BY_TYPE = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "string"),
    (BooleanType, "boolean"),
    ((DateType, TimestampType, TimestampNTZType), "datetime"),
)

# Input columns for the aggregate expressions passed to ``aggregate_columns``.
VALUE_COLUMN = "_value"
ROW_COLUMN = "_row"

# Wider tables are aggregated in batches, each reading only its own columns from a columnar file. A batch stays below
# Spark's 100-field codegen limit and the 128-group threshold at which sketches fall back to sort-based aggregation.
_COLUMNS_PER_AGGREGATE = 64


@dataclass(frozen=True)
class ProfiledColumn:
    """A top-level column. ``position`` is 1-based; the ``*_sql`` properties are SQL expressions for its value."""

    name: str
    position: int
    data_type: DataType

    @property
    def kind(self) -> str:
        """One of ``SCALAR_KINDS``, or ``other``. Determines which metrics are computed for the column."""
        return next(
            (
                kind
                for types, kind in _KINDS_BY_TYPE
                if isinstance(self.data_type, types)
            ),
            "other",
        )

    @property
    def value_sql(self) -> str:
        """The quoted column reference."""
        return quote_name(self.name)

    @property
    def presence_sql(self) -> str:
        """An empty string for a non-null value of any type, otherwise null."""
        return f"if({self.value_sql} IS NULL, NULL, '')"

    @property
    def hash_sql(self) -> str:
        """A null-preserving hash. All NaNs hash to the same value, as do 0.0 and -0.0."""
        return f"if({self.value_sql} IS NULL, NULL, xxhash64({self.value_sql}))"

    @property
    def number_sql(self) -> str:
        """The value as a double, with -0.0 normalised to 0.0; null for non-numeric columns."""
        return (
            f"double({self.value_sql}) + 0D"
            if self.kind in NUMERIC_KINDS
            else "double(NULL)"
        )

    @property
    def moment_sql(self) -> str:
        """The value as ``timestamp_ntz`` (dates at midnight, instants in UTC); null for non-datetime columns."""
        if isinstance(self.data_type, TimestampType):
            return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({self.value_sql}) * INTERVAL '0.000001' SECOND"
        return f"CAST({self.value_sql if self.kind == 'datetime' else 'NULL'} AS timestamp_ntz)"

    @property
    def text_sql(self) -> str:
        """The value as a string if no double or timestamp can hold its type exactly; a non-null marker for ``other``."""
        if self.kind == "other":
            return self.presence_sql
        exceeds_double_precision = isinstance(self.data_type, LongType) or (
            isinstance(self.data_type, DecimalType) and self.data_type.precision > 15
        )
        return f"string({self.value_sql if exceeds_double_precision or self.kind in ('string', 'boolean') else 'NULL'})"


def finite_or_null(column_name: str) -> Column:
    """Return the double column ``column_name`` with NaN and infinite values replaced by null."""
    return F.when(F.abs(column_name) < math.inf, F.col(column_name))


def get_profiled_columns(
    df: DataFrame, kinds: Sequence[str] = (), without: Sequence[str] = ()
) -> list[ProfiledColumn]:
    """Return the columns of ``df``, optionally filtered by ``kinds``, excluding those named in ``without``."""
    columns = (
        ProfiledColumn(field.name, position, field.dataType)
        for position, field in enumerate(df.schema, 1)
    )
    return [
        col
        for col in columns
        if (not kinds or col.kind in kinds) and col.name not in without
    ]


def build_column_metadata(
    spark: SparkSession, columns: Sequence[ProfiledColumn]
) -> DataFrame:
    """Return one row per column with ``column_position``, ``column_name``, ``data_type`` and ``kind``."""
    rows = [
        (col.position, col.name, col.data_type.simpleString(), col.kind)
        for col in columns
    ]
    return create_small_df(
        spark,
        rows,
        "column_position int, column_name string, data_type string, kind string",
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[ProfiledColumn], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell: ``keep``, ``column_position``, and the value as ``number``, ``moment``, ``text``.

    Two values are equal if and only if all three fields match. A value is null if and only if all three are null.
    """
    structs_sql = ", ".join(
        f"({col.position}, {col.number_sql}, {col.moment_sql}, {col.text_sql})"
        for col in columns
    )
    cell_type = "struct<column_position: int, number: double, moment: timestamp_ntz, text: string>"
    return df.selectExpr(
        *map(quote_name, keep),
        f"inline(CAST(array({structs_sql}) AS array<{cell_type}>))",
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[ProfiledColumn],
    value_sql: Callable[[ProfiledColumn], str],
    metrics: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``by`` group and column, with ``column_name`` and the named aggregates in ``metrics``.

    The aggregates read each column's ``value_sql`` from ``VALUE_COLUMN`` and count rows with ``ROW_COLUMN``. All
    metrics are computed in one scan, and each task shuffles one row per group and column.
    """
    if not columns:
        placeholder = ProfiledColumn("_none", 0, StringType())
        return aggregate_columns(
            df.withColumn("_none", F.lit("")), [placeholder], value_sql, metrics, by
        ).where(F.lit(False))
    group_keys = list(map(quote_name, by))
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]

    def aggregate_batch(batch: Sequence[ProfiledColumn]) -> DataFrame:
        explode_sql = f"posexplode_outer(array({', '.join(map(value_sql, batch))})) AS (_index, {VALUE_COLUMN})"
        values_df = df.selectExpr(*group_keys, explode_sql, f"true AS {ROW_COLUMN}")
        if not by:
            # Add a null placeholder row per column so that every column gets metrics even if the table is empty.
            placeholder_df = df.sparkSession.range(0, len(batch), 1, 1).selectExpr(
                "int(id) AS _index"
            )
            values_df = values_df.unionByName(placeholder_df, allowMissingColumns=True)
        name_sql = f"get(array({', '.join(quote_text(col.name) for col in batch)}), _index) AS column_name"
        return (
            values_df.groupBy(*group_keys, "_index")
            .agg(*agg_exprs)
            .selectExpr(*group_keys, name_sql, *metrics)
        )

    offsets = range(0, len(columns), _COLUMNS_PER_AGGREGATE)
    return reduce(
        DataFrame.union,
        (
            aggregate_batch(columns[offset : offset + _COLUMNS_PER_AGGREGATE])
            for offset in offsets
        ),
    )
