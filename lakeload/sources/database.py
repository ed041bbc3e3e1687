"""Read and write a relational table with a unique key, using a bounded number of parallel tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructField, StructType

from lakeload.functions.names import column
from lakeload.session import create_small_df
from lakeload.sources.connections import (
    Database,
    read_matches,
    read_ranges,
    transaction,
    write_batches,
)

MAX_CONNECTIONS = 10

# Some database drivers buffer the entire result set in memory, so reads are split into key ranges of about this size.
MAX_ROWS_PER_RANGE = 1_000_000

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INT",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _format_column_list(names: Iterable[str], prefix: str = "") -> str:
    return ", ".join(prefix + _quote_identifier(name) for name in names)


def _format_column_definition(field: StructField) -> str:
    return (
        f"{_quote_identifier(field.name)} {_SQL_TYPES[field.dataType.simpleString()]}"
    )


@dataclass(frozen=True)
class DatabaseTable:
    """The database table ``name`` (optionally ``schema.name``), with a unique constraint on ``keys``.

    If ``version`` columns are set, the database never overwrites a row with a lower version. This makes upserts
    idempotent and safe to apply out of order.
    """

    database: Database
    name: str
    schema: StructType
    keys: tuple[str, ...]
    version: tuple[str, ...] = ()
    max_connections: int = MAX_CONNECTIONS

    @property
    def _table(self) -> str:
        return ".".join(map(_quote_identifier, self.name.split(".")))

    @property
    def _select(self) -> str:
        return f"SELECT {_format_column_list(self.schema.names)} FROM {self._table}"

    def create(self) -> DatabaseTable:
        """Create the table if it does not exist and add any missing version columns."""
        columns = ", ".join(map(_format_column_definition, self.schema))
        with closing(self.database.connect()) as connection, transaction(
            connection
        ) as cursor:
            cursor.execute(
                f"CREATE TABLE IF NOT EXISTS {self._table} ({columns}, UNIQUE ({_format_column_list(self.keys)}))"
            )
            cursor.execute(f"SELECT * FROM {self._table} LIMIT 0")
            existing_columns = {description[0] for description in cursor.description}
            for name in self.version:
                if name not in existing_columns:
                    cursor.execute(
                        f"ALTER TABLE {self._table} ADD COLUMN {_format_column_definition(self.schema[name])}"
                    )
        return self

    def upsert(self, rows: DataFrame) -> int:
        """Upsert ``rows`` and return the number of rows sent. Keys must be non-null and unique.

        Tasks write disjoint key ranges, so they touch separate rows and pages of the unique index. Each task commits
        once, independently: a failure can leave a partial write, but retrying is safe.
        """
        insert_sql = f"INSERT INTO {self._table} AS stored ({_format_column_list(self.schema.names)})"
        return self._write(
            self._dealt(rows, self.schema.names), insert_sql, self._on_conflict()
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, which may contain just the leading key columns. Tasks commit
        independently, as in ``upsert``, and retrying is safe."""
        key_cols = [key for key in self.keys if key in keys.columns]
        self._write(
            self._dealt(keys, key_cols),
            f"DELETE FROM {self._table} WHERE ({_format_column_list(key_cols)}) IN (",
            ")",
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the distinct, non-null ``keys``, which may contain just the leading key columns.

        Executors lazily query only these keys, avoiding a full table scan.
        """
        key_cols = [key for key in self.keys if key in keys.columns]
        quoted_cols = list(map(_quote_identifier, key_cols))
        fetch = partial(
            read_matches,
            self.database,
            to_arrow_schema(self.schema),
            self._select,
            quoted_cols,
        )
        string_keys_df = self._dealt(keys, key_cols).select(
            *(column(name).cast("string") for name in key_cols)
        )
        return string_keys_df.mapInArrow(fetch, self.schema)

    def read(self, spark: SparkSession, **filters: object) -> DataFrame:
        """Read the table, pushing any equality ``filters`` down to the database. Executors fetch the rows lazily,
        in ranges of the first key column."""
        queries_df = create_small_df(
            spark, self._key_ranges(filters), "statement string, bounds array<string>"
        )
        fetch = partial(read_ranges, self.database, to_arrow_schema(self.schema))
        return queries_df.coalesce(self.max_connections).mapInArrow(fetch, self.schema)

    def _dealt(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Range-partition and sort by key, one partition per connection, and cast the ``names`` columns for binding."""
        keys = [column(key) for key in self.keys if key in names]
        column_types = {name: self.schema[name].dataType for name in names}
        values = [
            column(name).cast("string" if dtype == DateType() else dtype)
            for name, dtype in column_types.items()
        ]
        return (
            rows.repartitionByRange(self.max_connections, *keys)
            .sortWithinPartitions(*keys)
            .select(*values)
        )

    def _write(self, partitioned_df: DataFrame, before: str, after: str) -> int:
        counts_df = partitioned_df.mapInArrow(
            partial(write_batches, self.database, before, after), "sent bigint"
        )
        return sum(row.sent for row in counts_df.collect())

    def _on_conflict(self) -> str:
        clause = f"ON CONFLICT ({_format_column_list(self.keys)}) DO"
        update_cols = [
            _quote_identifier(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        if not update_cols:
            return f"{clause} NOTHING"
        clause += " UPDATE SET " + ", ".join(
            f"{name} = excluded.{name}" for name in update_cols
        )
        if self.version:
            existing = _format_column_list(self.version, "stored.")
            incoming = _format_column_list(self.version, "excluded.")
            clause += f" WHERE stored.{_quote_identifier(self.version[0])} IS NULL OR ({existing}) < ({incoming})"
        return clause

    def _key_ranges(self, filters: Mapping[str, object]) -> list[tuple[str, list[str]]]:
        """Return (query, parameters) pairs that cover each matching row once, using bounds from the unique index."""
        key = _quote_identifier(self.keys[0])
        placeholder = self.database.placeholder
        where = " AND ".join(
            [
                "WHERE true",
                *(f"{_quote_identifier(name)} = {placeholder}" for name in filters),
            ]
        )
        params = list(map(str, filters.values()))
        bounds = []
        with closing(self.database.connect()) as connection, transaction(
            connection
        ) as cursor:
            cursor.execute(f"SELECT count(*) FROM {self._table} {where}", params)
            stride = min(
                math.ceil(cursor.fetchone()[0] / self.max_connections),
                MAX_ROWS_PER_RANGE,
            )
            while True:
                predicate = f"{key} > {placeholder}" if bounds else f"{key} IS NOT NULL"
                cursor.execute(
                    f"SELECT {key} FROM {self._table} {where} AND {predicate} ORDER BY {key} LIMIT 1 OFFSET {stride}",
                    params + bounds[-1:],
                )
                if (boundary_row := cursor.fetchone()) is None:
                    break
                bounds.append(str(boundary_row[0]))
        query = f"{self._select} {where}"
        if not bounds:
            return [(query, params)]
        return [
            (
                f"{query} AND ({key} < {placeholder} OR {key} IS NULL)",
                params + bounds[:1],
            ),
            *(
                (
                    f"{query} AND {key} >= {placeholder} AND {key} < {placeholder}",
                    [*params, *pair],
                )
                for pair in pairwise(bounds)
            ),
            (f"{query} AND {key} >= {placeholder}", params + bounds[-1:]),
        ]
