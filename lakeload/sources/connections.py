"""Connections to a relational database, as tasks use them.

This module is sent to executors by value and imports nothing else of the library, so they need the database's own
client package but no installation of ours.
"""

from __future__ import annotations

import pkgutil
import sqlite3
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_STATEMENT = 500
ROWS_PER_FETCH = 50_000
SQLITE_LOCK_TIMEOUT_SECONDS = 3600

_STAGING_TABLE = "lakeload_staged_rows"


def _connect_to_postgres(url: str) -> Any:
    try:
        import psycopg2
    except ImportError as error:
        raise ImportError(
            "PostgreSQL needs the package psycopg2 on every machine of the cluster"
        ) from error
    return psycopg2.connect(url)


def _connect_by_factory(name: str) -> Any:
    return pkgutil.resolve_name(name)()


class Database(NamedTuple):
    """``connect`` opens a DB-API connection and must be picklable. It runs in each task, so it is also the place to
    fetch short-lived credentials. ``placeholder`` is the client's mark for a bound parameter. ``single_writer`` is for
    SQLite, where a transaction that has changed a row keeps all other writers waiting.
    """

    connect: Callable[[], Any]
    placeholder: str = "%s"
    single_writer: bool = False

    @classmethod
    def at(cls, url: str) -> Database:
        """``postgresql://user@host/name``, ``sqlite:///path`` for a file that all executors can open, or
        ``factory://package.module:function`` for a function that all executors can import and that connects.
        """
        scheme, _, location = url.partition("://")
        if scheme == "factory":
            return cls.from_factory(partial(_connect_by_factory, location))
        if scheme in ("postgres", "postgresql"):
            return cls(partial(_connect_to_postgres, url))
        if scheme == "sqlite":
            options = {
                "timeout": SQLITE_LOCK_TIMEOUT_SECONDS,
                "isolation_level": "IMMEDIATE",
            }
            return cls(
                partial(sqlite3.connect, location, **options), "?", single_writer=True
            )
        raise ValueError(
            "a database URL must start with postgresql://, sqlite:// or factory://"
        )

    @classmethod
    def from_factory(cls, connect: Callable[[], Any]) -> Database:
        """Connect once, to learn from the client how it marks parameters."""
        with closing(connect()) as connection:
            client = sys.modules[type(connection).__module__.partition(".")[0]]
        return cls(
            connect, "?" if getattr(client, "paramstyle", None) == "qmark" else "%s"
        )

    def marks(self, count: int) -> str:
        """The SQL for a list of ``count`` bound parameters."""
        return ", ".join([self.placeholder] * count)


@contextmanager
def transaction(connection: Any) -> Iterator[Any]:
    """A cursor whose work is committed at the end of the block, or rolled back if anything goes wrong."""
    try:
        with closing(connection.cursor()) as cursor:
            yield cursor
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


def _to_bind_parameters(batch: pa.RecordBatch) -> np.ndarray:
    """``batch`` as a matrix of Python values. Columns are converted whole: value by value, that takes longer than the
    database needs to store them."""
    matrix = np.empty((batch.num_rows, batch.num_columns), object)
    for at, values in enumerate(batch.columns):
        # Together with nulls, integers would become floats.
        known = (
            values.is_valid().to_numpy(zero_copy_only=False)
            if values.null_count
            else slice(None)
        )
        matrix[known, at] = values.drop_null().to_numpy(zero_copy_only=False)
    return matrix


def _chunk_rows(rows: Sequence) -> Iterator[Sequence]:
    return (
        rows[start : start + ROWS_PER_STATEMENT]
        for start in range(0, len(rows), ROWS_PER_STATEMENT)
    )


def write_batches(
    database: Database, before: str, after: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send one task's rows as a bound ``VALUES`` list between the texts ``before`` and ``after``, and yield their
    number. All are one transaction, so a task that fails leaves nothing. A task without rows does not connect.

    Where writers must take turns, the rows go to a temporary table of the connection first. All tasks do that side by
    side, and each needs its turn only for the one statement that applies them.
    """
    statements = chain.from_iterable(
        _chunk_rows(_to_bind_parameters(batch)) for batch in batches
    )
    if (first := next(statements, None)) is None:
        return
    width = len(first[0])

    def send(cursor: Any, head: str, tail: str) -> int:
        marks, count = f"({database.marks(width)})", 0
        for rows in chain([first], statements):
            cursor.execute(
                f"{head} VALUES {', '.join([marks] * len(rows))} {tail}",
                rows.ravel().tolist(),
            )
            count += len(rows)
        return count

    with closing(database.connect()) as connection, transaction(connection) as cursor:
        if database.single_writer:
            columns = ", ".join(f"value_{at}" for at in range(width))
            cursor.execute(f"CREATE TEMPORARY TABLE {_STAGING_TABLE} ({columns})")
            # The transaction that the client would begin by itself takes the lock at once.
            cursor.execute("BEGIN DEFERRED")
            sent = send(cursor, f"INSERT INTO {_STAGING_TABLE}", "")
            # Without a WHERE, SQLite would read a following ON CONFLICT as the start of a join condition.
            cursor.execute(
                f"{before} SELECT * FROM {_STAGING_TABLE} WHERE true {after}"
            )
        else:
            sent = send(cursor, before, after)
    yield pa.record_batch({"sent": [sent]})


def _to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values).cast(item.type) for values, item in zip(zip(*rows), schema)
    ]
    return pa.record_batch(columns, schema=schema)


def read_ranges(
    database: Database, schema: pa.Schema, ranges: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream the results of one task's statements (``statement``, ``bounds``)."""
    for key_range in chain.from_iterable(batch.to_pylist() for batch in ranges):
        with closing(database.connect()) as connection, transaction(
            connection
        ) as cursor:
            cursor.execute(key_range["statement"], key_range["bounds"])
            while rows := cursor.fetchmany(ROWS_PER_FETCH):
                yield _to_record_batch(rows, schema)


def _batch_key_filters(keys: Iterable[pa.RecordBatch]) -> Iterator[list[list]]:
    """Per statement, the values wanted of each part of the key. A database tries all their combinations, so only
    keys that agree in everything but their first part share a statement."""
    for batch in keys:
        alike = defaultdict(list)
        for key in zip(*_to_bind_parameters(batch).T.tolist()):
            alike[key[1:]].append(key[0])
        for rest, firsts in alike.items():
            yield from (
                [values, *([part] for part in rest)] for values in _chunk_rows(firsts)
            )


def read_matches(
    database: Database,
    schema: pa.Schema,
    select: str,
    columns: Sequence[str],
    keys: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The rows of ``select`` that have one of a task's ``keys``, which are texts. ``columns`` are the SQL names of
    their parts. A task without keys does not connect."""
    statements, rows = _batch_key_filters(keys), []
    if (first := next(statements, None)) is None:
        return
    with closing(database.connect()) as connection, transaction(connection) as cursor:
        for lists in chain([first], statements):
            conditions = (
                f"{name} IN ({database.marks(len(values))})"
                for name, values in zip(columns, lists)
            )
            cursor.execute(
                f"{select} WHERE {' AND '.join(conditions)}",
                list(chain.from_iterable(lists)),
            )
            rows += cursor.fetchall()
            if len(rows) >= ROWS_PER_FETCH:
                yield _to_record_batch(rows, schema)
                rows = []
    if rows:
        yield _to_record_batch(rows, schema)
