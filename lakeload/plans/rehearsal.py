"""Helpers that create an isolated scratch lake and serving database for queries that modify tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeload.errors import LakeError
from lakeload.jobs.serving_export import get_serving_table
from lakeload.lake import DATABASE, Lake
from lakeload.session import new_scratch_path
from lakeload.sources.connections import Database
from lakeload.sources.storage import Storage
from lakeload.sources.table import LakeTable


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Return an empty lake in the shared directory, with a uniquely named catalog database."""
    return Lake(
        spark, new_scratch_path(spark, "lake"), f"{DATABASE}_{uuid.uuid4().hex}"
    )


def filled(table: LakeTable, rows: DataFrame) -> LakeTable:
    """Append ``rows`` to ``table``, creating it if needed, and return the table."""
    table.append(rows)
    return table


def new_database(serving_scores: DataFrame) -> Database:
    """Create a SQLite database in the shared directory and seed its serving table with ``serving_scores``."""
    spark = serving_scores.sparkSession
    database_dir = new_scratch_path(spark, "serving")
    storage = Storage(spark, database_dir)
    scheme, _, local_path = storage.qualified(database_dir).partition(":")
    if scheme != "file":
        raise LakeError(
            f"SQLite cannot open files on {scheme}; run the export job against a database server instead"
        )
    storage.make_folder(database_dir)
    database = Database.at(f"sqlite://{local_path}/serving.db")
    get_serving_table(database).create().upsert(serving_scores)
    return database
