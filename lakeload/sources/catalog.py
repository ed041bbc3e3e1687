"""Manage databases, external tables and partitions in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.errors import TableMismatch
from lakeload.functions.names import quote_name, quote_table, quote_text
from lakeload.session import create_small_df
from lakeload.sources.storage import Storage

# The placeholder that Spark and Hive use for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_value(dir_name: str) -> str | None:
    """Parse the value from a ``column=value`` partition directory name."""
    value = dir_name.partition("=")[2]
    return None if value == NULL_PARTITION else value


def is_persistent(spark: SparkSession) -> bool:
    """Return whether the session's catalog persists after the application exits."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {quote_text(location)}"
    )


def use_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist and set it as the session's current database."""
    create_database(spark, database, location)
    spark.catalog.setCurrentDatabase(database)


def get_table_location(spark: SparkSession, table_name: str) -> str:
    """Return the table's storage location."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table_name)}").collect()
    return [row.data_type for row in details if row.col_name == "Location"][-1]


def get_table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return the table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_table(table_name)}").collect())


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in properties.items()
    )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_column: str,
    properties: Mapping[str, str],
) -> None:
    """Register the Parquet directory ``path`` as the external table ``name``, including its existing partitions.

    Registration is idempotent. Raises ``TableMismatch`` if the table exists with a different location or schema,
    because path-based writes and catalog reads would otherwise silently diverge.
    """
    table = quote_table(name)
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    if spark.catalog.tableExists(table):
        existing_path = get_table_location(spark, name)
        if Storage(spark, existing_path).qualified(existing_path) != Storage(
            spark, path
        ).qualified(path):
            raise TableMismatch(
                f"{name} is registered at {existing_path}, not at {path}"
            )
        if dict(spark.table(table).dtypes) != column_types:
            raise TableMismatch(
                f"{name} is registered with other columns than {schema.simpleString()}"
            )
        return
    columns = ", ".join(
        f"{quote_name(column)} {data_type}"
        for column, data_type in column_types.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({quote_name(partition_column)}) "
        f"LOCATION {quote_text(path)} TBLPROPERTIES ({_format_properties(properties)})"
    )
    if Storage(spark, path).names_in(path):
        sync_partitions(spark, name)


def create_hidden_partition_view(
    spark: SparkSession,
    view: str,
    table: str,
    date_column: str,
    month_column: str,
    properties: Mapping[str, str],
) -> None:
    """Create ``view`` over ``table``, hiding the partition column that holds the month of ``date_column``.

    The view takes its dates from a date spine covering the table's months, so date filters apply to the spine and
    trigger dynamic partition pruning. Null dates use a separate union branch that such filters eliminate. Partitions
    added after the view was created use a third branch that is always scanned.
    """
    day = quote_name(date_column)
    month = quote_name(month_column)
    source = f"{quote_table(table)} stored"
    partitions = sorted(filter(None, list_partitions(spark, table)))
    months = f"cast(array({', '.join(map(quote_text, partitions))}) AS array<date>)"
    columns = [
        quote_name(name)
        for name in spark.table(quote_table(table)).columns
        if name != month_column
    ]

    def build_select_list(date_expr: str) -> str:
        return ", ".join(
            f"{date_expr} AS {day}" if name == day else f"stored.{name}"
            for name in columns
        )

    spark.sql(
        f"""CREATE OR REPLACE VIEW {quote_table(view)} TBLPROPERTIES ({_format_properties(properties)}) AS
        SELECT /*+ BROADCAST(days) */ {build_select_list(f"days.{day}")} FROM {source}
        JOIN (SELECT col AS {month}, explode(sequence(col, last_day(col))) AS {day} FROM explode({months})) days
            ON stored.{month} = days.{month} AND stored.{day} = days.{day}
        UNION ALL SELECT {build_select_list("date(NULL)")} FROM {source} WHERE {month} IS NULL
        UNION ALL SELECT {build_select_list(day)} FROM {source} WHERE NOT array_contains({months}, {month})"""
    )


def list_partitions(spark: SparkSession, table_name: str) -> set[str | None]:
    """Return the table's partition values as registered in the catalog."""
    return {
        partition_value(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {quote_table(table_name)}").collect()
    }


def add_partitions(
    spark: SparkSession, table_name: str, partition_column: str, values: Iterable[str]
) -> None:
    """Register newly written partitions without listing the table's other directories."""
    clauses = " ".join(
        f"PARTITION ({quote_name(partition_column)} = {quote_text(value)})"
        for value in values
    )
    if clauses:
        spark.sql(f"ALTER TABLE {quote_table(table_name)} ADD IF NOT EXISTS {clauses}")
    spark.catalog.refreshTable(quote_table(table_name))


def sync_partitions(spark: SparkSession, table_name: str) -> set[str | None]:
    """Sync the catalog with the partition directories in storage and return the newly added partition values.

    No data is read or written.
    """
    existing_partitions = list_partitions(spark, table_name)
    spark.sql(f"MSCK REPAIR TABLE {quote_table(table_name)} SYNC PARTITIONS")
    return list_partitions(spark, table_name) - existing_partitions


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the table names in a database, excluding temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {quote_name(database)}").where(
        ~F.col("isTemporary")
    )
    return sorted(row.tableName for row in tables_df.collect())


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per table column in a database, with its data type, partition flag and the table's row count."""
    column_schema = "column_name string, data_type string, is_partition boolean"
    result_df = create_small_df(
        spark, [], f"table_name string, {column_schema}, table_rows bigint"
    )
    for table_name in list_tables(spark, database):
        table = f"{quote_name(database)}.{quote_name(table_name)}"
        columns = [
            F.struct(
                F.lit(column.name), F.lit(column.dataType), F.lit(column.isPartition)
            )
            for column in spark.catalog.listColumns(table)
        ]
        row_count_df = spark.table(table).agg(F.count("*").alias("table_rows"))
        result_df = result_df.union(
            row_count_df.select(
                F.lit(table_name), F.inline(F.array(*columns)), "table_rows"
            )
        )
    return result_df
