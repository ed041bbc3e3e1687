"""Lake tables: Parquet datasets partitioned by day or month of a date column, optionally registered in the catalog.

Tables are plain directories that any engine can read, and do not support concurrent writers. New rows become visible
only after all write tasks succeed, but the commit proceeds one partition at a time and readers are not isolated from
it (see ``lakeload.sources.partitioned``).
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lakeload.errors import NoInput, TableMismatch
from lakeload.functions.names import column, quote_name, quote_table
from lakeload.functions.times import month_start
from lakeload.session import create_small_df
from lakeload.sources import catalog
from lakeload.sources.partitioned import WriteMode, recover_interrupted_commits, save
from lakeload.sources.storage import Storage, escape_glob

# A partition is identified by its start date in ISO format; None is the partition for null dates.
Partition = str | None

_KEYS_PROPERTY = "lakeload.keys"
_DATE_PROPERTY = "lakeload.date_column"
_MONTHLY_PROPERTY = "lakeload.monthly"

# Sibling of the table directories that holds one definition file per named table.
TABLE_DEFINITIONS_FOLDER = "_catalog"

_MONTHLY_TABLE_SUFFIX = "_by_month"

# Delta Lake tables use the same partition layout, but their transaction log determines which files are active.
_DELTA_LOG = "_delta_log"


@dataclass(frozen=True)
class LakeTable:
    """A partitioned Parquet table at ``path``. If ``name`` (``database.table``) is set, every write also updates the
    catalog. For a ``monthly`` table, ``name`` refers to a view that hides the month partition column from SQL users.

    ``keys`` are the merge keys. They must include ``date_column``, so that each key maps to exactly one partition
    and a merge can prune all others.
    """

    spark: SparkSession = field(repr=False, compare=False)
    path: str
    schema: StructType
    date_column: str
    keys: tuple[str, ...] = ()
    monthly: bool = False
    name: str | None = None

    def __post_init__(self) -> None:
        if missing_cols := {self.date_column, *self.keys} - set(self.schema.names):
            raise ValueError(f"not in the table's schema: {sorted(missing_cols)}")
        if self.schema[self.date_column].dataType != DateType():
            raise ValueError(f"{self.date_column} must be a date to partition by it")
        if self.keys and self.date_column not in self.keys:
            raise ValueError(f"the keys must include {self.date_column}")

    @classmethod
    def from_catalog(cls, spark: SparkSession, name: str) -> LakeTable:
        """Load the table registered in the catalog as ``name``."""
        properties = catalog.get_table_properties(spark, name)
        if _DATE_PROPERTY not in properties:
            raise TableMismatch(
                f"{name} was not created by this library, so its keys are unknown"
            )
        monthly = properties.get(_MONTHLY_PROPERTY) == str(True)
        keys = tuple(filter(None, properties[_KEYS_PROPERTY].split(",")))
        path = catalog.get_table_location(
            spark, name + _MONTHLY_TABLE_SUFFIX if monthly else name
        )
        return cls(
            spark,
            path,
            spark.table(quote_table(name)).schema,
            properties[_DATE_PROPERTY],
            keys,
            monthly,
            name,
        )

    @classmethod
    def from_definition(cls, spark: SparkSession, root: str, name: str) -> LakeTable:
        """Load the table ``name`` from its definition file under ``root``, even if it is not in the catalog."""
        definition = json.loads(
            Storage(spark, root).first_line(f"{root}/{TABLE_DEFINITIONS_FOLDER}/{name}")
        )
        path = f"{root}/{definition['folder']}"
        schema = StructType(
            [StructField.fromJson(col) for col in definition["columns"].values()]
        )
        return cls(
            spark,
            path,
            schema,
            definition["date_column"],
            tuple(definition["keys"]),
            definition["monthly"],
            name,
        )

    @property
    def stored_name(self) -> str | None:
        """The catalog name of the underlying partitioned table."""
        return (
            self.name + _MONTHLY_TABLE_SUFFIX
            if self.name and self.monthly
            else self.name
        )

    @property
    def partition_column(self) -> str:
        """The name of the partition column."""
        return f"{self.date_column}_month" if self.monthly else self.date_column

    @property
    def stored_schema(self) -> StructType:
        """The physical schema, including the hidden partition column of a monthly table."""
        month_fields = (
            [StructField(self.partition_column, DateType())] if self.monthly else []
        )
        return StructType(self.schema.fields + month_fields)

    def partition_of(self, date_col: Column) -> Column:
        """Return the start date of the partition that contains ``date_col``."""
        return month_start(date_col) if self.monthly else date_col

    def folder_name(self, partition: Partition) -> str:
        """Return the directory name for ``partition``."""
        return f"{self.partition_column}={partition or catalog.NULL_PARTITION}"

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return Storage(self.spark, self.path).exists(self.path)

    def with_stored_columns(self) -> LakeTable:
        """Return the table with any extra columns found in one of its data files, so that rewrites preserve them."""
        storage = Storage(self.spark, self.path)
        for partition_dir in sorted(self.folders(self.partitions())):
            if storage.count_matches(f"{escape_glob(partition_dir)}/*.parquet"):
                file_schema = self.spark.read.parquet(escape_glob(partition_dir)).schema
                extra_fields = [
                    col for col in file_schema if col.name not in self.schema.names
                ]
                return replace(
                    self, schema=StructType(self.schema.fields + extra_fields)
                )
        return self

    def partitions(self) -> set[Partition]:
        """List the partitions that exist in storage.

        Raises ``TableMismatch`` if the table directory has unexpected entries, to avoid overwriting unrelated data.
        """
        names = Storage(self.spark, self.path).names_in(self.path)
        entries = [
            name
            for name in names
            if name == _DELTA_LOG or "=" in name or not name.startswith(("_", "."))
        ]
        if unexpected := [
            name for name in entries if not name.startswith(f"{self.partition_column}=")
        ]:
            expected = f"plain Parquet that is partitioned by {self.partition_column}"
            raise TableMismatch(
                f"{self.path} holds {unexpected[0]} instead of {expected}"
            )
        return set(map(catalog.partition_value, entries))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``df``. The result size is bounded by the date range."""
        partitions_df = df.select(
            self.partition_of(column(self.date_column)).alias("first_day")
        ).distinct()
        return {
            row.first_day
            for row in partitions_df.select(F.col("first_day").cast("string")).collect()
        }

    def create(self) -> LakeTable:
        """Prepare the table for writing: validate or create its directory and catalog entry, then run ``recover``.

        Existing data is preserved.
        """
        if not self.partitions():
            Storage(self.spark, self.path).make_folder(self.path)
        if self.name:
            self.register()
            self._save_definition()
        self.recover()
        return self

    def register(self) -> None:
        """Register the table in the catalog if needed, without writing to its directory."""
        catalog.register_table(
            self.spark,
            self.stored_name,
            self.path,
            self.stored_schema,
            self.partition_column,
            self._properties(),
        )
        if self.monthly and not self.spark.catalog.tableExists(quote_table(self.name)):
            self._define_view()

    def recover(self) -> None:
        """Complete any write interrupted during its commit. Call this before reading rows that will be rewritten."""

        def replay_write(staging_dir: str) -> None:
            staged_table = replace(self, path=staging_dir, name=None)
            if partition_dirs := staged_table.folders(staged_table.partitions()):
                # Infer the schema from the files, since the interrupted write may have added columns.
                staged_df = self.spark.read.option("basePath", staging_dir).parquet(
                    *partition_dirs
                )
                typed_df = staged_df.withColumn(
                    self.partition_column, column(self.partition_column).cast("date")
                )
                self._save(typed_df, WriteMode.WRITTEN_PARTITIONS)
            self._update_catalog()

        recover_interrupted_commits(self.spark, self.path, replay_write)

    def read(self) -> DataFrame:
        """Read all rows, using the catalog if the table has a name."""
        return self._visible(self._stored())

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows from ``start_date`` to ``end_date`` inclusive, pruning partitions outside that range."""
        start_partition = start_date.replace(day=1) if self.monthly else start_date
        date_filter = column(self.date_column).between(start_date, end_date)
        if self.name:
            partition_filter = column(self.partition_column).between(
                start_partition, end_date
            )
            return self._visible(self._stored().where(partition_filter & date_filter))
        if not self.exists():
            raise NoInput(f"there is no table at {self.path}")
        partitions = [
            day
            for day in self.partitions()
            if day and str(start_partition) <= day <= str(end_date)
        ]
        return self.read_paths(
            [f"{self.path}/{self.folder_name(day)}" for day in partitions]
        ).where(date_filter)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        return self.read_paths(self.folders(partitions))

    def folders(self, partitions: Collection[Partition]) -> list[str]:
        """Return the directory paths for ``partitions``, skipping those that do not exist."""
        return [
            f"{self.path}/{self.folder_name(partition)}"
            for partition in self.partitions() & set(partitions)
        ]

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given data files or partition directories. Fail if a path is missing."""
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.stored_schema).options(
            basePath=self.path, ignoreMissingFiles=False
        )
        return self._visible(reader.parquet(*sorted(paths)))

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema, followed by ``extra_cols``."""
        if missing_cols := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"the rows for {self.path} lack the columns {sorted(missing_cols)}"
            )
        extra_fields = [
            df.schema[name] for name in extra_cols if name not in self.schema.names
        ]
        return df.to(StructType(self.schema.fields + extra_fields).toNullable())

    def append(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Append ``df`` as new files, without deduplicating by key.

        Pass the ``partitions`` of ``df``, if known, to avoid a full partition sync in the catalog.
        """
        self._write(df, WriteMode.NOTHING)
        self._update_catalog(partitions)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is deleted first, so ``df`` must not read from this table."""
        self._write(df, WriteMode.EVERYTHING)
        self._update_catalog()

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        arrange: bool = True,
    ) -> None:
        """Overwrite only the partitions present in ``df``, which may read from this table.

        See ``append`` for ``partitions``. Set ``arrange`` to False to skip rebalancing and write ``df`` with its
        existing partitioning and row order.
        """
        self._write(df, WriteMode.WRITTEN_PARTITIONS, arrange)
        self._update_catalog(partitions)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those with no new rows. ``df`` may read from them."""
        if partitions:
            written_partitions = self.partitions_of(df)
            self.overwrite_partitions(df, written_partitions)
            self.truncate(set(partitions) - written_partitions)

    def truncate(self, partitions: Collection[Partition] | None = None) -> None:
        """Truncate ``partitions`` or, by default, the whole table including its manifest and load history.

        The schema, location and name are preserved.
        """
        empty_df = create_small_df(self.spark, [], self.schema)
        if partitions is None:
            self.overwrite(empty_df)
            return
        self.recover()
        for partition_dir in self.folders(partitions):
            empty_df.drop(self.partition_column).write.mode("overwrite").parquet(
                partition_dir
            )
        self._update_catalog(())

    def _stored(self) -> DataFrame:
        if self.name:
            return self.spark.table(quote_table(self.stored_name))
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        """Drop the hidden month column, or restore the column order, since Spark reads the partition column last."""
        if self.monthly:
            return stored_df.drop(self.partition_column)
        if self.schema.names[-1] == self.date_column:
            return stored_df
        return stored_df.selectExpr(*map(quote_name, self.schema.names))

    def _write(
        self, df: DataFrame, write_mode: WriteMode, arrange: bool = True
    ) -> None:
        """Write ``df``. Rebalancing produces one file per small partition and splits large ones across tasks."""
        output_df = self.conform(df)
        self.create()
        if self.monthly:
            output_df = output_df.withColumn(
                self.partition_column, self.partition_of(column(self.date_column))
            )
        self._save(
            (
                output_df.hint("rebalance", column(self.partition_column))
                if arrange
                else output_df
            ),
            write_mode,
        )

    def _save(self, df: DataFrame, write_mode: WriteMode) -> None:
        writer = df.write.format("parquet").partitionBy(self.partition_column)
        save(df.sparkSession, writer, self.path, write_mode)

    def _update_catalog(
        self, written_partitions: Collection[Partition] | None = None
    ) -> None:
        if not self.name:
            return
        if written_partitions is None or None in written_partitions:
            catalog.sync_partitions(self.spark, self.stored_name)
        else:
            catalog.add_partitions(
                self.spark, self.stored_name, self.partition_column, written_partitions
            )
        if self.monthly:
            self._define_view()

    def _properties(self) -> dict[str, str]:
        keys = ",".join(self.keys)
        return {
            _DATE_PROPERTY: self.date_column,
            _KEYS_PROPERTY: keys,
            _MONTHLY_PROPERTY: str(self.monthly),
        }

    def _define_view(self) -> None:
        names = self.name, self.stored_name, self.date_column, self.partition_column
        catalog.create_hidden_partition_view(self.spark, *names, self._properties())

    def _save_definition(self) -> None:
        """Persist the table definition. It outlives the catalog, so it also stops later runs redefining the table."""
        root, _, dir_name = self.path.rpartition("/")
        storage = Storage(self.spark, root)
        definition_path = f"{root}/{TABLE_DEFINITIONS_FOLDER}/{self.name}"
        definition = {
            "folder": dir_name,
            "columns": {col.name: col.jsonValue() for col in self.schema.toNullable()},
            "date_column": self.date_column,
            "keys": list(self.keys),
            "monthly": self.monthly,
        }
        if not storage.exists(definition_path):
            with storage.staging_folder(
                f"{root}/{TABLE_DEFINITIONS_FOLDER}"
            ) as staging_dir:
                storage.write_text(f"{staging_dir}/definition", json.dumps(definition))
                storage.move(f"{staging_dir}/definition", definition_path)
        elif json.loads(storage.first_line(definition_path)) != definition:
            raise TableMismatch(
                f"{self.name} is defined differently in {definition_path}"
            )
