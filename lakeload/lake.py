"""Lake table definitions: names, schemas, keys and locations under the lake root."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeload.sources import catalog
from lakeload.sources.storage import Storage
from lakeload.sources.table import TABLE_DEFINITIONS_FOLDER, LakeTable

# Database and table names that downstream consumers depend on.
DATABASE = "data_lake_silver"
SCORES_BY_PATH = "credit_score_delta"
SCORES_BY_NAME = "credit_score_iceberg"
RESPONSES = "mla_status"

MEMBER = "member_uuid"
SCORE = "vantage_v3_score"
TRADE_DATE = "trade_date"
SCORE_KEY = (MEMBER, TRADE_DATE)

# Sort order for staged updates to the same key; the latest takes precedence.
UPDATE_ORDER = ("batch_date", "update_id")

# The lender's reports flag members who score strictly above this threshold.
HIGH_SCORE = 700

# The scoring model's valid range. Out-of-range values do occur and are stored as delivered.
MIN_SCORE = 300
MAX_SCORE = 850

CODE_LISTS = ("alert_codes", "all_reason_codes", "score_codes")

SCORE_SCHEMA = StructType(
    [
        StructField(MEMBER, StringType()),
        StructField(SCORE, IntegerType()),
        StructField(TRADE_DATE, DateType()),
    ]
)

# A delivery's arrival metadata. Sorting by this struct puts deliveries in load order.
ORIGIN_DDL = (
    "origin struct<received_at: timestamp_ntz, sequence: bigint, original_path: string>"
)

# A delivery's load metadata: the run timestamp in epoch microseconds, its origin and the path it was read from.
LOAD_DDL = f"load struct<run: bigint, {ORIGIN_DDL}, file_path: string>"

RESPONSE_SCHEMA = StructType(
    [
        StructField("request_time", TimestampType()),
        *(
            StructField(name, StringType())
            for name in ("external_entity_id", "snapshot_id", *CODE_LISTS)
        ),
        StructField("request_date", DateType()),
    ]
)


@dataclass(frozen=True)
class Lake:
    """The curated zone: one directory per table under ``root``, with catalog tables registered in ``database``."""

    spark: SparkSession = field(repr=False, compare=False)
    root: str
    database: str = DATABASE

    @cached_property
    def _qualified_root(self) -> str:
        """The fully qualified root. The catalog and writers resolve relative paths against different directories."""
        return Storage(self.spark, self.root).qualified(self.root).rstrip("/")

    def path(self, *parts: str) -> str:
        """Join ``parts`` onto the lake root."""
        return "/".join((self._qualified_root, *parts))

    def quarantine_path(self, name: str) -> str:
        """Return the quarantine directory for a job's rejected records."""
        return self.path("quarantine", name)

    def catalog_name(self, table_name: str) -> str:
        """Return the qualified table name, creating the database if it does not exist."""
        catalog.create_database(self.spark, self.database, self.path())
        return f"{self.database}.{table_name}"

    def scores_by_path(
        self,
        table_name: str = SCORES_BY_PATH,
        schema: StructType = SCORE_SCHEMA,
        monthly: bool = False,
    ) -> LakeTable:
        """Return a path-based score table."""
        return LakeTable(
            self.spark, self.path(table_name), schema, TRADE_DATE, SCORE_KEY, monthly
        )

    def score_origins(self) -> LakeTable:
        """Return the table of the last streamed delivery to set each key. Truncated with the path-based score table."""
        schema = StructType(
            [
                *(SCORE_SCHEMA[name] for name in SCORE_KEY),
                *StructType.fromDDL(ORIGIN_DDL),
            ]
        )
        return self.scores_by_path(f"{SCORES_BY_PATH}/_origins", schema)

    def load_history(self) -> LakeTable:
        """Return the table of values each load set and overwrote. Truncated with the path-based score table."""
        return self.scores_by_path(
            f"{SCORES_BY_PATH}/_history",
            StructType([*SCORE_SCHEMA, *StructType.fromDDL(LOAD_DDL)]),
        )

    def scores_by_name(
        self,
        table_name: str = SCORES_BY_NAME,
        schema: StructType = SCORE_SCHEMA,
        monthly: bool = False,
    ) -> LakeTable:
        """Return a score table that is accessed by name through the catalog."""
        return LakeTable(
            self.spark,
            self.path(table_name),
            schema,
            TRADE_DATE,
            SCORE_KEY,
            monthly,
            self.catalog_name(table_name),
        )

    def responses(self, table_name: str = RESPONSES) -> LakeTable:
        """Return the catalog table of flattened screening responses."""
        return LakeTable(
            self.spark,
            self.path(table_name),
            RESPONSE_SCHEMA,
            "request_date",
            name=self.catalog_name(table_name),
        )

    def named_tables(self) -> list[LakeTable]:
        """Return the tables created in the database by any run, using the definitions stored under the root."""
        catalog.create_database(self.spark, self.database, self.path())
        definition_names = sorted(
            Storage(self.spark, self.root).names_in(self.path(TABLE_DEFINITIONS_FOLDER))
        )
        table_names = (
            name for name in definition_names if name.partition(".")[0] == self.database
        )
        return [
            LakeTable.from_definition(self.spark, self.path(), name)
            for name in table_names
        ]

    def reopen(self) -> list[LakeTable]:
        """Register the ``named_tables`` and their partitions in this session's catalog without writing any files."""
        tables = self.named_tables()
        for table in tables:
            table.register()
        return tables
