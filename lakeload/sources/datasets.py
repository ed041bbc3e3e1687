"""Read the lake's input datasets, each stored as ``<name>.parquet`` in a common directory."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from lakeload.sources.deliveries import FILES_SCHEMA, LINES_SCHEMA
from lakeload.sources.feed import BureauFeed
from lakeload.sources.header import Header
from lakeload.sources.storage import Storage

_SCORE_COLUMNS_DDL = "member_uuid string, vantage_v3_score int, trade_date date"
UPDATES_SCHEMA = (
    f"update_id bigint, batch_date date, {_SCORE_COLUMNS_DDL}, score_segment string"
)


def repartition_for_parallelism(
    df: DataFrame, directory: str, partition_key: str
) -> DataFrame:
    """Repartition a Parquet scan in ``directory`` by ``partition_key`` if it has too few row groups to use all cores.
    Intended for rows that are far more expensive to process than to shuffle."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    row_groups = map(Storage(spark, directory).row_groups, files)
    has_enough_splits = len(files) >= parallelism or any(
        total >= parallelism for total in accumulate(row_groups)
    )
    return df if has_enough_splits else df.repartition(parallelism, partition_key)


@dataclass(frozen=True)
class Datasets:
    """Readers for the datasets in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a dataset's file or directory."""
        return f"{self.folder}/{name}.parquet"

    def bureau(self) -> BureauFeed:
        """Read the delivered CSV files' metadata and data lines. Header names are stored without CSV quoting."""
        files_df = self._read("bureau_files", FILES_SCHEMA)
        lines_df = self._read_lines("bureau_lines", LINES_SCHEMA)
        return BureauFeed.of(files_df, lines_df, Header.literal)

    def response_lines(self) -> DataFrame:
        """Read the raw lines of the screening service's JSON Lines files."""
        return self._read_lines(
            "response_lines", "line_id bigint, file_name string, line_text string"
        )

    def credit_scores(self) -> DataFrame:
        """Read the lake's credit scores. Keys may be duplicated or null."""
        return self._read(
            "credit_scores", f"{_SCORE_COLUMNS_DDL}, score_segment string"
        )

    def score_updates(self) -> DataFrame:
        """Read the score updates staged for merging. Rows with the same ``batch_date`` form a batch."""
        return self._read("score_updates", UPDATES_SCHEMA)

    def serving_scores(self) -> DataFrame:
        """Read an extract of the serving database's table. Keys are unique."""
        return self._read("serving_scores", _SCORE_COLUMNS_DDL)

    def taxi_trips(self) -> DataFrame:
        """Read a third-party table for profiling, inferring its schema from the files."""
        return self.spark.read.parquet(self.path("taxi_trips"))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _read_lines(self, name: str, schema: str) -> DataFrame:
        return repartition_for_parallelism(
            self._read(name, schema), self.folder, "line_id"
        )
