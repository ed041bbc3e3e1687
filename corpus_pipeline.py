"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All but the last return
the columns of ``documents``. Each output is materialized as Parquet on shared storage, so losing an executor never
recomputes a completed stage. Extra columns are passed through, and empty input produces no sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.line_dedup import filter_repeated_lines
from lakeload.llm.mixing import Mix, assign_cyclic_weights
from lakeload.llm.packing import pack_sequences
from lakeload.llm.quality_rules import QualityRules
from lakeload.llm.queries import SOURCE_WEIGHTS, documents
from lakeload.llm.simhash import drop_near_duplicates
from lakeload.session import build_session, stored


def apply_quality_rules(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, too short, or a compression-ratio outlier for its length. Duplicate rows are
    kept or dropped together."""
    return QualityRules().calibrated(docs_df).keep(docs_df)


def deduplicate_lines(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, drop documents that lose all their words, and
    recompute ``n_chars``. Null and short texts are kept, and exact duplicate rows get the same result.
    """
    return filter_repeated_lines(docs_df).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs_df)


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that sources, including null, get cyclic weights of 1, 2 and 3 at
    roughly the same total word count. Upsampling produces duplicate rows; documents without words are dropped.
    """
    return Mix.of(docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every word of every row, including duplicates, into training sequences. Null texts use no space."""
    return pack_sequences(docs_df)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` dataset in ``sf_dir`` and return the packed sequence segments."""
    docs_df = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs_df = stored(stage(spark, docs_df, sf_dir), name)
    return docs_df


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
