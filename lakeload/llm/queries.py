"""Predefined corpus queries. Each takes a folder with the Parquet datasets ``documents``, ``labels`` and ``pages``,
and applies one operator to a full dataset. The ``*_SQL`` constants are independent reference queries for DuckDB.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.fingerprints import hex_digits
from lakeload.llm.language import LanguageModel
from lakeload.llm.learning import in_fold
from lakeload.llm.line_dedup import remove_repeated_lines
from lakeload.llm.mixing import Mix, assign_cyclic_weights
from lakeload.llm.packing import pack_sequences
from lakeload.llm.quality_model import QualityModel
from lakeload.llm.quality_rules import QualityRules
from lakeload.llm.revisits import (
    deduplicate_captures,
    pages_to_captures,
    resolve_revisits,
)
from lakeload.llm.secret_scan import RULES, scan_secrets
from lakeload.llm.simhash import near_duplicate_groups
from lakeload.llm.warc import read_archives, write_archives
from lakeload.session import checkpoint, new_scratch_path
from lakeload.sources.datasets import repartition_for_parallelism

SOURCE_WEIGHTS = (1, 2, 3)
GOOD_FROM_SCORE = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_for_parallelism(
        spark.read.parquet(f"{folder}/documents.parquet"), folder, "doc_id"
    )


def _format_secret_spans(secrets: Column) -> Column:
    return F.array_join(
        F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus the spans of all secrets, encoded or not.

    The span of an assignment runs from the start of its key to the end of its value.
    """
    rules = [rule._replace(whole_match=True) for rule in RULES]
    plaintext = F.filter("secrets", lambda secret: F.size(secret["encodings"]) == 0)

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext, lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(
        documents(spark, folder).select("doc_id", "text"), rules
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in rules),
        F.sha2(_format_secret_spans(plaintext), 256).alias("base_sha256"),
        _format_secret_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return near_duplicate_groups(documents(spark, folder)).withColumn(
        "fingerprint", hex_digits(F.col("fingerprint"))
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated archives, then read back each page's payload metadata and revisit target."""
    archive_dir = new_scratch_path(spark, "archives")
    captures = pages_to_captures(
        spark.read.parquet(f"{folder}/pages.parquet"), datetime.now(UTC)
    )
    write_archives(deduplicate_captures(captures), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "sha256": F.sha2("payload", 256),
    }
    records = read_archives(spark, archive_dir).withColumns(payload_cols)
    headers = checkpoint(
        records.select(
            "page_id", "record_id", "record_type", "payload_digest", *payload_cols
        )
    )
    return resolve_revisits(headers, list(payload_cols)).selectExpr(
        "page_id",
        "payload_bytes",
        "sha256 AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), judged AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS revisits, first(page_id) OVER copies AS original
    FROM measured WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM judged
"""


def mixed_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix. Source weights cycle through 1, 2, 3."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    return Mix.of(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).shares()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document's words in packed training sequences of 512 to 8,192 words."""
    return pack_sequences(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality model trained on the labels for 75% of the IDs."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 2, folds=4)
    model = QualityModel.fit(
        docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    )
    predicted = (F.col("score") >= GOOD_FROM_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the IDs."""
    docs = documents(spark, folder)
    held_out = in_fold(F.col("doc_id"), 0, folds=5)
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document any run of three or more lines that appears earlier in the corpus."""
    return remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS passage
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place FROM windows WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) AS place, true AS goes FROM later
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
        count(goes) AS n_removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes rules calibrated on the corpus."""
    docs = documents(spark, folder).select("doc_id", "text")
    return QualityRules().calibrated(docs).assess(docs).drop("text")
