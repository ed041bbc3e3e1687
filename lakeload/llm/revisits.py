"""Web archive deduplication: each payload is stored once, and duplicate captures become revisit records.

A capture has ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``. Revisits are matched to their originals
using only headers, and each task emits at most one copy of a payload, regardless of how many captures share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.warc import labelled_digest, read_archives, write_archives
from lakeload.operators.keys import look_up
from lakeload.session import checkpoint

# Below this size, a revisit record's extra header fields would take more space than the payload.
MIN_PAYLOAD_BYTES = 100

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _is_missing_id() -> Column:
    return F.col("page_id").isNull().alias("lacks_id")


def pages_to_captures(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert each row of ``pages`` (``page_id``, ``url``, ``html``) to a capture with the UTF-8 HTML as its payload.

    Null HTML is treated as empty. A null URL becomes ``about:blank`` because every record requires a target URI.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(_HTML_HEAD, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def _measured(captures: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Add a recomputed ``digest``, and ``small_payload`` holding any payload that is too small to deduplicate."""
    payload = F.coalesce("payload", F.lit(b""))
    small_payload = F.when(F.length(payload) < min_payload_bytes, payload)
    return captures.withColumns(
        {"digest": labelled_digest(payload), "small_payload": small_payload}
    )


def _build_records(headers: DataFrame, hashed_captures: DataFrame) -> DataFrame:
    """Build one WARC record per row of ``headers``, which is ``_measured`` output where ``payload`` is optional.
    Large payloads are read from ``hashed_captures``."""
    record_id = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id")
    digest = F.col("digest").alias("payload_digest")
    small_payload = F.col("small_payload").alias("payload")
    headers = checkpoint(
        headers.select(
            "page_id", "url", "date", "http_head", digest, record_id, small_payload
        )
    )
    small = headers.where(F.col("payload").isNotNull())
    large = headers.where(F.col("payload").isNull()).drop("payload")
    sort_key = F.struct(
        _is_missing_id(), "page_id", "date", "url", "record_id", "http_head"
    )
    originals = checkpoint(
        large.groupBy("payload_digest").agg(F.min(sort_key).alias("original"))
    )

    payloads = hashed_captures.where(F.col("small_payload").isNull()).select(
        digest, "payload"
    )
    large_responses = originals.join(
        payloads.dropDuplicates(["payload_digest"]), "payload_digest"
    )
    large_responses = large_responses.select(
        "payload_digest", "payload", "original.*"
    ).drop("lacks_id")
    responses = large_responses.unionByName(small).withColumn(
        "record_type", F.lit("response")
    )
    duplicates = look_up(large, originals, ["payload_digest"], "inner").where(
        "record_id != original.record_id"
    )
    revisits = duplicates.withColumns(
        {
            "record_type": F.lit("revisit"),
            "profile": F.lit(_IDENTICAL_PAYLOAD),
            "refers_to_id": F.col("original.record_id"),
            "refers_to_url": F.col("original.url"),
            "refers_to_date": F.col("original.date"),
        }
    ).drop("original")
    records = responses.unionByName(revisits, allowMissingColumns=True)
    return records.withColumn(
        "content_type", F.lit("application/http; msgtype=response")
    )


def deduplicate_captures(
    captures: DataFrame, min_payload_bytes: int = MIN_PAYLOAD_BYTES
) -> DataFrame:
    """Return one record per capture for ``write_archives``, each with a new ID and a recomputed payload digest.

    Among captures with identical payloads of at least ``min_payload_bytes``, the one with the smallest ``page_id``
    becomes the response and the rest become revisits. Null IDs sort last, ties are broken by date and URL, and
    duplicate rows yield only one response. Smaller payloads are always responses, and a null payload is treated as
    empty. Other columns are ignored.
    """
    hashed_captures = _measured(captures, min_payload_bytes)
    return _build_records(hashed_captures, hashed_captures)


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``inherited_cols`` from the response with the same payload digest, and store that
    response's ``page_id`` and ``record_id`` in an ``original`` struct, replacing any existing column of that name.

    If several responses match, the one with the smallest ``page_id`` is used. If none match, these columns are null.
    Other record types are unchanged and have a null ``original``.
    """
    records = records.drop("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    sort_key = F.struct(
        _is_missing_id(),
        F.struct("page_id", "record_id").alias("original"),
        *inherited_cols,
    )
    deduped = (
        records.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("first"))
    )
    originals = deduped.select("payload_digest", "first.*").drop("lacks_id")
    resolved = look_up(
        records.where(is_revisit).drop(*inherited_cols), originals, ["payload_digest"]
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = MIN_PAYLOAD_BYTES,
) -> None:
    """Deduplicate the HTTP captures in ``source`` into the new folder ``target``, as in ``deduplicate_captures``.

    Existing revisits are resolved using only headers. Those with no matching response in ``source`` are copied
    unchanged. Request and metadata records are not copied.
    """
    records = _measured(read_archives(spark, source), min_payload_bytes)
    is_response = (F.col("record_type") == "response") & F.col("content_type").ilike(
        "application/http%"
    )
    headers = checkpoint(
        records.where(is_response | (F.col("record_type") == "revisit")).drop(
            "archive", "payload"
        )
    )
    resolved = resolve_revisits(headers, ["digest", "small_payload"])
    has_digest = F.col("digest").isNotNull()
    new_records = _build_records(resolved.where(has_digest), records.where(is_response))
    write_archives(
        new_records.unionByName(resolved.where(~has_digest), allowMissingColumns=True),
        target,
    )
