"""Copy delivered CSV files with their PII columns removed: ``x.csv`` is written to the directory ``x-nopii``.

Each output is written to a staging directory, moved into place, and only then given a success marker. An interrupted
run can therefore resume without reprocessing completed outputs or accepting incomplete ones.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from lakeload.errors import OutputExists
from lakeload.functions.lines import MALFORMED, RECORD
from lakeload.operators.privacy import PII_DENY_LIST, DenyList, scrub_lines
from lakeload.session import MAX_CONCURRENT_JOBS, run_concurrently
from lakeload.sources.deliveries import (
    Delivery,
    Receipt,
    finalise_delivery,
    find_deliveries,
    create_line_writer,
    read_deliveries,
    read_receipt,
    version_of,
)
from lakeload.sources.header import Header
from lakeload.sources.storage import Storage

log = logging.getLogger(__name__)

OUTPUT_SUFFIX = "-nopii"
SUCCESS_MARKER = "_SUCCESS"

# Deliveries with the same output columns share a Spark job. This limit caps the work lost if a job is interrupted.
_DELIVERIES_PER_JOB = 100


@dataclass(frozen=True)
class ScrubbedFile:
    """A completed output, with its header (``kept``) and counts of records written and malformed lines dropped."""

    source: str
    output: str
    kept: Header = field(repr=False)
    record_count: int
    malformed_count: int


@dataclass(frozen=True)
class ScrubReport:
    """Outputs ``written`` by this run, outputs already ``finished``, and missing columns per ``refused`` source."""

    written: list[ScrubbedFile]
    finished: list[str]
    refused: dict[str, list[str]]

    @property
    def outputs(self) -> list[str]:
        """Paths of all scrubbed outputs, including those from earlier runs."""
        return self.finished + [scrubbed_file.output for scrubbed_file in self.written]


class _ScrubTarget(NamedTuple):
    """A delivery's output path and the receipt expected there if the output is up to date."""

    output: str
    receipt: Receipt


def output_path(path: str) -> str:
    """Return the output directory for the scrubbed copy of ``path``."""
    return path.removesuffix(".csv") + OUTPUT_SUFFIX


def log_progress(scrubbed_file: ScrubbedFile) -> None:
    """Log the counts for a completed output. This is the default ``on_finished`` callback."""
    counts = (
        len(scrubbed_file.kept.names),
        scrubbed_file.record_count,
        scrubbed_file.malformed_count,
    )
    log.info(
        "%s: %d columns kept, %d records written, %d malformed lines left out",
        scrubbed_file.output,
        *counts,
    )


def scrub(
    spark: SparkSession,
    source: str,
    output_root: str | None = None,
    *,
    deny_list: DenyList = PII_DENY_LIST,
    strict: bool = False,
    resume: bool = False,
    on_finished: Callable[[ScrubbedFile], None] = log_progress,
    parallel_moves: int = MAX_CONCURRENT_JOBS,
) -> ScrubReport:
    """Scrub each delivery at or under ``source``, writing next to it or to its relative path under ``output_root``.

    Raises ``OutputExists`` before writing anything if an output already exists, unless ``resume`` is set. On resume,
    completed outputs are skipped unless their source has since been rewritten; stale or incomplete outputs are moved
    to hidden directories and regenerated. With ``strict``, a file is rejected if its header lacks a deny-listed column,
    since the column may be present under another spelling. This check always applies to headers with malformed
    quoting. Each Spark job moves up to ``parallel_moves`` outputs into place concurrently.
    """
    storage = Storage(spark, output_root or source)
    outputs = _plan_outputs(spark, source, output_root)
    to_validate = (
        delivery for delivery in outputs if strict or not delivery.header.is_record
    )
    rejected = {
        delivery.path: missing
        for delivery in to_validate
        if (missing := deny_list.missing_from(delivery.header))
    }
    for path, missing in rejected.items():
        log.warning("%s is refused: it has no column %s", path, ", ".join(missing))
    outputs = {
        delivery: output
        for delivery, output in outputs.items()
        if delivery.path not in rejected
    }

    existing = {
        delivery: output
        for delivery, output in outputs.items()
        if storage.exists(output)
    }
    if existing and not resume:
        raise OutputExists(f"{next(iter(existing.values()))} exists already")
    get_version = partial(version_of, Storage(spark, source))
    versions = run_concurrently(
        spark, (partial(get_version, delivery) for delivery in outputs)
    )
    targets = {
        delivery: _ScrubTarget(outputs[delivery], Receipt(delivery.arrival, version))
        for delivery, version in zip(outputs, versions)
    }
    completed = set()
    for delivery, output in existing.items():
        if stale_reason := _get_stale_reason(storage, delivery, targets[delivery]):
            _archive_stale_output(storage, output, stale_reason)
        else:
            completed.add(output)

    groups = _group_by_output_header(
        [delivery for delivery, output in outputs.items() if output not in completed],
        deny_list,
    )
    process_group = partial(
        _scrub_group, spark, storage, targets, deny_list, on_finished, parallel_moves
    )
    group_results = run_concurrently(
        spark, (partial(process_group, group) for group in groups)
    )
    return ScrubReport(
        [result for results in group_results for result in results],
        sorted(completed),
        rejected,
    )


def _plan_outputs(
    spark: SparkSession, source: str, output_root: str | None
) -> dict[Delivery, str]:
    deliveries = find_deliveries(spark, source)
    scrubbed_paths = {output_path(delivery.path) for delivery in deliveries}
    outputs = {
        delivery: output_path(delivery.path)
        for delivery in deliveries
        if delivery.path not in scrubbed_paths
    }
    if output_root:
        source_root = Storage(spark, source).qualified(source)
        if any(delivery.path == source_root for delivery in deliveries):
            source_root = source_root.rpartition("/")[0]
        target_root = Storage(spark, output_root).qualified(output_root)
        outputs = {
            delivery: target_root + output.removeprefix(source_root)
            for delivery, output in outputs.items()
        }
    if duplicate_outputs := [
        output for output, count in Counter(outputs.values()).items() if count > 1
    ]:
        raise OutputExists(f"several files would be written to {duplicate_outputs[0]}")
    return outputs


def _get_stale_reason(
    storage: Storage, delivery: Delivery, target: _ScrubTarget
) -> str | None:
    """Return the reason an existing output must be regenerated, or ``None`` if it is complete and up to date."""
    if not storage.exists(f"{target.output}/{SUCCESS_MARKER}"):
        return "it was never finished"
    if read_receipt(storage, target.output) != target.receipt:
        return f"{delivery.path} has changed since it was scrubbed"
    return None


def _archive_stale_output(storage: Storage, output: str, reason: str) -> None:
    parent, _, name = output.rpartition("/")
    archive_path = f"{parent}/.withdrawn-{uuid.uuid4().hex}-{name}"
    storage.move(output, archive_path)
    log.warning(
        "%s is written anew because %s; what it held is now in %s",
        output,
        reason,
        archive_path,
    )


def _group_by_output_header(
    deliveries: Sequence[Delivery], deny_list: DenyList
) -> list[list[Delivery]]:
    deliveries_by_header = defaultdict(list)
    get_output_header = cache(deny_list.kept_header)
    for delivery in deliveries:
        deliveries_by_header[get_output_header(delivery.header)].append(delivery)
    return [
        group[start : start + _DELIVERIES_PER_JOB]
        for group in deliveries_by_header.values()
        for start in range(0, len(group), _DELIVERIES_PER_JOB)
    ]


def _scrub_group(
    spark: SparkSession,
    storage: Storage,
    targets: Mapping[Delivery, _ScrubTarget],
    deny_list: DenyList,
    on_finished: Callable[[ScrubbedFile], None],
    parallel_moves: int,
    deliveries: Sequence[Delivery],
) -> list[ScrubbedFile]:
    """Scrub deliveries with the same output columns and count their lines, in a single pass with no shuffle."""
    output_header = deny_list.kept_header(deliveries[0].header)
    log.info(
        "columns kept in %s: %s",
        ", ".join(delivery.path for delivery in deliveries),
        output_header.text,
    )
    # Observations do not support grouping, so use a histogram with one bin per (file, kind) to get exact counts.
    kind = F.col("kind")
    bin_index = F.when(kind == RECORD, 0.0).when(kind == MALFORMED, 1.0) + 2 * F.col(
        "file_id"
    )
    observation = Observation()
    histogram = F.histogram_numeric(bin_index, F.lit(2 * len(deliveries)))
    lines_df = scrub_lines(read_deliveries(spark, deliveries), deny_list).observe(
        observation, histogram.alias("bins")
    )
    with storage.staging_folder(
        targets[deliveries[0]].output.rpartition("/")[0]
    ) as staging_dir:
        create_line_writer(
            lines_df.where(kind == RECORD), output_header, "file_id"
        ).mode("append").save(staging_dir)
        counts = Counter()
        for bin_centre, frequency in observation.get["bins"] or ():
            counts[round(bin_centre)] += round(frequency)

        def commit_output(file_id: int, delivery: Delivery) -> ScrubbedFile:
            staged_path, (output, receipt) = (
                f"{staging_dir}/file_id={file_id}",
                targets[delivery],
            )
            finalise_delivery(storage, staged_path, output_header, receipt)
            storage.move(staged_path, output)
            storage.write_text(f"{output}/{SUCCESS_MARKER}", "")
            result = ScrubbedFile(
                delivery.path,
                output,
                output_header,
                counts[2 * file_id],
                counts[2 * file_id + 1],
            )
            on_finished(result)
            return result

        return run_concurrently(
            spark,
            (partial(commit_output, *args) for args in enumerate(deliveries)),
            parallel_moves,
        )
