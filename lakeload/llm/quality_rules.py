"""Heuristic quality filters based on word count, repeated n-grams and compression ratio.

The compression ratio of prose depends mostly on its script and length. A much lower ratio indicates repetitive text,
and a much higher one indicates noise such as encoded data. Fixed-size chunks catch cases that the overall ratio masks.
The default thresholds are based on ordinary prose and can be calibrated on the corpus itself.
"""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.compression_bands import (
    LENGTH_STEP,
    SCRIPTS,
    Band,
    CompressionLimits,
    make_compression_ratio_fn,
    detect_script,
)
from lakeload.llm.rows import row_struct
from lakeload.llm.text import map_texts, shingles

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Roughly 1/2 and 4/3 of the typical ratio for Latin-script prose. Very short texts expand because of the frame header.
PROSE_BANDS = (
    Band(16, 0.70, 1.90),
    Band(64, 0.50, 1.30),
    Band(256, 0.36, 0.92),
    Band(1024, 0.28, 0.73),
    Band(4096, 0.24, 0.62),
    Band(16384, 0.20, 0.56),
    Band(65536, 0.17, 0.54),
)

_MEASURES_TYPE = (
    f"struct<{': bigint, '.join(COUNTS)}: bigint, ratio: double, band_fault: string>"
)
_EXAMPLE_TYPE = "struct<script: string, n_bytes: bigint, ratio: double, chunk_ratio: double, family: binary>"
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5

# Ratios are rounded to three decimal places for the calibration histograms.
_RATIO_DIGITS = 3


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(shingles(words, _REPEAT_WINDOW))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW)))


def _compute_text_counts(data: bytes) -> tuple[int, ...]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(data.translate(None, _SPACES_AND_CONTINUATION_BYTES))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _min_hash_shingle(data: bytes) -> bytes | None:
    """Return the minimum shingle hash (MinHash), which exact duplicates and most near-duplicates share."""
    return min(
        map(
            xxhash.xxh3_64_digest,
            map(b" ".join, shingles(data.split(), _REPEAT_WINDOW)),
        ),
        default=None,
    )


def _calibration_example(
    text: Column, by_script: Mapping[str, CompressionLimits]
) -> Column:
    """Compute a text's calibration statistics, or null if it is too short for a MinHash or already too repetitive.
    ``chunk_ratio`` is the median compression ratio of its chunks."""

    def build_examples(texts: list[bytes]) -> list[tuple | None]:
        ratio_fn = make_compression_ratio_fn()

        def build_example(data: bytes) -> tuple | None:
            script = detect_script(data)
            min_hash = _min_hash_shingle(data)
            if (
                min_hash is None
                or (ratio := ratio_fn(data))
                < by_script[script].band_at(len(data)).lowest
            ):
                return None
            chunk_ratios = [*map(ratio_fn, by_script[script].chunks(data))]
            return (
                script,
                len(data),
                ratio,
                statistics.median(chunk_ratios) if chunk_ratios else None,
                min_hash,
            )

        return [*map(build_example, texts)]

    return map_texts(text, build_examples, _EXAMPLE_TYPE)


def _quality_measures(
    text: Column, by_script: Mapping[str, CompressionLimits], max_outlier_share: float
) -> Column:
    def compute_metrics(texts: list[bytes]) -> list[tuple]:
        ratio_fn = make_compression_ratio_fn()

        def check_compression(data: bytes) -> tuple[float | None, str | None]:
            if not data:
                return None, None
            limits = by_script[detect_script(data)]
            ratio = ratio_fn(data)
            return ratio, limits.fault(
                len(data),
                ratio,
                [*map(ratio_fn, limits.chunks(data))],
                max_outlier_share,
            )

        return [
            (*_compute_text_counts(data), *check_compression(data)) for data in texts
        ]

    return map_texts(text, compute_metrics, _MEASURES_TYPE)


@dataclass(frozen=True)
class QualityRules:
    """Rule-based text quality filter. A text fails the base rules if it has fewer than ``min_words`` words, or if
    more than ``max_repeat_percent`` of its words fall within repeated 5-grams.

    It also fails if its Zstandard compression ratio is outside ``bands``, interpolated for its length, or if more
    than ``max_odd_chunk_share`` of its chunks are outside ``chunk_band``, which also sets the chunk size.
    These thresholds apply to Latin script; the lower bounds are scaled for scripts with multi-byte characters.
    An entry in ``by_script`` overrides them for one script. Each text is assigned to its dominant script.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[Band, ...] = PROSE_BANDS
    chunk_band: Band = Band(1024, 0.28, 0.73)
    max_odd_chunk_share: float = 0.25
    by_script: Mapping[str, CompressionLimits] = field(default_factory=dict)

    def limits(self) -> dict[str, CompressionLimits]:
        """Return the effective compression limits for each script in ``SCRIPTS``."""
        latin_limits = CompressionLimits(self.bands, self.chunk_band)
        return {
            script.name: latin_limits.lowered(script.density) for script in SCRIPTS
        } | dict(self.by_script)

    def calibrated(self, docs: DataFrame) -> QualityRules:
        """Return a copy of these rules with compression limits fitted to each script in ``docs``.

        The fit uses each text's overall ratio, bucketed by length, and its median chunk ratio. Fitting per script
        avoids applying the majority script's thresholds to a rare one.

        Duplicates count once so that a frequently repeated text cannot skew the fit. Texts with fewer than five words
        and texts that are already too repetitive are excluded. So are outliers that compress very differently from most
        texts in their script, even in length buckets where they are the majority. Only a histogram of the ratios is
        collected to the driver.
        """
        base_limits = self.limits()
        examples = (
            docs.select(_calibration_example(F.col("text"), base_limits).alias("of"))
            .dropna()
            .select("of.*")
        )
        length_class = (
            F.round(F.log(LENGTH_STEP, "n_bytes")).cast("int").alias("length_class")
        )
        grouped = examples.groupBy("script", length_class, "family")
        ratios = grouped.agg(
            *(
                F.round(F.min(name), _RATIO_DIGITS).alias(name)
                for name in ("ratio", "chunk_ratio")
            )
        )
        # Chunk ratios are counted under a null length_class.
        melted = ratios.selectExpr(
            "script",
            "stack(2, length_class, ratio, NULL, chunk_ratio) AS (length_class, ratio)",
        )
        ratio_counts: dict[str, dict[int | None, dict[float, int]]] = defaultdict(
            lambda: defaultdict(dict)
        )
        for script, bucket, ratio, count in (
            melted.dropna(subset="ratio").groupBy(melted.columns).count().collect()
        ):
            ratio_counts[script][bucket][ratio] = count
        by_script = dict(self.by_script)
        for script, histograms in ratio_counts.items():
            chunk_histogram = histograms.pop(None, {})
            by_script[script] = base_limits[script].fitted(histograms, chunk_histogram)
        return replace(self, by_script=by_script)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics for the full ``text`` and rule results to every row of ``docs``, including duplicates.

        The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line), ``n_repeat_words`` and ``compression_ratio``. The results are
        ``base_failed``, ``kept`` and, for rejected rows, ``reason``. Null and empty texts get zero counts and a null
        ratio, and are rejected as too short. Existing columns with these names are replaced, and all others pass
        through. No shuffle is required.
        """
        result_cols = self._verdict(F.col("measures"))
        aliased_cols = (expr.alias(name) for name, expr in result_cols.items())
        return self._measured(docs.drop(*result_cols)).select("row.*", *aliased_cols)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``assess`` marks as ``kept``, with all columns unchanged."""
        return (
            self._measured(docs)
            .where(self._verdict(F.col("measures"))["kept"])
            .select("row.*")
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        metrics = _quality_measures(
            F.col("row.text"), self.limits(), self.max_odd_chunk_share
        )
        return docs.select(row_struct(docs)).withColumn("measures", metrics)

    def _verdict(self, metrics: Column) -> dict[str, Column]:
        too_short = metrics["n_words"] < self.min_words
        too_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        reason = (
            F.when(too_short, "too_short")
            .when(too_repetitive, "repeated_words")
            .otherwise(metrics["band_fault"])
        )
        return {
            **{name: metrics[name] for name in COUNTS},
            "base_failed": too_short | too_repetitive,
            "kept": reason.isNull(),
            "compression_ratio": metrics["ratio"],
            "reason": reason,
        }
