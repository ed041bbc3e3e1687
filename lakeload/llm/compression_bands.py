"""Expected compression ratio bands for prose by script and text length, and outlier detection against them."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

# Growth factor between consecutive length buckets used in calibration.
LENGTH_STEP = 2**0.5

# Maps a compression ratio to the number of texts with that ratio.
Histogram = Mapping[float, int]

_ZSTD_LEVEL = 3

# Weight of the prior limit during calibration, as an equivalent number of documents.
_PRIOR_DOCUMENTS = 20

# Minimum extent of a band, as multiples of the median, even if a length bucket has very little variance.
_NARROWEST_BAND = (0.9, 1.35)

# Minimum extent of the chunk band. It is wider because valid text may contain chunks of lists or tables.
_NARROWEST_CHUNK_BAND = (0.5, 1.35)

# Maximum extent of a band, as multiples of the median, regardless of variance.
_WIDEST_BAND = (0.5, 1.5)

# In symmetric data, Tukey's outer fence lies this many median absolute deviations from the median.
_OUTLIER_DEVIATIONS = 7

# Ratios within this factor of the typical ratio are treated as the same kind of text.
_SIMILAR_RATIO_FACTOR = 1.2


class Script(NamedTuple):
    """A writing system: code point ranges (``letters``) and typical UTF-8 byte ``width``. ``density`` is its expected
    compression ratio relative to Latin prose, below 1 if a multi-byte letter carries no more information than a Latin one.
    """

    name: str
    letters: tuple[range, ...]
    width: int
    density: float


# Unicode blocks per script. Densities below 1 come from English prose transliterated letter by letter.
SCRIPTS = (
    Script(
        "latin",
        (
            range(0x41, 0x5B),
            range(0x61, 0x7B),
            range(0xC0, 0x2B0),
            range(0x1E00, 0x1F00),
        ),
        1,
        1.0,
    ),
    Script("greek", (range(0x370, 0x400), range(0x1F00, 0x2000)), 2, 0.75),
    Script("cyrillic", (range(0x400, 0x530),), 2, 0.75),
    Script("armenian", (range(0x530, 0x590),), 2, 0.75),
    Script("hebrew", (range(0x590, 0x600),), 2, 0.75),
    Script("arabic", (range(0x600, 0x700), range(0x750, 0x780)), 2, 0.75),
    Script("indic", (range(0x900, 0xE00),), 3, 0.6),
    Script(
        "southeast_asian",
        (range(0xE00, 0xF00), range(0x1000, 0x10A0), range(0x1780, 0x1800)),
        3,
        0.6,
    ),
    Script("tibetan", (range(0xF00, 0x1000),), 3, 0.6),
    Script("georgian", (range(0x10A0, 0x1100),), 3, 0.6),
    Script("ethiopic", (range(0x1200, 0x13A0),), 3, 0.6),
    Script("han", (range(0x3040, 0x3100), range(0x3400, 0xA000)), 3, 1.0),
    Script("hangul", (range(0x1100, 0x1200), range(0xAC00, 0xD7B0)), 3, 1.0),
)


def _build_script_lookup() -> np.ndarray:
    """Map code points, up to one past the last letter, to their ``SCRIPTS`` index, or ``len(SCRIPTS)`` if unlisted."""
    lookup = np.full(
        max(block.stop for script in SCRIPTS for block in script.letters) + 1,
        len(SCRIPTS),
        np.uint8,
    )
    for index, script in enumerate(SCRIPTS):
        for block in script.letters:
            lookup[block.start : block.stop] = index
    return lookup


_SCRIPT_LOOKUP = _build_script_lookup()
_SCRIPT_BYTE_WIDTHS = np.array([*(script.width for script in SCRIPTS), 0])


def detect_script(data: bytes) -> str:
    """Return the dominant script of UTF-8 text by bytes. Ties go to the first script, so letterless text is Latin."""
    code_points = np.frombuffer(
        data.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    letter_counts = np.bincount(
        _SCRIPT_LOOKUP.take(code_points, mode="clip"),
        minlength=len(_SCRIPT_BYTE_WIDTHS),
    )
    return SCRIPTS[(letter_counts * _SCRIPT_BYTE_WIDTHS).argmax()].name


def make_compression_ratio_fn() -> Callable[[bytes], float]:
    """Return a function that computes the Zstandard ratio (compressed / original size) of non-empty bytes."""
    compressor = zstandard.ZstdCompressor(_ZSTD_LEVEL, write_content_size=False)
    return lambda data: len(compressor.compress(data)) / len(data)


def _weighted_median(values: Sequence[float], counts: Sequence[int]) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


class Band(NamedTuple):
    """The expected compression ratio range, ``lowest`` to ``highest``, for prose of length ``n_bytes``."""

    n_bytes: float
    lowest: float
    highest: float

    def _prose_in(
        self, histogram: Histogram, relative_median: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the plausible prose ratios and their counts, given an expected ratio of ``relative_median * highest``.

        Ratios above this band are kept only if close to the expected ratio. Lower ratios are added iteratively while
        the median keeps decreasing, so a separate cluster is excluded regardless of its size.
        """
        ratios = np.array(list(histogram))
        counts = np.array(list(histogram.values()))
        typical_ratio = relative_median * self.highest
        is_plausible = ratios <= max(
            self.highest, _SIMILAR_RATIO_FACTOR * typical_ratio
        )
        ratios = ratios[is_plausible]
        counts = counts[is_plausible]
        if not ratios.size:
            return ratios, counts
        typical_ratio = min(typical_ratio, ratios.max())
        while True:
            is_inlier = ratios >= typical_ratio / _SIMILAR_RATIO_FACTOR
            if (
                median := _weighted_median(ratios[is_inlier], counts[is_inlier])
            ) >= typical_ratio:
                return ratios[is_inlier], counts[is_inlier]
            typical_ratio = median

    def fitted(
        self,
        histogram: Histogram,
        narrowest_band: tuple[float, float],
        relative_median: float,
    ) -> Band:
        """Fit outlier fences to the prose ratios in ``histogram``, shrinking towards this band for small samples."""
        ratios, counts = self._prose_in(histogram, relative_median)
        if not ratios.size:
            return self
        q1, median, q3 = np.quantile(
            ratios, [0.25, 0.5, 0.75], weights=counts, method="inverted_cdf"
        )
        mad = _weighted_median(abs(ratios - median), counts)
        # Ratios are left-skewed, so the lower limit is Tukey's outer fence, with Q3 capped so noise can't inflate it.
        lower_fence = q1 - 3 * (min(q3, median + mad) - q1)
        upper_fence = median + _OUTLIER_DEVIATIONS * mad
        narrowest, widest = median * np.array([narrowest_band, _WIDEST_BAND])
        fences = np.clip(lower_fence, widest[0], narrowest[0]), np.clip(
            upper_fence, narrowest[1], widest[1]
        )
        lowest, highest = np.average(
            [self[1:], fences], 0, [_PRIOR_DOCUMENTS, counts.sum()]
        ).tolist()
        return self._replace(lowest=lowest, highest=highest)


class CompressionLimits(NamedTuple):
    """Whole-text ``bands`` in ascending order of length, and a ``chunk_band`` that also sets the chunk size."""

    bands: tuple[Band, ...]
    chunk_band: Band

    def band_at(self, n_bytes: float) -> Band:
        """Interpolate ``bands`` linearly in log length, clamping to the first or last band outside their range."""
        index = bisect_left(self.bands, (n_bytes,))
        left = self.bands[max(index - 1, 0)]
        right = self.bands[min(index, len(self.bands) - 1)]
        weight = (
            0.0
            if left is right
            else math.log(n_bytes / left.n_bytes, right.n_bytes / left.n_bytes)
        )
        return Band(
            n_bytes,
            *(
                start + weight * (end - start)
                for start, end in zip(left[1:], right[1:])
            ),
        )

    def chunks(self, data: bytes) -> Iterator[bytes]:
        """Split ``data`` into full chunks, or none if it is too short. The last is end-aligned and may overlap."""
        chunk_size = int(self.chunk_band.n_bytes)
        last_start = len(data) - chunk_size
        starts = (
            [*range(0, last_start, chunk_size), last_start] if last_start >= 0 else []
        )
        return (data[start : start + chunk_size] for start in starts)

    def fault(
        self,
        n_bytes: int,
        ratio: float,
        chunk_ratios: Sequence[float],
        max_outlier_rate: float,
    ) -> str | None:
        """Return the rejection reason, or None. The whole-text ratio is checked first. Then, if the fraction of chunks
        out of band on either side exceeds ``max_outlier_rate``, the majority side decides; ties are "repetitive".
        """
        band = self.band_at(n_bytes)
        if ratio < band.lowest:
            return "repetitive"
        if ratio > band.highest:
            return "incompressible"
        n_below = sum(
            chunk_ratio < self.chunk_band.lowest for chunk_ratio in chunk_ratios
        )
        n_above = sum(
            chunk_ratio > self.chunk_band.highest for chunk_ratio in chunk_ratios
        )
        if n_below + n_above > max_outlier_rate * len(chunk_ratios):
            return "repetitive" if n_below >= n_above else "incompressible"
        return None

    def lowered(self, density: float) -> CompressionLimits:
        """Return a copy with every lower limit scaled by the ``density`` of a ``Script``."""
        *bands, chunk_band = (
            band._replace(lowest=density * band.lowest)
            for band in (*self.bands, self.chunk_band)
        )
        return self._replace(bands=tuple(bands), chunk_band=chunk_band)

    def _level(self, histograms: Mapping[int, Histogram]) -> float:
        """Return the median ratio across all length buckets, relative to each bucket's upper limit. Ratios are capped
        at 1, since any excess is only frame header overhead."""
        relative_ratios = [
            (min(ratio, 1) / self.band_at(LENGTH_STEP**bucket).highest, count)
            for bucket, histogram in histograms.items()
            for ratio, count in histogram.items()
        ]
        return _weighted_median(*zip(*relative_ratios)) if relative_ratios else 0.0

    def fitted(
        self, histograms: Mapping[int, Histogram], chunk_histogram: Histogram
    ) -> CompressionLimits:
        """Fit a band to each length bucket's observed ratios, and one to the chunks. The prose baseline is estimated
        across all buckets, so low-quality text that dominates a few of them cannot define it.
        """
        min_bucket, max_bucket = (
            math.log(band.n_bytes, LENGTH_STEP)
            for band in (self.bands[0], self.bands[-1])
        )
        buckets = range(
            math.floor(min_bucket), max([math.ceil(max_bucket), *histograms]) + 2
        )
        relative_median = self._level(histograms)
        bands = tuple(
            self.band_at(LENGTH_STEP**i).fitted(
                histograms.get(i, {}), _NARROWEST_BAND, relative_median
            )
            for i in buckets
        )
        return self._replace(
            bands=bands,
            chunk_band=self.chunk_band.fitted(
                chunk_histogram, _NARROWEST_CHUNK_BAND, relative_median
            ),
        )
