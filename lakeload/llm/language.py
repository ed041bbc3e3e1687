"""Language identification by mean-pooling the per-byte predictions of a recurrent network.

Texts are split into consecutive segments, each processed bidirectionally, so long and short texts share the same
batches and a task's memory use does not depend on text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.byte_gru import (
    PADDING,
    gradients,
    init_gru_weights,
    predict_position_probabilities,
)
from lakeload.llm.learning import (
    SampleLimits,
    Weights,
    load_weights,
    minimize,
    save_weights,
    draw_training_sample,
)
from lakeload.llm.rows import row_struct
from lakeload.llm.text import map_texts

UNDETERMINED = "und"
SEGMENT_BYTES = 64

SPANS_TYPE = "array<struct<lang: string, start: bigint, end: bigint, score: double>>"

_SEGMENTS_PER_BLOCK = 1024
_SEGMENTS_PER_STEP = 128
_LETTER = r"\p{L}"


def _split_segments(data: bytes) -> np.ndarray:
    symbols = np.full(len(data) + -len(data) % SEGMENT_BYTES, PADDING, np.int16)
    symbols[: len(data)] = np.frombuffer(data, np.uint8)
    return symbols.reshape(-1, SEGMENT_BYTES)


def _batch_segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield batches as matrices with one segment per column, along with each segment's index into ``texts``."""
    block_bytes = SEGMENT_BYTES * _SEGMENTS_PER_BLOCK
    buffer = []
    text_indices = []
    for i, data in enumerate(texts):
        for start in range(0, len(data), block_bytes):
            buffer.append(_split_segments(data[start : start + block_bytes]))
            text_indices += [i] * len(buffer[-1])
            if len(text_indices) >= _SEGMENTS_PER_BLOCK:
                yield np.vstack(buffer).T.astype(np.intp, order="C"), text_indices
                buffer, text_indices = [], []
    if buffer:
        yield np.vstack(buffer).T.astype(np.intp, order="C"), text_indices


def pooled_probabilities(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """Return each text's language probabilities averaged over its bytes, or zeros for an empty text."""
    totals = np.zeros((len(texts), len(weights["bias"])))
    for symbols, text_indices in _batch_segments(texts):
        probs = predict_position_probabilities(weights, symbols)
        np.add.at(
            totals,
            text_indices,
            np.einsum("pls,ps->sl", probs, (symbols != PADDING).astype(probs.dtype)),
        )
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)


def _predict_byte_probabilities(
    weights: Weights, texts: list[bytes]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and per-byte language probabilities of each non-empty text."""
    batches = (
        zip(
            text_indices,
            predict_position_probabilities(weights, symbols).transpose(2, 0, 1),
        )
        for symbols, text_indices in _batch_segments(texts)
    )
    for i, segments in groupby(
        (segment for batch in batches for segment in batch), itemgetter(0)
    ):
        yield i, np.vstack([probs for _, probs in segments])[: len(texts[i])]


def _find_language_spans(
    data: bytes, labels: np.ndarray, radius: int
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (language, start, end, mean probability) for each run of characters with the same smoothed prediction."""
    prefix_sums = np.insert(labels, 0, 0, axis=0).cumsum(axis=0, dtype=float)
    starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    lang_ids = (
        prefix_sums[np.minimum(starts + radius + 1, len(data))]
        - prefix_sums[np.maximum(starts - radius, 0)]
    ).argmax(axis=1)
    offsets = np.append(starts, len(data))
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(lang_ids)) + 1, len(lang_ids)]
    ):
        yield lang_ids[start], start, end, labels[
            offsets[start] : offsets[end], lang_ids[start]
        ].mean(dtype=float)


class LanguageModel(NamedTuple):
    """A trained classifier: its ``languages`` and a few thousand ``weights``, which are serialized with the tasks."""

    languages: list[str]
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        limits: SampleLimits = SampleLimits(),
        width: int = 12,
        steps: int = 300,
        seed: int = 0,
    ) -> LanguageModel:
        """Train a model to predict ``lang`` from ``text``, sampling all languages with equal probability.

        Training data comes from ``draw_training_sample``, subject to ``limits``. Rows with no language, id or letters
        are ignored. ``width`` is the number of hidden units per direction; increase it and ``steps`` for more than a
        handful of languages.
        """
        docs_with_letters = docs.where(F.col("text").rlike(_LETTER))
        texts, text_langs, _ = draw_training_sample(
            docs_with_letters,
            docs.select("doc_id", F.col("lang").alias("label")),
            limits,
        )
        languages = sorted(set(text_langs))
        rng = np.random.default_rng(seed)
        examples = [
            [
                data
                for data, text_lang in zip(texts, text_langs)
                if text_lang == language
            ]
            for language in languages
        ]
        weights = init_gru_weights(rng, width, len(languages))

        def sample_segment(label: int) -> np.ndarray:
            data = examples[label][rng.integers(len(examples[label]))]
            start = max(0, rng.integers(len(data)) - SEGMENT_BYTES // 4)
            return _split_segments(data[start : start + SEGMENT_BYTES])

        def compute_batch_gradients() -> Weights:
            labels = rng.integers(len(languages), size=_SEGMENTS_PER_STEP)
            return gradients(
                weights,
                np.vstack([sample_segment(label) for label in labels]).T,
                labels,
            )

        if languages:
            minimize(weights, compute_batch_gradients, steps, rate=0.03)
        return cls(languages, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model from ``path``."""
        return cls(*load_weights(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file at ``path``."""
        save_weights(spark, path, self.weights, self.languages)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of the full ``text`` as ``lang_pred`` and its probability as ``score``, keeping
        all rows including duplicates. Ties go to the language that sorts first by code point.

        Predictions use only the text. Null and letterless texts get ``und`` and 0, as do all texts if the model has no
        languages. Existing columns with these names are replaced, and all others pass through. No shuffle is needed.
        """
        languages, weights = self

        def predict_languages(texts: list[bytes]) -> list[tuple[str, float]]:
            if not languages:
                return [(UNDETERMINED, 0.0)] * len(texts)
            pooled = zip(texts, pooled_probabilities(weights, texts))
            return [
                (languages[probs.argmax()] if data else UNDETERMINED, probs.max())
                for data, probs in pooled
            ]

        text = F.col("row.text")
        prediction = map_texts(
            F.when(text.rlike(_LETTER), text),
            predict_languages,
            "struct<lang_pred: string, score: double>",
        )
        scored_docs = docs.select(
            row_struct(docs.drop("lang_pred", "score"))
        ).withColumn("verdict", prediction)
        return scored_docs.select("row.*", "verdict.*")

    def spans(self, docs: DataFrame, radius: int = SEGMENT_BYTES) -> DataFrame:
        """Segment ``text`` into single-language ``lang_spans``, keeping all rows including duplicates.

        Each span has a ``lang``, a ``start`` and exclusive ``end`` in code points, and its mean probability as
        ``score``. Each character gets the dominant language within ``radius`` bytes, so a single foreign word does not
        create a span. Texts that ``identify`` labels ``und`` have no spans. An existing ``lang_spans`` column is
        replaced, and all others pass through. No shuffle is needed, and a task holds one text's predictions at a time.
        """
        languages, weights = self

        def predict_spans(texts: list[bytes]) -> list[list[tuple]]:
            text_spans: list[list[tuple]] = [[] for _ in texts]
            for i, probs in _predict_byte_probabilities(
                weights, texts if languages else []
            ):
                text_spans[i] = [
                    (languages[label], *rest)
                    for label, *rest in _find_language_spans(texts[i], probs, radius)
                ]
            return text_spans

        text = F.col("text")
        return docs.withColumn(
            "lang_spans",
            map_texts(F.when(text.rlike(_LETTER), text), predict_spans, SPANS_TYPE),
        )
