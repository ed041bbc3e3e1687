"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, labeled only at the bag level. Passages are encoded and pooled with gated attention,
and the pooled vector is scored. This lets a low-quality passage affect the score of an otherwise good document.
"""

from __future__ import annotations

import math
import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.learning import (
    SampleLimits,
    Weights,
    load_weights,
    minimize,
    random_weights,
    save_weights,
    draw_training_sample,
)
from lakeload.llm.text import map_texts

PASSAGE_WORDS = 64

PASSAGES_TYPE = (
    "array<struct<start: bigint, end: bigint, attention: double, score: double>>"
)

_WORD_BUCKETS = 256
_SHAPE_FEATURES = 6
_FEATURES = 256 + _WORD_BUCKETS + _SHAPE_FEATURES

# Mini-batch limits. Documents are never split, so the one that reaches the passage limit is included in full.
_BAGS_PER_STEP = 64
_PASSAGES_PER_STEP = 2048


def _passage_spans(n_words: int) -> list[tuple[int, int]]:
    """Return evenly sized (start, end) spans covering all words. A text with no words yields one empty span."""
    n_passages = max(1, math.ceil(n_words / PASSAGE_WORDS))
    return list(pairwise(n_words * i // n_passages for i in range(n_passages + 1)))


def passage_features(text: bytes) -> np.ndarray:
    """Return one feature vector per passage: byte and hashed word frequencies, length features, and repetition
    within the passage and against earlier passages."""
    words = text.split()
    spans = _passage_spans(len(words))
    n_passages = len(spans)
    buckets = np.fromiter(map(zlib.crc32, words), np.int64) % _WORD_BUCKETS
    features = np.empty((n_passages, _FEATURES), np.float32)
    seen_trigrams: set[tuple[bytes, ...]] = set()
    for row, (start, end) in zip(features, spans):
        passage = words[start:end]
        n_words = max(1, end - start)
        n_seen_before = len(seen_trigrams)
        byte_values = np.frombuffer(b"".join(passage), np.uint8)
        seen_trigrams.update(zip(passage, passage[1:], passage[2:]))
        dup_trigram_ratio = (
            max(0, n_words - 2 - (len(seen_trigrams) - n_seen_before)) / n_words
        )
        row[:256] = np.bincount(byte_values, minlength=256) / max(1, len(byte_values))
        row[256:-_SHAPE_FEATURES] = np.bincount(
            buckets[start:end], minlength=_WORD_BUCKETS
        ) / (16 * n_words)
        log_inv_length = math.log(PASSAGE_WORDS / n_words)
        log_word_length = math.log1p(len(byte_values) / n_words) - 2
        row[-_SHAPE_FEATURES:] = (
            log_inv_length,
            1 / n_passages,
            log_word_length,
            1 - len(set(passage)) / n_words,
            dup_trigram_ratio,
            1,
        )
    np.sqrt(features[:, :-_SHAPE_FEATURES], out=features[:, :-_SHAPE_FEATURES])
    return features


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class AttentionPass:
    """A forward pass over ``bags`` of passage features, giving ``attention`` per passage and ``logits`` per bag."""

    def __init__(self, weights: Weights, bags: list[np.ndarray]):
        bag_sizes = np.array([len(bag) for bag in bags])
        bag_offsets = bag_sizes.cumsum() - bag_sizes
        self.weights = weights
        self.features = np.vstack(bags)
        self.bag_of = np.arange(len(bags)).repeat(bag_sizes)
        self.encoded = np.tanh(self.features @ weights["encoder"].T)
        self.content = np.tanh(self.encoded @ weights["content"].T)
        self.gate = _sigmoid(self.encoded @ weights["gate"].T)
        relevance = (self.content * self.gate) @ weights["relevance"]
        exp_relevance = np.exp(
            relevance - np.maximum.reduceat(relevance, bag_offsets)[self.bag_of]
        )
        self.attention = (
            exp_relevance / np.add.reduceat(exp_relevance, bag_offsets)[self.bag_of]
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bag_offsets
        )
        self.logits = self.pooled @ weights["score"] + weights["bias"]

    def passage_logits(self) -> np.ndarray:
        """Return each passage's logit as if it had all the attention. A bag's logit is their weighted mean."""
        return self.encoded @ self.weights["score"] + self.weights["bias"]

    def gradients(self, targets: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss between the bag scores and ``targets``."""
        weights = self.weights
        d_logits = (_sigmoid(self.logits) - targets) / len(targets)
        d_pooled = np.outer(d_logits, weights["score"])[self.bag_of]
        d_relevance = self.attention * (
            d_pooled * (self.encoded - self.pooled[self.bag_of])
        ).sum(axis=1)
        d_gated = np.outer(d_relevance, weights["relevance"]) * self.gate
        d_content = d_gated * (1 - self.content**2)
        d_gate = d_gated * self.content * (1 - self.gate)
        d_encoded = (
            self.attention[:, None] * d_pooled
            + d_content @ weights["content"]
            + d_gate @ weights["gate"]
        )
        return {
            "encoder": (d_encoded * (1 - self.encoded**2)).T @ self.features,
            "content": d_content.T @ self.encoded,
            "gate": d_gate.T @ self.encoded,
            "relevance": d_relevance @ (self.content * self.gate),
            "score": d_logits @ self.pooled,
            "bias": d_logits.sum(keepdims=True),
        }


class QualityModel(NamedTuple):
    """A trained quality classifier. Its roughly 20,000 ``weights`` are shipped to executors in the task closure."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        hidden_dim: int = 32,
        steps: int = 800,
        seed: int = 0,
    ) -> QualityModel:
        """Train on ``text`` in ``docs`` and ``quality`` (1 is good, 0 is bad) in ``labels``, joined on ``doc_id``.

        Examples come from ``draw_training_sample``, subject to ``limits``. Mini-batches are resampled to match the
        class distribution of all labels, so scores are probabilities. With no examples, every text scores 0.5.
        """
        labels = labels.select("doc_id", (F.col("quality") > 0).alias("label"))
        texts, sample_labels, label_counts = draw_training_sample(docs, labels, limits)
        rng = np.random.default_rng(seed)
        attention_shapes = {
            "content": (hidden_dim // 2, hidden_dim),
            "gate": (hidden_dim // 2, hidden_dim),
            "relevance": (hidden_dim // 2,),
        }
        weights = random_weights(
            rng, encoder=(hidden_dim, _FEATURES), **attention_shapes
        )
        weights |= {
            "score": np.zeros(hidden_dim, np.float32),
            "bias": np.zeros(1, np.float32),
        }
        if not texts:
            return cls(weights)
        bags = [passage_features(text) for text in texts]
        targets = np.array(sample_labels, np.float32)
        class_weights = {
            label: label_counts[label] / sample_labels.count(label)
            for label in set(sample_labels)
        }
        sample_weights = np.array([class_weights[label] for label in sample_labels])
        bag_sizes = np.array([len(bag) for bag in bags])

        def compute_batch_gradients() -> Weights:
            batch_indices = rng.choice(
                len(bags), _BAGS_PER_STEP, p=sample_weights / sample_weights.sum()
            )
            batch_indices = batch_indices[
                : 1 + bag_sizes[batch_indices].cumsum().searchsorted(_PASSAGES_PER_STEP)
            ]
            return AttentionPass(weights, [bags[i] for i in batch_indices]).gradients(
                targets[batch_indices]
            )

        minimize(weights, compute_batch_gradients, steps, rate=0.02, decay=0.1)
        return cls(weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the model saved at ``path``."""
        return cls(load_weights(spark, path)[1])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file at ``path``."""
        save_weights(spark, path, self.weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the full ``text`` is of good quality.

        The score depends only on the text, and null texts are treated as empty. All rows are kept, including
        duplicates. An existing ``score`` column is replaced, and all other columns pass through. There is no shuffle.
        """
        weights = self.weights

        def score_batch(texts: list[bytes]) -> list[float]:
            return [
                _sigmoid(AttentionPass(weights, [passage_features(text)]).logits.item())
                for text in texts
            ]

        return docs.withColumn("score", map_texts(F.col("text"), score_batch, "double"))

    def explain(self, docs: DataFrame) -> DataFrame:
        """Add a ``passages`` column that breaks down each document's score by passage.

        Each passage has ``start`` and exclusive ``end`` word offsets, an ``attention`` weight and its own ``score``.
        A text that is null or has no words yields one empty passage. All rows are kept, including duplicates. An
        existing ``passages`` column is replaced, and all other columns pass through. There is no shuffle.
        """
        weights = self.weights

        def explain_text(text: bytes) -> list[tuple]:
            forward_pass = AttentionPass(weights, [passage_features(text)])
            passage_stats = zip(
                forward_pass.attention.tolist(),
                _sigmoid(forward_pass.passage_logits().astype(float)),
            )
            return [
                (*span, *stats)
                for span, stats in zip(_passage_spans(len(text.split())), passage_stats)
            ]

        passages = map_texts(
            F.col("text"),
            lambda texts: [explain_text(text) for text in texts],
            PASSAGES_TYPE,
        )
        return docs.withColumn("passages", passages)
