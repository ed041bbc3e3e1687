"""Shared utilities for model-based operators: deterministic folds, training samples, the optimizer and persistence."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import stored
from lakeload.sources.storage import Storage

Weights = dict[str, np.ndarray]


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(fold)


class SampleLimits(NamedTuple):
    """Training sample limits: at most ``documents`` untruncated texts, totaling at most ``text_bytes``. Texts larger
    than 1/16 of ``text_bytes`` are excluded."""

    documents: int = 6000
    text_bytes: int = 32 << 20


class Sample(NamedTuple):
    """Sampled UTF-8 ``texts`` and their ``labels``, with the per-label counts before sampling in ``totals``."""

    texts: list[bytes]
    labels: list[Any]
    totals: dict[Any, int]


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Draw a stratified sample of ``docs`` joined to ``labels`` on ``doc_id``. Null texts are treated as empty.

    Labels are sampled roughly round-robin, so rare ones are well represented. A document's rank is approximated by its
    hash scaled to its label's count, which avoids a per-label sort and makes the sample deterministic. Null ids and
    labels are dropped, and an id with several labels yields one example per label. Only the sampled ids are broadcast,
    and only their texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = stored(labels.groupBy("label").count(), "label-totals")
    approx_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    candidates = (
        labels.join(label_counts, "label")
        .withColumn("turn", approx_rank)
        .where(F.col("turn") < 2 * limits.documents)
    )
    sampled_ids = candidates.orderBy("turn", "label").limit(limits.documents)
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    examples = texts.join(F.broadcast(sampled_ids), "doc_id").where(
        F.length("data") <= limits.text_bytes // 16
    )
    sort_cols = ["turn", "label", "data"]
    running_bytes = F.sum(F.length("data")).over(
        Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    top_examples = (
        examples.orderBy(*sort_cols)
        .limit(limits.documents)
        .withColumn("so_far", running_bytes)
    )
    sample = (
        top_examples.where(F.col("so_far") <= limits.text_bytes)
        .select("data", "label")
        .toArrow()
    )
    return Sample(
        sample["data"].to_pylist(),
        sample["label"].to_pylist(),
        dict(label_counts.collect()),
    )


def save_weights(
    spark: SparkSession, path: str, weights: Weights, labels: Sequence[str] = ()
) -> None:
    """Write a model's ``weights`` and output ``labels`` to a new JSON file at ``path``."""
    arrays = {
        name: {"shape": values.shape, "values": values.ravel().tolist()}
        for name, values in weights.items()
    }
    Storage(spark, path).write_text(
        path, json.dumps({"labels": labels, "weights": arrays})
    )


def load_weights(spark: SparkSession, path: str) -> tuple[list[str], Weights]:
    """Load the labels and weights saved at ``path``."""
    payload = json.loads(Storage(spark, path).first_line(path))
    arrays = {
        name: np.float32(item["values"]).reshape(item["shape"])
        for name, item in payload["weights"].items()
    }
    return payload["labels"], arrays


def random_weights(rng: np.random.Generator, **shapes: tuple[int, ...]) -> Weights:
    """Initialize weights from a normal distribution scaled by fan-in, taken as the last axis of each shape."""
    return {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def minimize(
    weights: Weights,
    grad_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Optimize ``weights`` in place using Adam with gradient clipping, weight decay and linear learning rate decay."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        grads = grad_fn()
        norm = max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads.values()) ** 0.5
        )
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad / norm - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(grad / norm) - second_moments[name]
            )
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= (
                rate * (1 - (step - 1) / steps) * (update + decay * weights[name])
            )
