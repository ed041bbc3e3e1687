"""Predict scores from credit attributes alone, to impute missing scores and cross-check new deliveries."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeload.lake import MAX_SCORE, MIN_SCORE, SCORE, SCORE_KEY, TRADE_DATE
from lakeload.operators.attributes import attribute_names, map_attributes
from lakeload.operators.score_lines import parse_score_records
from lakeload.sources.feed import BureauFeed
from lakeload.sources.field_blocks import FieldBlock
from lakeload.sources.storage import Storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Regularisation strength in score points. Keeps the fit stable even with fewer training rows than attributes.
RIDGE_PENALTY = 20.0

# Cap on log-scaled features. Amounts above e ** 50 add no information, and features must stay finite.
_MAX_FEATURE_VALUE = 50.0

# A variance below this is treated as floating-point error in a constant column.
_MIN_VARIANCE = 1e-9

# The cross-product matrix is accumulated and emitted in chunks so that each task holds only one copy in memory.
_ROWS_PER_CHUNK = 128

_LINE_COLUMNS = ("line_id", *SCORE_KEY, "actual_score")


def _build_feature_matrix(block: FieldBlock) -> np.ndarray:
    """Apply a signed log to put counts and balances on one scale. Missing attributes become zero, their usual value."""
    values = np.nan_to_num(block.number_by_code())
    return (np.sign(values) * np.minimum(np.log1p(np.abs(values)), _MAX_FEATURE_VALUE))[
        block.codes
    ]


def _chunk_rows(rows: list[int]) -> Iterator[list[int]]:
    return (
        rows[start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(rows), _ROWS_PER_CHUNK)
    )


def _compute_cross_products(blocks: Iterator[FieldBlock]) -> Iterator[dict]:
    """Yield one task's partial cross-product (Gram) matrix of [score, 1, features], omitting all-zero rows."""
    row_sums: dict[int, np.ndarray] = {}
    for block in blocks:
        terms = np.column_stack(
            [
                block.rows["actual_score"].to_numpy(),
                np.ones(len(block.rows)),
                _build_feature_matrix(block),
            ]
        )
        nonzero_indices = np.flatnonzero(terms.any(axis=0))
        for chunk in _chunk_rows(nonzero_indices.tolist()):
            for row, products in zip(chunk, terms[:, chunk].T @ terms):
                row_sums[row] = row_sums.get(row, 0) + products
    for chunk in _chunk_rows(list(row_sums)):
        yield {"row": chunk, "products": pa.array([row_sums.pop(row) for row in chunk])}


def _fit_ridge(gram_matrix: np.ndarray) -> tuple[list[float], float]:
    """Fit a ridge regression and return its weights and intercept. The penalty applies to standardised features."""
    means = gram_matrix[1] / gram_matrix[1, 1]
    covariances = gram_matrix / gram_matrix[1, 1] - np.outer(means, means)
    variances = covariances.diagonal()
    weights = np.zeros(len(gram_matrix))
    if variances[0] > _MIN_VARIANCE:
        feature_indices = 2 + np.flatnonzero(variances[2:] > _MIN_VARIANCE)
        penalties = np.diag(
            variances[feature_indices] * RIDGE_PENALTY / np.sqrt(variances[0])
        )
        weights[feature_indices] = np.linalg.solve(
            covariances[np.ix_(feature_indices, feature_indices)] + penalties,
            covariances[feature_indices, 0],
        )
    return weights[2:].tolist(), float(means[0] - weights @ means)


def _get_labelled_records(feed: BureauFeed) -> DataFrame:
    """Return the records with an ``actual_score`` label, which is null unless the score is in range."""
    actual_score = F.when(F.col(SCORE).between(MIN_SCORE, MAX_SCORE), F.col(SCORE))
    return parse_score_records(feed).withColumn("actual_score", actual_score)


def _is_training_line(cutoff: date) -> Column:
    return F.col("actual_score").isNotNull() & (F.col(TRADE_DATE) < cutoff).eqNullSafe(
        True
    )


@dataclass(frozen=True)
class ScoreModel:
    """A ridge regression that resolves attributes by name, so it applies to later deliveries with any header.

    ``intercept`` is None if the training set was empty; all estimates are then null.
    """

    attributes: Sequence[str]
    weights: Sequence[float]
    intercept: float | None

    @classmethod
    def train(cls, feed: BureauFeed, cutoff: date) -> ScoreModel:
        """Fit the model on records dated before ``cutoff`` that have a score in range.

        The normal equations need one pass over the data and eight bytes per pair of attributes, regardless of row
        count. Attributes that are zero or missing in every training row take no space and are excluded from the model.
        """
        attributes = attribute_names(feed)
        training_records = _get_labelled_records(feed).where(_is_training_line(cutoff))
        partial_products = map_attributes(
            feed,
            training_records,
            attributes,
            _compute_cross_products,
            "row int, products array<double>",
            keep=["actual_score"],
        )
        summed_products = vector_to_array(
            Summarizer.sum(array_to_vector("products"))
        ).alias("products")
        gram_rows = (
            partial_products.groupBy("row")
            .agg(summed_products)
            .toArrow()
            .sort_by("row")
        )
        if not gram_rows.num_rows:
            return cls([], [], None)
        term_indices = gram_rows["row"].to_numpy()
        gram_matrix = np.stack(
            [row[term_indices] for row in gram_rows["products"].to_numpy()]
        )
        return cls(
            [attributes[index - 2] for index in term_indices[2:]],
            *_fit_ridge(gram_matrix),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoreModel:
        """Load a saved model from the directory ``path``."""
        return cls(**json.loads(Storage(spark, path).first_line(f"{path}/model.json")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain one."""
        Storage(spark, path).write_text(f"{path}/model.json", json.dumps(asdict(self)))

    def estimate(
        self, feed: BureauFeed, trained_before: date | None = None
    ) -> DataFrame:
        """Return the ``line_id``, key, ``actual_score`` and ``estimated_score`` of each record.

        If ``trained_before`` is set, exclude the records used for training with that cutoff date.
        """
        records = _get_labelled_records(feed)
        if trained_before:
            records = records.where(~_is_training_line(trained_before))
        if self.intercept is None:
            return records.select(
                *_LINE_COLUMNS, F.lit(None).cast("double").alias("estimated_score")
            )
        weights = np.array(self.weights)
        intercept = self.intercept

        def predict(blocks: Iterator[FieldBlock]) -> Iterator[dict]:
            for block in blocks:
                estimates = np.clip(
                    _build_feature_matrix(block) @ weights + intercept,
                    MIN_SCORE,
                    MAX_SCORE,
                )
                yield {name: block.rows[name] for name in _LINE_COLUMNS} | {
                    "estimated_score": estimates
                }

        schema = StructType(
            [
                *records.select(*_LINE_COLUMNS).schema,
                StructField("estimated_score", DoubleType()),
            ]
        )
        return map_attributes(
            feed, records, self.attributes, predict, schema, keep=_LINE_COLUMNS
        )
