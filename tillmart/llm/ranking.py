"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a weighted sum of its text features. The probability that it is preferred to another is the
logistic function of their difference in strength. The weights minimise logistic loss over a bounded number of pairs.
Strengths only rank documents, so the threshold between good and poor is a quantile of strength over the whole corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    when,
    xxhash64,
)

from tillmart.llm.text_features import FEATURE_COUNT, text_features
from tillmart.llm.workers import (
    make_arrow_udf,
    build_binary_array,
    flatten_binary_array,
    sanitize_text,
)
from tillmart.operators.running import add_running_totals
from tillmart.sources.scratch import materialize

SCORE_THRESHOLD = 0.7

_MAX_NEWTON_STEPS = 50


class QualityModel(NamedTuple):
    """Feature ``weights`` and the logistic calibration that maps a strength to the probability of a good label."""

    weights: np.ndarray
    slope: float
    intercept: float


def fit_preferences(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float = 1e-4
) -> np.ndarray:
    """Fit Bradley-Terry weights, where each row in ``winners`` is preferred to the corresponding row in ``losers``.

    ``penalty`` is the L2 regularisation coefficient, relative to the mean loss. With no pairs, all weights are zero.
    """
    return _fit_logistic_regression(
        features[winners] - features[losers], np.ones(len(winners)), penalty
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pair_count: int = 30_000,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality``), where a document labelled 1 is preferred to one labelled 0.

    Samples up to ``max_examples`` labelled documents by id hash, then draws up to ``pair_count`` pairs from them.
    Null or unmatched labels are ignored, duplicates count once, and conflicts resolve to the lower label. Unless both
    classes are present, all documents get the same strength.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        materialize(valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    )
    feature_col = make_arrow_udf(docs.sparkSession, _packed_features, "binary")(
        sanitize_text("text")
    ).alias("features")
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "quality", feature_col)
    )
    table = (
        examples.groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )

    packed, _ = flatten_binary_array(table["features"].combine_chunks())
    features = packed.view(np.float32).reshape(-1, FEATURE_COUNT).astype(float)
    quality = table["quality"].to_numpy()
    positives = np.flatnonzero(quality == 1)
    negatives = np.flatnonzero(quality == 0)
    rng = np.random.default_rng(0)
    sample_size = min(pair_count, len(positives) * len(negatives))
    weights = fit_preferences(
        features, rng.choice(positives, sample_size), rng.choice(negatives, sample_size)
    )
    design_matrix = np.column_stack([features @ weights, np.ones(len(features))])
    slope, intercept = (
        _fit_logistic_regression(design_matrix, quality, 1e-8)
        if len(negatives)
        else (0.0, math.inf)
    )
    return QualityModel(weights, float(slope), float(intercept))


def strength_quantile(strengths: DataFrame, quantile: float) -> float:
    """Return the exact ``quantile`` of the ``strength`` column, as the midpoint between two adjacent values.

    Tied strengths stay together, on the side where most of them would fall. The cumulative count is distributed.
    """
    strength = col("strength")
    ranked = add_running_totals(
        strengths.groupBy(strength).count(),
        order_by=["strength"],
        sums={"up_to": col("count")},
    )
    is_below = col("up_to") - col("count") / 2 < quantile * strengths.count()
    lower = F.max(when(is_below, strength))
    upper = F.min(when(~is_below, strength))
    return ranked.agg(
        coalesce((lower + upper) / 2, lower + 1, upper - 1, lit(0.0))
    ).first()[0]


def score_quality(
    docs: DataFrame, model: QualityModel, poor_share: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= `SCORE_THRESHOLD`, else 0).

    The score increases with the strength of the full ``text`` and reaches the threshold at the ``poor_share`` quantile
    of all documents. This defaults to the fraction the model expects to be labelled poor, so a model trained without
    poor labels passes every document. Identical texts get identical scores, and null text is treated as empty.
    """
    weights = model.weights

    def compute_strengths(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(texts) * weights).sum(axis=1))

    strength_udf = make_arrow_udf(docs.sparkSession, compute_strengths, "double")
    strengths = materialize(
        docs.select("doc_id", strength_udf(sanitize_text("text")).alias("strength"))
    )
    if poor_share is None:
        poor_share = strengths.agg(
            avg(1 - _sigmoid(model.slope * col("strength") + model.intercept))
        ).first()[0]
    cutoff = strength_quantile(strengths, poor_share or 0.0)
    score = _sigmoid(
        col("strength") - cutoff + math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
    )
    return strengths.select(
        "doc_id",
        score.alias("score"),
        (score >= SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _packed_features(texts: pa.Array) -> pa.Array:
    features = text_features(texts)
    return build_binary_array(
        features.ravel(), np.arange(len(texts) + 1) * FEATURE_COUNT * features.itemsize
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton's method with backtracking line search."""
    weights = np.zeros(features.shape[1])
    count = max(len(features), 1)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() / count + penalty / 2 * candidate @ candidate

    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) / count + penalty * weights
        scaled = (
            features * np.sqrt(probabilities * (1 - probabilities) / count)[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        if step @ gradient < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
