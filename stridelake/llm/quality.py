"""A document quality classifier trained by positive-unlabelled (PU) learning, without negative examples.

The unlabelled corpus is a mixture: a fraction ``prior`` of it resembles the trusted (positive) documents. The loss
on negatives is thus the loss on the corpus minus ``prior`` times the loss on the positives. That estimate is
unbiased, but overfitting can drive it below zero, so it is clamped at zero (Kiryo et al., 2017). The class prior is
estimated from the highest-scoring documents (Garg et al., 2021), and fitting alternates with prior estimation.

Under the logistic loss this risk is the maximum of two convex functions. With weight decay it has a unique minimum,
which Newton's method finds in a few passes over the corpus. Each pass sums the loss and its derivatives over
all tasks, so the model does not depend on how the rows are ordered or partitioned.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from stridelake.llm.blocks import as_bytes, to_binary_array, iter_blocks, flatten_bytes
from stridelake.llm.corpus import select_texts, sample_stratified
from stridelake.llm.text_style import NUM_FEATURES, style_features
from stridelake.session import materialize

WEIGHT_DECAY = 1e-4
_INITIAL_PRIOR = 0.5
# Stopping criteria: minimum predicted gain and maximum passes. Fits that only estimate the prior use the rough one.
_FINAL_GAIN = 1e-10
_ROUGH_GAIN = 1e-3
_MOST_PASSES = 60
# Quantiles of the trusted documents' scores, used as thresholds for estimating the prior.
_QUANTILES = np.linspace(0.05, 0.5, 10)


class QualityModel(NamedTuple):
    """Logistic regression ``weights`` (style features, then the bias) and the estimated positive class ``prior``."""

    weights: np.ndarray
    prior: float


class Loss(NamedTuple):
    """The mean loss with every row labelled negative, and its gradient and Hessian with respect to the weights."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def build_style_table(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and packed ``features`` of each full text, materialized for both training and scoring.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the maximum text value.
    Other columns are ignored, and empty input returns no rows.
    """
    return materialize(
        as_bytes(select_texts(docs)).mapInArrow(
            _extract_style_features, "doc_id bigint, features binary"
        )
    )


def train_quality_model(
    style_df: DataFrame,
    trusted_df: DataFrame,
    max_trusted: int = 20_000,
    rounds: int = 3,
    prior: float | None = None,
) -> QualityModel:
    """Train on all rows of :func:`build_style_table`, using up to ``max_trusted`` ids in ``trusted_df`` as positives.

    ``prior`` is estimated between ``rounds`` unless it is given. Null, duplicate and unknown ids in ``trusted_df``
    are ignored; if no ids remain, all scores are 0.5.
    """
    positive_df = style_df.join(
        trusted_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    positives = _to_design_matrix(
        sample_stratified(positive_df, lit(max(positive_df.count(), 1)), max_trusted)[
            "features"
        ]
    )
    model = QualityModel(
        np.zeros(NUM_FEATURES + 1), _INITIAL_PRIOR if prior is None else prior
    )
    if not len(positives):
        return model
    corpus_stats = _UnlabelledStats(style_df.select("features"), positives)
    prior_estimate = model.prior
    for _ in range(rounds - 1 if prior is None else 0):
        weights = minimise_risk(model, positives, corpus_stats.loss, _ROUGH_GAIN)
        prior_estimate = corpus_stats.prior(weights)
        model = QualityModel(
            weights, conservative_prior(prior_estimate, len(positives))
        )
    return QualityModel(
        minimise_risk(model, positives, corpus_stats.loss, _FINAL_GAIN), prior_estimate
    )


def conservative_prior(estimate: float, num_trusted: int) -> float:
    """Lower a prior estimated from ``num_trusted`` documents by two standard errors, for use in the risk.

    Underestimating the prior slightly lowers the scores of good documents, while overestimating it admits bad ones.
    """
    quantile = np.median(_QUANTILES)
    return estimate / (1 + 2 * np.sqrt(quantile / (1 - quantile) / num_trusted))


def score_quality(style_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher is better) for each row of :func:`build_style_table`."""
    return style_df.mapInArrow(
        partial(_score_batches, model.weights), "doc_id bigint, score double"
    )


def minimise_risk(
    initial_model: QualityModel,
    positives: np.ndarray,
    loss_fn: Callable[[np.ndarray], Loss],
    min_gain: float,
) -> np.ndarray:
    """Return the weights that minimise the non-negative risk. ``loss_fn`` maps weights to the unlabelled loss."""
    weights, step_size = initial_model.weights, 1.0
    risk, step, gain = newton_step(
        weights, positives, loss_fn(weights), initial_model.prior
    )
    for _ in range(_MOST_PASSES):
        if step_size * gain < min_gain:
            break
        candidate = weights + step_size * step
        result = newton_step(
            candidate, positives, loss_fn(candidate), initial_model.prior
        )
        if result[0] < risk:
            weights, step_size, (risk, step, gain) = candidate, 1.0, result
        else:
            step_size /= 2
    return weights


def newton_step(
    weights: np.ndarray, positives: np.ndarray, unlabelled_loss: Loss, prior: float
) -> tuple[float, np.ndarray, float]:
    """Return the regularised risk, the step that minimises its quadratic approximation, and the predicted gain.

    The estimated loss on negatives gets full weight if it stays above zero after the step. Otherwise it is weighted
    so that the step takes it to zero.
    """
    loss_as_negative = logistic_loss(positives, weights)
    mean = positives.mean(axis=0)
    pos_risk = Loss(
        prior * (loss_as_negative.value - mean @ weights),
        prior * (loss_as_negative.gradient - mean),
        prior * loss_as_negative.curvature,
    )
    neg_risk = Loss(
        *(
            corpus_term - prior * pos_term
            for corpus_term, pos_term in zip(unlabelled_loss, loss_as_negative)
        )
    )

    def solve_step(multiplier: float) -> tuple[np.ndarray, float]:
        gradient = (
            pos_risk.gradient + multiplier * neg_risk.gradient + WEIGHT_DECAY * weights
        )
        step = -np.linalg.solve(
            pos_risk.curvature
            + multiplier * neg_risk.curvature
            + WEIGHT_DECAY * np.eye(len(weights)),
            gradient,
        )
        return (
            step,
            max(neg_risk.value, 0) - multiplier * neg_risk.value - gradient @ step / 2,
        )

    low, high = 0.0, 1.0
    while high - low > 1e-13:
        step, gain = solve_step(middle := (low + high) / 2)
        stays_positive = (
            neg_risk.value
            + neg_risk.gradient @ step
            + step @ neg_risk.curvature @ step / 2
            > 0
        )
        low, high = (middle, high) if stays_positive else (low, middle)
    return (
        pos_risk.value + max(neg_risk.value, 0) + WEIGHT_DECAY * weights @ weights / 2,
        step,
        gain,
    )


def logistic_loss(rows: np.ndarray, weights: np.ndarray) -> Loss:
    logits = rows @ weights
    score = _sigmoid(logits)
    hessian = (rows.T * (score * (1 - score))) @ rows
    return Loss(
        np.logaddexp(0, logits).mean(), score @ rows / len(rows), hessian / len(rows)
    )


class _UnlabelledStats:
    """Training statistics of the unlabelled rows, computed in a single pass and cached per set of weights."""

    def __init__(self, features: DataFrame, positives: np.ndarray):
        self._features = features
        self._positives = positives
        self._measured: dict[bytes, tuple[Loss, float]] = {}

    def loss(self, weights: np.ndarray) -> Loss:
        return self._measure(weights)[0]

    def prior(self, weights: np.ndarray) -> float:
        """Estimate the prior as the corpus-to-trusted density ratio at scores that only good documents reach.

        Taking the median over several thresholds reduces sampling noise.
        """
        return self._measure(weights)[1]

    def _measure(self, weights: np.ndarray) -> tuple[Loss, float]:
        if (key := weights.tobytes()) not in self._measured:
            trusted_logits = self._positives @ weights
            thresholds = np.quantile(trusted_logits, _QUANTILES) - 1e-9
            partial_sums_df = self._features.mapInArrow(
                partial(_compute_partial_sums, weights, thresholds),
                "sums array<double>",
            )
            totals = (
                partial_sums_df.select(posexplode("sums"))
                .groupBy("pos")
                .agg(F.sum("col"))
                .toArrow()
                .sort_by("pos")
            )
            means = totals[1].to_numpy()[1:] / totals[1][0].as_py()
            fraction_above, value, gradient, hessian = np.split(
                means, np.cumsum([len(thresholds), 1, len(weights)])
            )
            prior = np.clip(
                np.median(
                    fraction_above
                    / (trusted_logits[:, None] >= thresholds).mean(axis=0)
                ),
                0.01,
                0.99,
            )
            self._measured[key] = Loss(
                value[0], gradient, hessian.reshape(len(weights), -1)
            ), float(prior)
        return self._measured[key]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _to_design_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    features = flatten_bytes(packed)[0].view(np.float32).reshape(-1, NUM_FEATURES)
    return np.column_stack([features, np.ones(len(features))])


def _extract_style_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        packed = to_binary_array(
            style_features(block).ravel(), np.arange(len(block.ids) + 1) * NUM_FEATURES
        )
        yield pa.record_batch({"doc_id": block.ids, "features": packed})


def _compute_partial_sums(
    weights: np.ndarray, thresholds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, its counts at or above each threshold, and the sums for its :class:`Loss`."""
    sums = 0
    for batch in filter(len, batches):
        rows = _to_design_matrix(batch["features"])
        fraction_above = ((rows @ weights)[:, None] >= thresholds).mean(axis=0)
        sums += len(rows) * np.concatenate(
            [1, fraction_above, *logistic_loss(rows, weights)], axis=None
        )
    if np.ndim(sums):
        yield pa.record_batch({"sums": [sums]})


def _score_batches(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": _sigmoid(_to_design_matrix(batch["features"]) @ weights),
            }
        )
