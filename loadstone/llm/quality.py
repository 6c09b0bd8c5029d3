"""A quality classifier that learns a Bradley-Terry ranking and thresholds it at a quantile.

Every text has a strength, linear in its features, and the odds that one text is preferred to
another are the exponential of their difference in strength. The weights are therefore fitted by
logistic loss on the feature differences of preference pairs. This gives a ranking but no intercept,
so the decision threshold is a quantile of the strengths over the whole corpus.

The features are language-independent text statistics. Each is expanded into piecewise-linear ramp
features over its range, so that the model can penalise both high and low values.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.batches import limit_arrow_batch_size, text_bytes
from loadstone.llm.labelled import MAX_EXAMPLES, sample_labelled_documents, sigmoid

# The score of a text whose strength is exactly at the threshold.
PASS_SCORE = 0.3

# Byte classes whose fraction of a text is measured. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".!?",
    b",;:'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 9
_SHORT_WORD, _LONG_WORD = 3, 20
_NUM_RAMPS = 6
_PAIRS_PER_EXAMPLE = 4
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25
# Strengths are rounded down to this step, so that their exact histogram stays small.
_RESOLUTION = 1 / 64


@dataclass(frozen=True)
class RankingModel:
    """A piecewise-linear ranking model, with knots per statistic and a weight per ramp feature."""

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, statistics: np.ndarray) -> np.ndarray:
        """Return the Bradley-Terry strength for each row of `text_statistics`."""
        raw_strengths = (_ramp_features(statistics, self.knots) * self.weights).sum(
            axis=1
        )
        return np.floor(raw_strengths / _RESOLUTION) * _RESOLUTION


@dataclass(frozen=True)
class QualityModel:
    """A ranking model, the fraction of the corpus it rejects, and the strength threshold `cut`."""

    ranking: RankingModel
    rejected_share: float
    cut: float


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    rejected_share: float | None = None,
    most_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a ranking on `labels.quality` and threshold it at a quantile over all `documents`.

    At most `most_examples` labelled documents are used, each paired with a few of the opposite
    label. The quantile is `rejected_share`, or by default the one that agrees best with the labels.
    Texts that tie at the threshold are all kept. Null labels are ignored, and all texts tie unless
    both classes are present.
    """
    sample = sample_labelled_documents(documents, labels, "quality", most_examples)

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(map(text_statistics, texts.to_pylist()), pa.list_(pa.float64()))

    sample_statistics = sample.select(
        "draw", "label", compute_statistics("text").alias("statistics")
    )
    examples = sample_statistics.toArrow().sort_by("draw")
    statistics = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, _NUM_STATISTICS)
    )
    is_positive = examples["label"].to_numpy() == 1
    ranking = fit_ranking(statistics, *preference_pairs(is_positive))

    # Ramp features lie between 0 and 1, so the weights bound the number of distinct strengths.
    strengths = documents.select(_ranking_score(documents, ranking).alias("strength"))
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    thresholds, quantiles = _candidate_thresholds(
        histogram["strength"].to_numpy(), histogram["count"].to_numpy()
    )
    if rejected_share is None:
        threshold_idx = _select_threshold(
            thresholds, ranking.strengths(statistics), is_positive
        )
    else:
        threshold_idx = np.searchsorted(quantiles, rejected_share, "right") - 1
    return QualityModel(
        ranking, float(quantiles[threshold_idx]), float(thresholds[threshold_idx])
    )


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, from 0 to 1, which is at least `PASS_SCORE` at or above the threshold.

    The score is the probability that the whole `text` is preferred to one of a fixed strength. A
    null text is scored as empty, with all statistics 0. All rows and other columns are preserved.
    """
    margin = _ranking_score(documents, model.ranking) - model.cut
    return documents.withColumn(
        "score", 1 / (1 + F.exp(-margin) * (1 / PASS_SCORE - 1))
    )


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows that `with_quality` scores at least `PASS_SCORE`, adding no columns."""
    return documents.filter(_ranking_score(documents, model.ranking) >= model.cut)


def text_statistics(text: bytes) -> list[float]:
    """Compute a text's byte class fractions, word length and diversity, and line statistics."""
    words = text.split()
    if not words:
        return [0.0] * _NUM_STATISTICS
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    return [
        *(
            1 - len(text.translate(None, byte_class)) / len(text)
            for byte_class in _BYTE_CLASSES
        ),
        math.log1p(len(words)),
        math.log(lengths.sum() / len(words)),
        np.count_nonzero(lengths <= _SHORT_WORD) / len(words),
        np.count_nonzero(lengths > _LONG_WORD) / len(words),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        math.log1p(len(set(words))) / math.log1p(len(words)),
        sum(map(operator.eq, words, words[1:])) / len(words),
        math.log(len(words) / len(lines)),
        len(set(lines)) / len(lines),
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
    ]


def preference_pairs(is_positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser indices, pairing each example with several of the opposite label."""
    class_indices = np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
    num_pairs = (
        _PAIRS_PER_EXAMPLE * max(map(len, class_indices))
        if all(map(len, class_indices))
        else 0
    )
    winners, losers = (np.resize(indices, num_pairs) for indices in class_indices)
    return winners, np.random.default_rng(0).permutation(losers)


def fit_ranking(
    statistics: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> RankingModel:
    """Minimise the logistic loss on pairwise feature differences using Newton's method."""
    if not len(winners):
        return RankingModel(
            np.zeros((_NUM_STATISTICS, _NUM_RAMPS + 1)),
            np.zeros(_NUM_STATISTICS * _NUM_RAMPS),
        )
    # Average uniform and quantile knots to cover both the bulk and the tails of the distribution.
    quantiles = np.linspace(0, 1, _NUM_RAMPS + 1)
    uniform_knots = np.linspace(
        statistics.min(axis=0), statistics.max(axis=0), _NUM_RAMPS + 1
    )
    knots = ((uniform_knots + np.quantile(statistics, quantiles, axis=0)) / 2).T
    features = _ramp_features(statistics, knots)
    differences = features[winners] - features[losers]
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        misrank_probs = sigmoid(-(differences @ weights))
        gradient = _L2_PENALTY * weights - misrank_probs @ differences
        hessian = (differences.T * (misrank_probs * (1 - misrank_probs))) @ differences
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return RankingModel(knots, weights)


def _ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as its relative position in each knot interval, clipped to [0, 1]."""
    scaled = (statistics[:, :, None] - knots[:, :-1]) / np.maximum(np.diff(knots), 1e-9)
    return scaled.clip(0, 1).reshape(-1, _NUM_STATISTICS * _NUM_RAMPS)


def _ranking_score(documents: DataFrame, ranking: RankingModel) -> Column:
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("double")
    def compute_strengths(texts: pa.Array) -> pa.Array:
        return pa.array(
            ranking.strengths(np.array(list(map(text_statistics, texts.to_pylist()))))
        )

    return compute_strengths(text_bytes())


def _candidate_thresholds(
    strengths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the midpoint below each distinct strength and the fraction of texts below it."""
    if not len(strengths):
        return np.array([-_RESOLUTION / 2]), np.zeros(1)
    previous = np.append(strengths[0] - _RESOLUTION, strengths[:-1])
    return (previous + strengths) / 2, (np.cumsum(counts) - counts) / counts.sum()


def _select_threshold(
    thresholds: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> int:
    """Return the index of the lowest-error threshold, breaking ties towards their midpoint."""
    positives = np.sort(strengths[is_positive])
    negatives = np.sort(strengths[~is_positive])
    errors = (
        np.searchsorted(positives, thresholds)
        + len(negatives)
        - np.searchsorted(negatives, thresholds)
    )
    best = np.flatnonzero(errors == errors.min())
    return best[
        np.argmin(
            np.abs(thresholds[best] - (thresholds[best[0]] + thresholds[best[-1]]) / 2)
        )
    ]
