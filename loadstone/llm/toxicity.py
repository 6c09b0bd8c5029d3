"""A toxicity classifier trained with a counterfactual fairness penalty.

Abusive text often names its targets, so a naive classifier learns that identity terms are toxic
and filters out neutral text about those groups. To counter this, every labelled sentence with an
identity term is paired with a copy that swaps in another term from the same category. The loss is
the logistic loss plus the squared logit difference within each pair (Garg et al., "Counterfactual
fairness in text classification through robustness", 2019).

The features are words and their stems, with term frequency capped at three. Weights are
non-negative, so padding an insult with harmless text cannot lower its score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from math import fsum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.llm.batches import decoded, limit_arrow_batch_size, text_bytes
from loadstone.llm.labelled import MAX_EXAMPLES, sample_labelled_documents, sigmoid

# Terms for groups of people, by category. Terms in a category are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled"),
    ("elderly", "teenage", "young"),
)
MAX_FEATURES = 4096

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_STEM_LENGTHS = (4, 5, 7)
_MAX_TERM_FREQUENCY = 3
# A feature's log ratio is reduced by this many standard errors, and then by this fixed margin.
_STANDARD_ERRORS, _LEAST_LOG_RATIO = 4.0, 1.0
_L2_PENALTY = 10.0
_L1_PENALTY = 0.02
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is `bias` plus the weighted sum of a text's feature counts."""

    weights: Mapping[str, float]
    bias: float

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_features = (
            count_features(text, self.weights).elements() for text in texts
        )
        return sigmoid(
            self.bias
            + np.array([fsum(map(self.weights.get, terms)) for terms in text_features])
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    most_examples: int = MAX_EXAMPLES,
    most_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a classifier for `labels.toxic` on the text of up to `most_examples` documents.

    `fairness` is the weight of the counterfactual penalty; 0 disables it. Spark selects up to
    `most_features` features associated with toxicity, and only their indices are collected, so
    driver memory is bounded regardless of text length. Null labels are ignored. If the training
    set is empty or has no toxic examples, the model classifies every text as clean.
    """
    sample = sample_labelled_documents(documents, labels, "toxic", most_examples)
    feature_scores = _select_features(sample, most_features)
    vocabulary = {feature: i for i, feature in enumerate(feature_scores)}
    alternatives = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }

    def to_indices(feature_counts: Counter[str]) -> list[int]:
        return sorted(map(vocabulary.get, feature_counts.elements()))

    @F.arrow_udf("array<int>")
    def vectorize(texts: pa.Array) -> pa.Array:
        feature_indices = [
            to_indices(count_features(text, vocabulary)) for text in decoded(texts)
        ]
        return pa.array(feature_indices, pa.list_(pa.int32()))

    def compute_feature_diffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, added = [], []
            for text in decoded(batch["text"]):
                for pair in counterfactual_pairs(text, alternatives):
                    before, after = (
                        count_features(sentence, vocabulary) for sentence in pair
                    )
                    removed.append(to_indices(before - after))
                    added.append(to_indices(after - before))
            columns = [
                pa.array(indices, pa.list_(pa.int32())) for indices in (removed, added)
            ]
            yield pa.record_batch(columns, ["lost", "gained"])

    examples = sample.select("draw", "label", vectorize("text").alias("features"))
    # Pairs differ only in identity terms, so there are few distinct feature diffs.
    swaps = sample.mapInArrow(
        compute_feature_diffs, "lost array<int>, gained array<int>"
    )
    swap_counts = swaps.groupBy("lost", "gained").count().orderBy("lost", "gained")
    score_values = np.array(list(feature_scores.values()))
    *weights, bias = _fit_weights(
        examples.toArrow().sort_by("draw"),
        swap_counts.toArrow(),
        score_values,
        fairness,
    ).tolist()
    return ToxicityModel(
        {name: weight for name, weight in zip(vocabulary, weights) if weight}, bias
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, a toxicity probability computed from the full `text` alone.

    A null or empty text has no features and gets the lowest score. All rows and columns are kept.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `with_toxicity` scores below `threshold`, without modifying them."""
    return documents.filter(_score(documents, model) < threshold)


def features(text: str) -> Iterator[str]:
    """Extract lowercase words, plus prefixes of longer words as approximate stems."""
    words = _WORD_PATTERN.findall(text.lower())
    stems = (
        [word[:length] for word in words if len(word) > length]
        for length in _STEM_LENGTHS
    )
    return chain(words, chain.from_iterable(stems))


def count_features(text: str, vocabulary: Container[str]) -> Counter[str]:
    """Count each `vocabulary` feature in `text`, capped at `_MAX_TERM_FREQUENCY`."""
    counts = Counter(filter(vocabulary.__contains__, features(text)))
    return Counter(
        {feature: min(count, _MAX_TERM_FREQUENCY) for feature, count in counts.items()}
    )


def counterfactual_pairs(
    text: str, alternatives: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield an (original, swapped) pair for each distinct identity term in each sentence."""
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        words = _WORD_PATTERN.findall(sentence)
        for term in sorted(alternatives.keys() & words):
            choices = alternatives[term]
            replacement = choices[zlib.crc32(sentence.encode()) % len(choices)]
            yield " ".join(words), " ".join(
                replacement if word == term else word for word in words
            )


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(decoded(texts)))

    return predict_toxicity(text_bytes())


def _select_features(sample: DataFrame, most_features: int) -> dict[str, float]:
    """Select the features that are significantly more frequent in toxic texts.

    Each feature is mapped to its score, a lower bound on its log ratio.
    """
    label_counts = dict(sample.groupBy("label").count().collect())
    num_toxic = label_counts.get(1, 0)
    num_clean = label_counts.get(0, 0)

    @F.arrow_udf("array<string>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [set(features(text)) for text in decoded(texts)], pa.list_(pa.string())
        )

    toxic_freq = F.sum("label") + 0.5
    clean_freq = F.sum(1 - F.col("label")) + 1
    log_ratio = F.log(toxic_freq / (num_toxic + 1)) - F.log(
        clean_freq / (num_clean + 1)
    )
    feature_score = log_ratio - _STANDARD_ERRORS / F.sqrt(toxic_freq) - _LEAST_LOG_RATIO
    return dict(
        sample.select("label", F.explode(extract_features("text")).alias("feature"))
        .groupBy("feature")
        .agg(feature_score.alias("evidence"), F.sum("label").alias("toxic"))
        .filter("evidence > 0 AND toxic > 0")
        .orderBy(F.desc("evidence"), "feature")
        .limit(most_features)
        .drop("toxic")
        .collect()
    )


class _SparseCountMatrix:
    """A sparse count matrix built from per-row lists of column indices, one per occurrence."""

    def __init__(self, index_lists: pa.ChunkedArray, num_columns: int) -> None:
        self._rows = pc.list_parent_indices(index_lists).to_numpy()
        self._columns = pc.list_flatten(index_lists).to_numpy()
        self._shape = len(index_lists), num_columns

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], self._shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self._shape[1])


def _fit_weights(
    examples: pa.Table, swaps: pa.Table, feature_scores: np.ndarray, fairness: float
) -> np.ndarray:
    """Fit non-negative weights with projected Adam and return them, followed by the bias.

    Each weight is its feature's score times the sum of a shared gain and an L2-regularized
    correction. Every well-supported word therefore contributes, even if the examples are separable
    without it (cf. Wang and Manning, "Baselines and bigrams", 2012). A shared threshold is then
    subtracted. A small L1 penalty raises it until only the necessary features remain, which keeps
    spurious correlations from accumulating in long, clean texts.
    """
    labels = examples["label"].to_numpy()
    counts = swaps["count"].to_numpy()
    feature_matrix, removed, added = (
        _SparseCountMatrix(index_lists, len(feature_scores))
        for index_lists in (examples["features"], swaps["lost"], swaps["gained"])
    )
    pair_weights = 2 * fairness * len(labels) * counts / max(1, counts.sum())

    def compute_weights(params: np.ndarray) -> np.ndarray:
        corrections, (gain, threshold, _) = np.split(params, [-3])
        return np.maximum(feature_scores * (gain + corrections) - threshold, 0)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        corrections, (gain, _, bias) = np.split(params, [-3])
        weights = compute_weights(params)
        errors = sigmoid(feature_matrix.times(weights) + bias) - labels
        logit_diffs = pair_weights * (removed.times(weights) - added.times(weights))
        fairness_grad = removed.transposed_times(logit_diffs) - added.transposed_times(
            logit_diffs
        )
        weight_grad = (
            feature_matrix.transposed_times(errors) + fairness_grad + _L1_PENALTY
        ) * (weights > 0)
        # The gain is regularized towards 1, and the empty text counts as an extra clean example.
        shared_grad = [
            feature_scores @ weight_grad + gain - 1,
            -weight_grad.sum(),
            errors.sum() + sigmoid(bias),
        ]
        return np.append(
            feature_scores * weight_grad + _L2_PENALTY * corrections, shared_grad
        )

    params, first_moment, second_moment = np.zeros((3, len(feature_scores) + 3))
    for step in range(_TRAINING_STEPS):
        grad = compute_gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    return np.append(compute_weights(params), params[-1])
