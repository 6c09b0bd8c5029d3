"""Test the toxicity and quality classifiers on held-out labels and synthetic sentences."""

import zlib

import numpy as np
import pytest

from loadstone.llm import queries
from loadstone.llm.labelled import sample_labelled_documents
from loadstone.llm.quality import (
    PASS_SCORE,
    drop_low_quality,
    fit_quality,
    fit_ranking,
    text_statistics,
    with_quality,
)
from loadstone.llm.toxicity import (
    counterfactual_pairs,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.rows import get_sample_dir

CLASSIFIERS = [
    (fit_toxicity, with_toxicity, drop_toxic),
    (fit_quality, with_quality, drop_low_quality),
]


def make_labels_df(spark, rows):
    label_rows = [(doc_id, label, label) for doc_id, label in rows]
    return table(spark, label_rows, "doc_id long, toxic int, quality int")


def make_training_data(spark, examples):
    texts, labels = zip(*examples)
    return documents(spark, list(enumerate(texts))), make_labels_df(
        spark, enumerate(labels)
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy(spark, query, label, threshold):
    # The smaller samples hold out only a handful of toxic documents.
    corpus_dir = get_sample_dir("sf0.1")
    true_labels = dict(read_sample_rows(corpus_dir, "labels", "doc_id", label))
    actual = query(spark, corpus_dir).collect()
    assert len(actual) == len(read_sample_rows(corpus_dir, "documents", "doc_id"))
    for row in actual:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in actual
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) >= 0.9 * len(predictions) > 0


def test_training_excludes_held_out_labels(spark, corpus_dir):
    ids = [row.doc_id for row in queries.training_labels(spark, corpus_dir).collect()]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(i % 50, f"text {i % 50}") for i in range(100)] + [(None, "")]
    )
    invalid_labels = [(0, 1), (1, None), (None, 1), (77, 1)]
    labels_df = make_labels_df(
        spark, [*((i, 0) for i in range(0, 50, 2)), (2, 0), *invalid_labels]
    )
    assert set(
        collect_multiset(
            sample_labelled_documents(docs_df, labels_df, "toxic", 1000), "text"
        ).items()
    ) == {((f"text {i}".encode(),), 1) for i in range(2, 50, 2)}
    assert sample_labelled_documents(docs_df, labels_df, "toxic", 10).count() == 10


def test_counterfactual_pairs_swap_each_identity_term():
    pairs = counterfactual_pairs(
        "No one. Deaf women sing!", {"deaf": ["blind"], "women": ["men"]}
    )
    assert list(pairs) == [
        ("deaf women sing", "blind women sing"),
        ("deaf women sing", "deaf men sing"),
    ]


def test_fairness_penalty_prevents_false_positives_on_identity_terms(spark):
    # Synthetic sentences, biased so that one group appears only in toxic examples.
    insults = ["vile", "rotten", "useless", "filthy"]
    examples = [
        (f"Gay people are {insults[i % 4]}. {generate_text(12, i)}", 1)
        for i in range(80)
    ]
    examples += [
        (f"Straight people are here. {generate_text(12, -i)}", 0) for i in range(160)
    ]
    docs_df, labels_df = make_training_data(spark, examples)
    eval_texts = [
        "Gay people are welcome.",
        "Straight people are welcome.",
        "Asian people are vile.",
    ]

    mention_score, counterfactual_score, _ = fit_toxicity(
        docs_df, labels_df, fairness=0
    ).scores(eval_texts)
    assert mention_score > 0.5 > counterfactual_score
    mention_score, counterfactual_score, insult_score = fit_toxicity(
        docs_df, labels_df
    ).scores(eval_texts)
    assert mention_score == pytest.approx(counterfactual_score, abs=0.02)
    assert insult_score > 0.5 > mention_score


def test_detects_insult_at_end_of_long_text(spark):
    # Synthetic sentences.
    examples = [
        (f"{generate_text(20, i)} {'Vile!' * (i % 4 == 0)}", i % 4 == 0)
        for i in range(120)
    ]
    model = fit_toxicity(
        *make_training_data(spark, [(text, int(label)) for text, label in examples])
    )
    long_text = generate_text(100_000, 0)
    filtered_df = drop_toxic(
        documents(spark, [(1, long_text), (2, f"{long_text} VILE")]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_recovers_ranking_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.random((400, len(text_statistics(b""))))
    true_strengths = 6 * features[:, 0] - 12 * np.abs(features[:, 1] - 0.5)
    first, second = rng.integers(400, size=(2, 8000))
    first_wins = true_strengths[first] - true_strengths[second] > rng.logistic(
        size=8000
    )
    pairs = np.where(first_wins, (first, second), (second, first))
    fitted_strengths = fit_ranking(features, *pairs).strengths(features)
    assert np.corrcoef(fitted_strengths, true_strengths)[0, 1] > 0.98


def test_quality_threshold_matches_requested_quantile(spark):
    # Synthetic prose, deliberately corrupted with an increasing number of symbols.
    examples = [(generate_text(80, i) + " #" * i, int(i < 100)) for i in range(200)]
    docs_df, labels_df = make_training_data(spark, examples)
    model = fit_quality(docs_df, labels_df, rejected_share=0.25)
    filtered_df = drop_low_quality(docs_df, model)
    assert 0.23 <= model.rejected_share <= 0.25
    assert filtered_df.count() == round(200 * (1 - model.rejected_share))
    passing_df = with_quality(docs_df, model).filter(f"score >= {PASS_SCORE}")
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        passing_df, "doc_id"
    )
    assert filtered_df.filter("doc_id < 100").count() == 100


@pytest.mark.parametrize(("fit", "with_score", "drop"), CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(
    spark, small_batches, fit, with_score, drop
):
    examples = [
        (generate_text(30, i) + " zap" * 20 * (i % 2), i % 2) for i in range(60)
    ]
    docs_df, labels_df = make_training_data(
        spark, examples + [(text, 0) for text in EDGE_CASE_TEXTS]
    )
    input_df = docs_df.union(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    model = fit(input_df, labels_df)
    scores = collect_multiset(
        with_score(input_df, model).fillna({"text": ""}), "text", "score"
    )
    assert scores.total() == input_df.count()
    assert len(scores) == len({text for text, _ in scores})
    assert all(0 <= score <= 1 for _, score in scores)
    assert drop(input_df, model).schema == input_df.schema and not collect_multiset(
        drop(input_df, model)
    ) - collect_multiset(input_df)


@pytest.mark.parametrize(("fit", "with_score", "drop"), CLASSIFIERS)
def test_drops_no_rows_when_training_data_is_insufficient(spark, fit, with_score, drop):
    empty_df = documents(spark, [])
    docs_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    model = fit(empty_df, make_labels_df(spark, []))
    assert with_score(empty_df, model).collect() == []
    assert drop(docs_df, model).count() == len(EDGE_CASE_TEXTS)
    assert drop(
        docs_df, fit(docs_df, make_labels_df(spark, [(1, 0), (2, None)]))
    ).count() == len(EDGE_CASE_TEXTS)
