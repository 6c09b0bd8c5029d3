"""Tests for the five corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from loadstone.llm import queries
from loadstone.sources.filesystem import held
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    reference_token_ids,
    reference_span_removals,
    reference_duplicate_groups,
    read_sample_rows,
)
from tests.support.rows import get_sample_dir


def test_quality_and_toxicity_filters_match_labels(spark):
    corpus_dir = get_sample_dir("sf0.1")
    input_df = queries.read_corpus_table(spark, corpus_dir, "documents")
    quality_df = held(corpus_pipeline.filter_by_quality(spark, input_df, corpus_dir))
    non_toxic_df = corpus_pipeline.filter_by_toxicity(spark, quality_df, corpus_dir)
    quality_ids, non_toxic_ids = (
        {doc_id for (doc_id,) in collect_multiset(df, "doc_id")}
        for df in (quality_df, non_toxic_df)
    )

    labels = read_sample_rows(corpus_dir, "labels", "doc_id", "quality", "toxic")
    assert sum(
        (doc_id in quality_ids) == quality for doc_id, quality, _ in labels
    ) >= 0.98 * len(labels)
    toxicity_matches = [
        (doc_id in non_toxic_ids) != toxic
        for doc_id, _, toxic in labels
        if doc_id in quality_ids
    ]
    assert sum(toxicity_matches) >= 0.98 * len(toxicity_matches)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    stage_dfs = [queries.read_corpus_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(held(stage(spark, stage_dfs[-1], corpus_dir)))
    *document_dfs, sequences_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in document_dfs)
    input_docs, quality_docs, non_toxic_docs, deduped_docs, span_deduped_docs = (
        dict(collect_multiset(df, "doc_id", "text").keys()) for df in document_dfs
    )

    assert non_toxic_docs.items() < quality_docs.items() < input_docs.items()
    assert deduped_docs.keys() == {
        min_doc_id
        for _, _, min_doc_id in reference_duplicate_groups(non_toxic_docs.items())
    }
    span_removals = reference_span_removals(deduped_docs.items(), 50)
    assert span_deduped_docs == {
        doc_id: text.decode(errors="ignore")
        for doc_id, _, text in span_removals
        if text
    }

    expected_token_count = sum(
        len(reference_token_ids(queries.WORD_TOKENIZER, text)) + 1
        for text in span_deduped_docs.values()
    )
    packed_rows = sequences_df.orderBy("sequence_id").collect()
    assert sum(row.n_tokens for row in packed_rows) == expected_token_count
    assert {
        doc_id for row in packed_rows for doc_id in row.doc_ids
    } == span_deduped_docs.keys()
    assert (
        corpus_pipeline.run(spark, corpus_dir).orderBy("sequence_id").collect()
        == packed_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    input_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "No id.")],
    )
    result_df = stage(spark, input_df, corpus_dir)
    if name == "packing":
        doc_id_counts = Counter(
            doc_id for row in result_df.collect() for doc_id in row.doc_ids
        )
        assert (
            doc_id_counts.keys() == {None, *range(len(EDGE_CASE_TEXTS))}
            and doc_id_counts[0] == 2
        )
    else:
        assert result_df.columns == input_df.columns
        assert set(collect_multiset(result_df, "key", "score", "kept")) == {
            ("extra",) * 3
        }
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []
