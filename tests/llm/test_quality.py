"""Tests for the quality rules, the tree ensemble and the compression classifier."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_rows_equal,
    make_documents_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tillstar.llm.compression import score_by_compression, train_compression_model
from tillstar.llm.queries import quality_scores, quality_verdicts
from tillstar.llm.samples import sample_labelled_documents
from tillstar.llm.tables import read_table
from tillstar.llm.trees import fit_forest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def expected_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_statistics_match_brute_force(spark, any_corpus):
    documents = read_rows(any_corpus, "documents", "doc_id", "text")
    verdicts_df = quality_verdicts(spark, any_corpus)
    schema = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean"""
    assert_rows_equal(
        verdicts_df,
        schema,
        [(doc_id, *expected_statistics(text or "")) for doc_id, text in documents],
    )
    assert verdicts_df.filter("kept is null or kept and base_failed").isEmpty()


def test_forest_generalizes_to_held_out_documents(spark, medium_dir, tmp_path):
    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    corpus_dir = write_corpus(
        tmp_path,
        documents=read_rows(medium_dir, "documents", "doc_id", "text"),
        labels=labels[::2],
    )
    test_labels = dict(labels[1::2])
    verdicts = [
        row
        for row in quality_verdicts(spark, corpus_dir).collect()
        if row.doc_id in test_labels and not row.base_failed
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == quality
                    for row in verdicts
                    if test_labels[row.doc_id] == quality
                ]
            )
            >= 0.9
        )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((1500, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        - 2 * features[:, 1]
        + np.sin(9 * features[:, 2])
        > 0
    )

    def compute_slopes(forest, feature_index):
        grid = features[:40, None, :].repeat(50, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(forest.predict(grid.reshape(-1, 3)).reshape(40, 50))

    unconstrained = fit_forest(features, labels, [0, 0, 0])
    constrained = fit_forest(features, labels, [1, -1, 0])
    assert (
        np.mean((unconstrained.predict(features) > 0.5) == labels) > 0.95
        and compute_slopes(unconstrained, 0).min() < -0.05
    )
    assert (
        compute_slopes(constrained, 0).min() >= -1e-12
        and compute_slopes(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_slopes(constrained, 0).max() > 0.05
        and compute_slopes(constrained, 2).min() < -0.05
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark, odd_corpus):
    documents_df = read_table(spark, odd_corpus, "documents")
    labels_df = read_table(spark, odd_corpus, "labels")
    sample = sorted(sample_labelled_documents(documents_df, labels_df, 7).collect())
    assert len(sample) == 7 and sample == sorted(
        sample_labelled_documents(documents_df.repartition(3), labels_df, 7).collect()
    )


def test_compression_scores_are_accurate_and_calibrated_on_held_out_labels(
    spark, medium_dir
):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in quality_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in rows]) >= 0.93
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in rows]) <= 0.04


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = [
        (doc_id, quality ^ held_out(doc_id))
        for doc_id, quality in read_rows(small_dir, "labels", "doc_id", "quality")
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=read_rows(small_dir, "documents", "doc_id", "text"),
        labels=labels,
    )
    assert sorted(quality_scores(spark, flipped_dir).collect()) == sorted(
        quality_scores(spark, small_dir).collect()
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_every_row_gets_a_compression_score(request, spark, tables):
    corpus_dir = request.getfixturevalue(tables)
    valid_expr = "score between 0 and 1 and predicted = int(score >= 0.3) as valid"
    result_df = quality_scores(spark, corpus_dir).selectExpr(
        "doc_id", "held_out", valid_expr
    )
    expected = [
        (doc_id, held_out(doc_id), True)
        for (doc_id,) in read_rows(corpus_dir, "documents", "doc_id")
    ]
    assert_rows_equal(
        result_df, "doc_id bigint, held_out boolean, valid boolean", expected
    )


@pytest.mark.parametrize("quality, score", [("null", 0.5), ("1", 6 / 7)])
def test_score_falls_back_to_prior_with_fewer_than_two_classes(spark, quality, score):
    documents_df = make_documents_df(
        spark, [generate_text(seed, 30) for seed in range(10)]
    )
    model = train_compression_model(
        documents_df, documents_df.selectExpr("doc_id", f"int({quality}) as quality")
    )
    assert [
        row.score for row in score_by_compression(documents_df, model).collect()
    ] == pytest.approx([score] * 10)
