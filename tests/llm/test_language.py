import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_rows_equal,
    make_documents_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tillstar.llm.language import (
    MAX_NGRAM_LENGTH,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tillstar.llm.queries import document_languages

TRAINING_ROWS = [
    ("aa", "The cat, the hat"),
    ("aa", "that mat"),
    ("bb", "Die Katze hat Mäuse"),
]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def ngrams(text):
    padded = " " + re.sub(r"[\x00-\x40\x5b-\x60\x7b-\x7f]", " ", text.lower()) + " "
    candidates = (
        padded[i : i + n]
        for n in range(1, MAX_NGRAM_LENGTH + 1)
        for i in range(len(padded) - n + 1)
    )
    return [ngram for ngram in candidates if ngram != " " and "  " not in ngram]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(TRAINING_ROWS, "lang string, text string").coalesce(2)
    )


def test_scores_match_reference_naive_bayes(spark, model):
    def compute_joint_score(language, text):
        training_texts = [sample for lang, sample in TRAINING_ROWS if lang == language]
        counts = Counter(ngram for sample in training_texts for ngram in ngrams(sample))
        total = counts.total() + 0.1 * model.log_probabilities.shape[1]
        log_likelihood = sum(
            math.log((counts[ngram] + 0.1) / total) for ngram in ngrams(text)
        )
        return len(training_texts) * math.exp(log_likelihood / MAX_NGRAM_LENGTH)

    for row in identify_languages(
        make_documents_df(spark, ["hat", "MÄUSE!", "a  cat", "e", "die, hat"]), model
    ).collect():
        scores = {
            language: compute_joint_score(language, row.text)
            for language in ("aa", "bb")
        }
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-4
        )


def test_filter_drops_non_alphabetic_low_confidence_and_other_language_texts(
    spark, model
):
    documents_df = make_documents_df(spark, ["the cat", "die Mäuse", "12", None, "q"])
    assert [
        row.doc_id
        for row in filter_by_language(documents_df, model, min_score=0.9).collect()
    ] == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(documents_df, model, ["bb"]).collect()
    ] == [1]


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(
        row.held_out == held_out(row.doc_id) and 0 < row.score <= 1 for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_training_excludes_held_out_documents(spark, tmp_path):
    documents = [
        (
            n,
            generate_text(n, 20, "xyz" if held_out(n) else "abc"),
            "xx" if held_out(n) else "aa",
        )
        for n in range(20)
    ]
    predictions = document_languages(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    assert any(row.held_out for row in predictions) and {
        row.lang_pred for row in predictions
    } == {"aa"}


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_language_is_undetermined_iff_text_has_no_letters(request, spark, tables):
    corpus_dir = request.getfixturevalue(tables)
    undetermined_expr = "lang_pred = 'und' and score = 0 as und"
    result_df = document_languages(spark, corpus_dir).selectExpr(
        "doc_id", "held_out", undetermined_expr
    )
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text in documents
    ]
    assert_rows_equal(
        result_df, "doc_id bigint, held_out boolean, und boolean", expected
    )


def test_filter_without_labels_drops_only_non_alphabetic_texts(spark):
    documents_df = make_documents_df(spark, ["words", "12"]).withColumn(
        "lang", F.lit(None)
    )
    model = train_language_model(documents_df)
    assert [
        row.lang_pred for row in identify_languages(documents_df, model).collect()
    ] == ["und", "und"]
    assert [
        row.doc_id for row in filter_by_language(documents_df, model).collect()
    ] == [0]


def test_model_respects_size_limit(spark):
    documents_df = make_documents_df(
        spark, [generate_text(1, 50, "abc"), generate_text(2, 50, "xyz")]
    ).withColumn("lang", F.col("doc_id"))
    model = train_language_model(documents_df, model_bytes=3000)
    assert model.log_probabilities.nbytes <= 3000
    assert [
        row.lang_pred for row in identify_languages(documents_df, model).collect()
    ] == ["0", "1"]
