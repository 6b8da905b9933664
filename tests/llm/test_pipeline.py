import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import BENCHMARK_QUESTION, generate_text, write_corpus
from tillstar.llm import queries
from tillstar.llm.__main__ import main
from tillstar.llm.pieces import tokenizer_path
from tillstar.llm.tables import read_table
from tillstar.scratch import materialize, get_shared_folder


def test_pipeline_drops_or_masks_dirty_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    clean_texts = {
        doc_id: generate_text(doc_id, 100, ("etaoinsh", "ükrzäbmw")[doc_id % 2])
        for doc_id in range(10)
    }
    dirty_texts = {
        10: "12345 !!!",
        11: clean_texts[0],
        12: clean_texts[2].upper() + " one more",
        13: f"{generate_text(13, 60)} {BENCHMARK_QUESTION}",
        # Synthetic email address.
        14: f"{generate_text(14, 60)} ann@example.com",
    }
    documents = [
        (n, text, ("aa", "bb")[n % 2] if n in clean_texts else None)
        for n, text in (clean_texts | dirty_texts).items()
    ]
    rows = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=documents, benchmark=[(1, BENCHMARK_QUESTION)]
        ),
    ).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == [
        *clean_texts.items(),
        (14, f"{generate_text(14, 60)} [EMAIL]"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    for row in rows:
        expected_ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.n_chars) == (
            expected_ids,
            len(expected_ids),
            len(row.text),
        )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert (
        corpus_pipeline.run(spark, empty_corpus).select("doc_id", "token_ids").collect()
        == []
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_corpus, name, stage
):
    documents_df = read_table(spark, odd_corpus, "documents")
    result_df = materialize(stage(spark, documents_df, odd_corpus), name)
    input_ids, output_ids = (
        [row.doc_id for row in df.select("doc_id").collect()]
        for df in (documents_df, result_df)
    )
    expected_dropped_ids = {
        "language_id": {0, 1, 2, 3, 23},
        "near_dedup": {6, 33, 2**63 - 1},
        "decontamination": {7, 8, 20, 22},
    }.get(name, set())
    if name == "language_id":
        assert (
            expected_dropped_ids <= set(input_ids) - set(output_ids) <= set(range(26))
        )
    else:
        assert set(input_ids) - set(output_ids) == expected_dropped_ids
        # Deduplication also drops two repeated rows and a duplicate text with a null ID.
        assert len(input_ids) - len(output_ids) == len(expected_dropped_ids) + 3 * (
            name == "near_dedup"
        )
    assert name == "bpe" or result_df.dtypes == documents_df.dtypes
    assert result_df.where(
        "score != 'extra' or SPANS != 'extra' or row != 'extra'"
    ).isEmpty()


@pytest.mark.parametrize("query", [queries.personal_data, queries.license_notices])
def test_native_operators_use_single_scan_without_udfs_or_shuffles(
    spark, small_dir, query
):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Pandas|Arrow|Exchange|ExistingRDD", plan)
        and plan.count("FileScan") == 1
    )


def without_lowest_id(spark, docs, sf_dir):
    """Stub stage that materializes a scratch table and drops the document with the lowest ID."""
    return materialize(docs, "working").where(
        F.col("doc_id") > docs.agg(F.min("doc_id")).first()[0]
    )


def failing_midway(spark, docs, sf_dir):
    return docs.withColumn(
        "text",
        F.when(F.col("doc_id") == 4, F.raise_error("planted")).otherwise(F.col("text")),
    )


@pytest.fixture
def five_documents(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("five"),
        documents=[(doc_id, "cc by") for doc_id in range(5)],
    )


def test_run_cleans_up_intermediate_tables(spark, monkeypatch, five_documents):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, without_lowest_id) for name in "abc"]
    )
    existing_dirs = set(Path(get_shared_folder(spark)).glob("tillstar-*"))
    result_df = corpus_pipeline.run(spark, five_documents)
    (new_dir,) = set(Path(get_shared_folder(spark)).glob("tillstar-*")) - existing_dirs
    assert new_dir.name.startswith("tillstar-c-") and sorted(
        row.doc_id for row in result_df.collect()
    ) == [3, 4]


def test_rerun_resumes_after_last_completed_stage(
    spark, monkeypatch, capsys, five_documents, tmp_path
):
    argv = ["--input", five_documents, "--output", str(tmp_path / "out")]
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", without_lowest_id), ("b", failing_midway)]
    )
    with pytest.raises(Exception, match="planted"):
        corpus_pipeline.main(argv)
    assert not (tmp_path / "out" / "b").exists()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", failing_midway), ("b", without_lowest_id)]
    )
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out.splitlines()[-3:] == ["documents 5", "a 4", "b 3"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, write_corpus(tmp_path), str(tmp_path / "out"))


def test_cli_runs_query_with_options(spark, monkeypatch, five_documents, tmp_path):
    monkeypatch.setattr("tillstar.llm.__main__.build_session", lambda: spark)
    main(
        [
            "quality_scores",
            "--input",
            five_documents,
            "--output",
            str(tmp_path / "out"),
            "--threshold",
            "0.6",
        ]
    )
    scores_df = spark.read.parquet(str(tmp_path / "out")).select("score", "predicted")
    assert scores_df.collect() == [(0.5, 0)] * 5
