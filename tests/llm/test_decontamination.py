import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import tables
from tests.llm.corpus import (
    BENCHMARK_QUESTION,
    assert_rows_equal,
    make_documents_df,
    read_rows,
)
from tillstar.llm.decontamination import (
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from tillstar.llm.fm_index import FMIndex, suffix_array
from tillstar.llm.queries import benchmark_overlap
from tillstar.llm.tables import read_table


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_overlap_matches_brute_force(spark, any_corpus):
    ngram_index = defaultdict(set)
    for item_id, text in read_rows(any_corpus, "benchmark", "item_id", "text"):
        words = extract_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, ngram_index))

    def compute_overlap(words):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if tuple(words[i : i + n]) in ngram_index
        ]
        matched_positions = {pos for i, n in matches for pos in range(i, i + n)}
        items = sorted(
            {
                str(item)
                for i, n in matches
                for item in ngram_index[tuple(words[i : i + n])] - {None}
            }
        )
        return (
            len(words),
            len(matched_positions),
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            bool(matched_positions),
        )

    expected = [
        (doc_id, *compute_overlap(extract_words(text)))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert_rows_equal(benchmark_overlap(spark, any_corpus), schema, expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5)),
    st.lists(st.integers(0, 9), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(text, pattern, sample_interval):
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text, int), sample_interval)
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_results_are_independent_of_shard_and_block_size(
    spark, odd_corpus, broadcast_bytes
):
    documents_df, benchmark_df = (
        read_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    )
    expected = find_contamination(documents_df, benchmark_df).collect()
    with tables.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        actual = find_contamination(
            documents_df, benchmark_df, shard_bytes=300, block_bytes=150
        ).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_redacts_or_drops_contaminated_documents(spark):
    benchmark_df = make_documents_df(spark, [BENCHMARK_QUESTION]).withColumnRenamed(
        "doc_id", "item_id"
    )
    documents_df = make_documents_df(
        spark,
        [
            None,
            "é clean",
            f"é 🙂 {BENCHMARK_QUESTION.upper()}? Yes: {BENCHMARK_QUESTION}",
        ],
    )
    redacted = redact_contamination(documents_df, benchmark_df).collect()
    assert redacted == [
        (0, None),
        (1, "é clean"),
        (2, "é 🙂 [REMOVED]? Yes: [REMOVED]"),
    ]
    assert drop_contaminated(documents_df, benchmark_df).collect() == redacted[:2]
    assert (
        drop_contaminated(documents_df, benchmark_df.filter("item_id < 0")).count() == 3
    )


def test_merges_overlapping_matches_across_blocks(spark):
    benchmark_df = make_documents_df(
        spark, ["a b", "b c", "c d", "x y"]
    ).withColumnRenamed("doc_id", "item_id")
    result_df = find_contamination(
        make_documents_df(spark, ["a b c d e x y", "e", "c d", "c d"]),
        benchmark_df,
        block_bytes=1,
    )
    assert sorted(
        result_df.select(
            "doc_id", "n_hit", "spans.start", "spans.end", "item_ids"
        ).collect()
    ) == [
        (0, 6, [0, 10], [7, 13], [0, 1, 2, 3]),
        (1, 0, [], [], []),
        (2, 2, [0], [3], [2]),
        (3, 2, [0], [3], [2]),
    ]
