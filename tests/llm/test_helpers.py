"""Tests for the batch and column helpers shared by the operators."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    CHUNK_BYTES,
    NON_SPACE,
    iter_chunks,
    limit_arrow_batch_size,
    split_words,
    to_utf8_buffer,
)
from tillstar.llm.columns import (
    with_struct_fields,
    replace_spans,
    prefix_sums,
    sanitized_text,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("aé \n", max_size=200), max_size=6), max_size=4),
    st.integers(1, 1500),
)
def test_chunking_and_word_splitting_preserve_text_order_and_boundaries(
    batches, chunk_bytes
):
    chunks = list(
        iter_chunks((pa.array(batch, pa.string()) for batch in batches), chunk_bytes)
    )
    assert [text for chunk in chunks for text in chunk.to_pylist()] == sum(batches, [])
    for chunk in chunks:
        assert sum(len(text.encode()) for text in chunk.to_pylist()[:-1]) < chunk_bytes
        words = split_words(*to_utf8_buffer(chunk), NON_SPACE)
        decoded_words = words.vocabulary.take(words.symbols).to_pylist()
        expected = [text.encode().split() for text in chunk.to_pylist()]
        assert [
            decoded_words[start:end]
            for start, end in zip(words.bounds, words.bounds[1:])
        ] == expected


def test_prefix_sums_carry_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 700)]
    df = spark.createDataFrame(
        pa.table({"values": pa.array(arrays, pa.list_(pa.int32()))})
    )
    assert [row[0] for row in df.select(prefix_sums(F.col("values"))).collect()] == [
        [*accumulate(v)] for v in arrays
    ]


def test_replaces_nested_overlapping_and_adjacent_spans(spark):
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    spans = pa.array([[(7, 8), (1, 5), (2, 3), (4, 6), (8, 9)]], pa.list_(span_type))
    df = spark.createDataFrame(pa.table({"text": ["🙂12345\ufeff78é"], "spans": spans}))
    replaced = replace_spans(F.col("text"), F.col("spans"), lambda span: F.lit("_"))
    assert df.select(replaced).first()[0] == "🙂_\ufeff__é"


def test_struct_fields_overwrite_existing_columns_case_insensitively(spark):
    df = spark.range(1).selectExpr("id as SCORE", "2 as `a.b`")
    assert with_struct_fields(
        df, F.struct((F.col("score") + 1).alias("score"))
    ).first().asDict() == {"a.b": 2, "score": 1}


def test_malformed_utf8_becomes_replacement_characters(spark):
    assert (
        spark.range(1)
        .selectExpr("string(X'61FF62') as text")
        .select(sanitized_text())
        .first()[0]
        == "a\ufffdb"
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 2000, numPartitions=1).selectExpr(
        "repeat('x', 4000) as text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    assert max(row.n for row in sizes_df.collect()) < 2 * CHUNK_BYTES

    session.conf.set(config_key, "5m")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "5m"
