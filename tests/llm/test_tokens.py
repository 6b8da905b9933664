"""Tests for byte-pair encoding and token records, using the tokenizers library as the reference."""

import random
import struct
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_rows_equal,
    make_documents_df,
    generate_text,
    read_rows,
)
from tillstar.llm import bpe, queries, token_records
from tillstar.llm.pieces import tokenizer_path


def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def random_texts():
    rng = random.Random(7)
    fragments = [
        *"aaeeths  \n\t.,!?'1É\u0301Σ\u00a0\u2029\x85日🙂",
        "'s",
        "'ll",
        "in",
        "ing",
        "<|endoftext|>",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    characters = [
        chr(code_point)
        for code_point in range(0, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [*texts, " ".join(characters), "".join(characters)]


def test_bpe_matches_reference_tokenizer(spark, any_corpus):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)

    def summarize_round_trip(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    expected = [
        (doc_id, *summarize_round_trip(text or ""))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_rows_equal(queries.bpe_round_trip(spark, any_corpus), schema, expected)


def test_encode_and_decode_match_reference_tokenizer_on_random_text(spark):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    vocabulary = bpe.load_word_bpe(tokenizer_path(queries.WORD_TOKENIZER))
    encoded_df = bpe.encode(
        make_documents_df(spark, ["", " ", *random_texts()]),
        vocabulary,
        chunk_bytes=200,
    )
    for row in bpe.decode(encoded_df, vocabulary).collect():
        assert row.token_ids == tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.token_ids, skip_special_tokens=False)
    invalid_ids_df = spark.sql(
        "select * from values (null), (array(0, null, -1, 999999, 1)) as rows(token_ids)"
    )
    assert [
        row.decoded for row in bpe.decode(invalid_ids_df, vocabulary).collect()
    ] == ["", '! "']


def test_load_word_bpe_rejects_byte_level_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.load_word_bpe(tokenizer_path(queries.BYTE_TOKENIZER))


def test_token_records_are_ordered_and_match_reference_tokenizer(spark, any_corpus):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)

    def summarize_tokens(text):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        return len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))

    result_df = queries.token_records(spark, any_corpus)
    expected = [
        (doc_id, *summarize_tokens(text or ""))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        result_df.drop("start"),
        "doc_id bigint, n_tokens bigint, ids_crc32 bigint",
        expected,
    )
    rows = sorted(
        result_df.collect(),
        key=lambda row: (row.doc_id is not None, row.doc_id or 0, row.start),
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_shuffled_read_across_shards_preserves_records(spark, tmp_path, name):
    texts = random_texts()
    tokenizer = load_reference_tokenizer(name)
    output_dir = str(tmp_path / "token data")
    manifest_df = token_records.write_token_records(
        make_documents_df(spark, texts), tokenizer_path(name), output_dir, 70_000, 4000
    )
    assert manifest_df.count() > 10
    rows = token_records.read_token_records(spark, output_dir, seed=1).collect()
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in sorted(rows)
    ] == expected
    assert [row.start for row in sorted(rows)] == [0, *accumulate(map(len, expected))][
        :-1
    ]
    assert np.mean(np.diff([row.doc_id for row in rows]) == 1) < 0.3


def test_record_layout_matches_spec_and_corruption_is_detected():
    record = token_records.serialize_record(7, np.array([1, 2, 0], "<u2"))
    length, length_checksum, *payload, _ = struct.unpack("<QIq?B3HI", record)
    crc = zlib.crc32(record[:8])
    assert (length, payload) == (16, [7, True, 2, 1, 2, 0])
    assert length_checksum == ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
    for offset in range(len(record)):
        # Deliberately corrupt the record by truncating it or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(token_records.CorruptRecord):
                token_records.unframe(corrupted)


def test_read_fails_on_corrupt_shard_and_write_rejects_existing_output(spark, tmp_path):
    write_args = (
        make_documents_df(spark, [generate_text(1, 50)]),
        tokenizer_path(queries.BYTE_TOKENIZER),
        str(tmp_path),
    )
    token_records.write_token_records(*write_args)
    (shard,) = tmp_path.glob("*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        token_records.read_token_records(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        token_records.write_token_records(*write_args)
