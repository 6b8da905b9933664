"""Tests for PII detection and masking. All addresses, account numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_documents_df,
    read_rows,
    write_corpus,
)
from tillstar.llm.pii import find_personal_data, mask_personal_data
from tillstar.llm.queries import personal_data


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_findings(text):
    # Skip long single-character runs: they contain no PII, and the reference regexes take quadratic time on them.
    text = "" if len(set(text)) < 4 and len(text) > 1000 else text
    spans = [
        [
            f"{pii_type}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    ]
    return *map(len, spans), sha256(",".join(sum(spans, [])).encode()).hexdigest()


def assert_equals_brute_force(spark, corpus_dir):
    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string"
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        personal_data(spark, corpus_dir),
        schema,
        [(doc_id, *expected_findings(text or "")) for doc_id, text in documents],
    )


def test_findings_match_brute_force(spark, any_corpus):
    assert_equals_brute_force(spark, any_corpus)


def test_findings_match_brute_force_on_dense_random_text(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*"10.- +(@a_é🙂", "25", "4111", "256", "1.", "2.", "+1", "b.c"]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=600))) for doc_id in range(200)
    ]
    documents += [
        (doc_id, "".join(rng.choices("0123456789" * 2 + " -.+x", k=600)))
        for doc_id in range(200, 300)
    ]
    assert_equals_brute_force(spark, write_corpus(tmp_path, documents=documents))


def test_detects_ibans_ssns_and_secrets_by_checksum_or_context(spark):
    key = "0123456789abcdef" * 2
    expected = {
        "to GB82 WEST 1234 5698 7654 32 NOW": ["GB82 WEST 1234 5698 7654 32"],
        "to GB82WEST12345698765432.": ["GB82WEST12345698765432"],
        "to GB83WEST12345698765432.": [],
        "SSN: 123-45-6789": ["123-45-6789"],
        "SSN: 000-45-6789": [],
        "item 123-45-6789": [],
        f'API_TOKEN = "{key}"': [key],
        f"monkey {key}": [],
        f"public key {key}": [],
    }
    rows = find_personal_data(make_documents_df(spark, list(expected))).collect()
    assert {
        row.text: [row.text[span.start : span.end] for span in row.spans]
        for row in rows
    } == expected


def test_context_adjusts_confidence_score(spark):
    rows = find_personal_data(
        make_documents_df(
            spark, ["see 192.0.2.1", "192.0.2.1 is the Server", "version 192.0.2.1"]
        )
    ).collect()
    assert [row.spans[0].score for row in rows] == [0.7, 1.0, 0.5]


def test_masking_replaces_only_detected_pii(spark):
    texts = [
        None,
        "",
        "clean é",
        "🙂 a@b.example, +198.51.100.200 and 4111 1111 1111 1111",
    ]
    masked = [
        row.text
        for row in mask_personal_data(make_documents_df(spark, texts)).collect()
    ]
    assert masked == [None, "", "clean é", "🙂 [EMAIL], [PHONE] and [CARD]"]
    assert (
        find_personal_data(
            mask_personal_data(make_documents_df(spark, EDGE_CASE_TEXTS))
        )
        .filter("size(spans) > 0")
        .isEmpty()
    )
