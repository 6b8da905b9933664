import re

import pytest

from tests.llm.corpus import assert_rows_equal, make_documents_df, read_rows
from tillstar.llm.licenses import NOTICE_TEMPLATES, LicenseTemplate, scan_licenses
from tillstar.llm.queries import license_notices

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def expected_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (i, label)
        for label, p in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(p)] == p
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_mentions_match_brute_force(spark, any_corpus):
    schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string"
    expected = [
        (doc_id, *expected_mentions(text or ""))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert_rows_equal(license_notices(spark, any_corpus), schema, expected)


def test_detects_each_notice_at_correct_word_offset(spark):
    documents_df = make_documents_df(
        spark,
        [
            f"Some file. {template.text.upper()} The end"
            for template in NOTICE_TEMPLATES
        ],
    )
    for row, template in zip(
        scan_licenses(documents_df).collect(), NOTICE_TEMPLATES, strict=True
    ):
        assert (2, template.label, 1.0) in row.notices


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    expected = {
        "Under the MIT license": {"mit"},
        "Permission is hereby granted, free of charge, to anyone who is obtaining a copy of the software": {
            "mit"
        },
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this software": set(),
        "Licensed under the Apache License, Version 1.1": set(),
        "released under the mit roof": set(),
        "the GNU General Public License as published by the Free Software Foundation, version 3": {
            "gpl",
            "gpl-3.0",
        },
    }
    rows = scan_licenses(make_documents_df(spark, list(expected))).collect()
    assert {
        row.text: {notice.label for notice in row.notices} for row in rows
    } == expected
    assert 0.7 <= rows[1].notices[0].score < 1


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("mit", "MIT")])
