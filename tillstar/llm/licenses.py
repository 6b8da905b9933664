"""Detect licence notices with a positional inverted index of rare words, using only built-in Spark functions.

Each notice template is indexed by its words with the highest inverse document frequency across templates. A
posting records the word's offset in the template, so each occurrence in a file votes for a candidate start
position. Candidates with at least two votes are verified against the required key phrases. The index is a literal
in the query plan and all work is per row, so detection takes one scan and no shuffle.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import (
    typed_literal,
    with_struct_fields,
    evaluate_once,
    lower_ascii,
    sanitized_text,
)

# Digits, lower-case letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseTemplate(NamedTuple):
    """The reference text of a licence notice, at least two words long.

    Without ``key_phrases`` the text must match word for word. Otherwise only the key phrases must match exactly.
    """

    label: str
    text: str
    key_phrases: Sequence[str] = ()


# Phrases that indicate a licence family regardless of context.
MENTION_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Standard notice texts, with SPDX-style labels.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "GNU Affero General Public License", ["affero general public"]
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ["apache license", "2.0"],
    ),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ["source and binary forms", "are permitted"],
    ),
    LicenseTemplate(
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 International License",
        ["commons attribution 4.0"],
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ["gnu general public license", "version 2"],
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ["gnu general public license", "version 3"],
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ["permission to use", "with or without fee"],
    ),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ["lesser general public"]
    ),
    LicenseTemplate("mit", "Released under the MIT License", ["mit license"]),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ["hereby granted", "free of charge"],
    ),
    LicenseTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ["mozilla public license", "2.0"],
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ["unencumbered software", "public domain"],
    ),
)

_INDEXED_WORDS = 6
# Number of extra words searched on each side of the expected span, for templates with key phrases.
_SLACK_WORDS = 10


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*MENTION_TEMPLATES, *NOTICE_TEMPLATES),
    min_score: float = 0.7,
) -> DataFrame:
    """Append ``n_words`` and ``notices``, which holds each match's 0-based start ``word``, ``label`` and ``score``.

    Matching ignores punctuation and ASCII case. The score is the fraction of the template's words in the match
    window. All matches are reported, ordered by position and then template. They may overlap, and a notice with
    inserted words may match at two nearby positions. An empty or null text has no words and no notices.
    """
    postings = _build_inverted_index(templates)
    index = typed_literal(
        postings, "map<string, array<struct<template: int, offset: int>>>"
    )
    compiled_templates = typed_literal(
        [_compile_template(template) for template in templates],
        "array<struct<label: string, length: int, slack: int, words: array<string>, phrases: array<string>>>",
    )

    def find_notices(words: Column) -> Column:
        def get_votes(word: Column, position: Column) -> Column:
            def to_vote(posting: Column) -> Column:
                return F.struct(
                    (position - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                )

            return F.when(word.isin(*postings), F.transform(index[word], to_vote))

        votes = F.sort_array(F.flatten(F.array_compact(F.transform(words, get_votes))))
        verified = F.transform(
            evaluate_once(votes, _candidate_positions),
            lambda candidate: _verify_match(
                words, candidate["start"], compiled_templates[candidate["template"]]
            ),
        )
        notices = F.filter(verified, lambda notice: notice["score"] >= min_score)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), notices.alias("notices")
        )

    return with_struct_fields(
        documents,
        evaluate_once(
            F.regexp_extract_all(
                evaluate_once(sanitized_text(), lower_ascii), F.lit(WORD_PATTERN), 0
            ),
            find_notices,
        ),
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_inverted_index(
    templates: Sequence[LicenseTemplate],
) -> dict[str, list[dict]]:
    """Map each indexed word to its (template, offset) postings."""
    tokenized = [_words(template.text) for template in templates]
    doc_frequency = Counter(word for words in tokenized for word in set(words))
    postings = defaultdict(list)
    for template_idx, words in enumerate(tokenized):
        if len(words) < 2:
            raise ValueError(
                f"the template {templates[template_idx].text!r} needs at least two words"
            )
        # Break frequency ties in favour of longer words, which tend to be rarer in general text.
        by_rarity = sorted(
            (doc_frequency[word], -len(word), offset)
            for offset, word in enumerate(words)
        )
        for _, _, offset in by_rarity[:_INDEXED_WORDS]:
            postings[words[offset]].append({"template": template_idx, "offset": offset})
    return postings


def _compile_template(template: LicenseTemplate) -> dict:
    words = _words(template.text)
    return {
        "label": template.label,
        "length": len(words),
        "slack": _SLACK_WORDS if template.key_phrases else 0,
        "words": sorted(set(words)),
        "phrases": [
            f" {' '.join(_words(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ],
    }


def _candidate_positions(votes: Column) -> Column:
    """Return the distinct (start, template) candidates with at least two votes. ``votes`` must be sorted."""
    return F.filter(
        votes,
        lambda vote, idx: (vote == F.get(votes, idx + 1))
        & ~vote.eqNullSafe(F.get(votes, idx - 1)),
    )


def _verify_match(words: Column, start: Column, template: Column) -> Column:
    """Return the scored notice at ``start``, or null if a key phrase is missing from the match window."""

    def build_notice(window_words: Column) -> Column:
        passage = F.concat(F.lit(" "), F.array_join(window_words, " "), F.lit(" "))
        score = F.size(F.array_intersect(template["words"], window_words)) / F.size(
            template["words"]
        )
        start_word = F.greatest(start, F.lit(0))
        notice = F.struct(
            start_word.alias("word"),
            template["label"].alias("label"),
            score.alias("score"),
        )
        return F.when(
            F.forall(template["phrases"], lambda phrase: F.contains(passage, phrase)),
            notice,
        )

    window_start = F.greatest(start - template["slack"], F.lit(0))
    return evaluate_once(
        F.slice(
            words,
            window_start + 1,
            start + template["length"] + template["slack"] - window_start,
        ),
        build_notice,
    )
