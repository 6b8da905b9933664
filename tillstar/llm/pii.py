"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as Luhn or mod-97 checks them, and context keywords adjust
their score. Each row is processed independently, so this takes a single scan with no shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import (
    quoted_columns,
    with_struct_fields,
    evaluate_once,
    replace_spans,
    prefix_sums,
    sanitized_text,
)

# Scores are computed as integer points out of 100.
SUPPORT_POINTS, DOUBT_POINTS = 35, 20
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20


class Detector(NamedTuple):
    """Matching, validation and scoring rules for one PII type."""

    kind: str
    pattern: str  # Java regex; must not match the empty string
    hint: str  # cheap prefilter regex found in every match, so most texts skip the full pattern
    confirm: Callable[[Column], Column]
    points: int
    supporting: Sequence[str] = ()  # lowercase context keywords that raise the score
    doubting: Sequence[
        str
    ] = ()  # lowercase context keywords that suggest a false positive


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    return evaluate_once(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return evaluate_once(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod97(iban),
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_secret(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


# Possessive quantifiers, and lookbehinds that try each character run only once, keep matching linear-time
# and avoid stack overflows. They do not change what is matched.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirm=lambda match: F.lit(True),
        points=90,
        supporting=("email", "mail", "contact"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        confirm=_is_ip,
        points=70,
        supporting=("ip", "address", "host", "server", "client"),
        doubting=("version", "release", "build", "section"),
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9][0-9 -]{12}",
        confirm=_is_card,
        points=80,
        supporting=("card", "credit", "debit", "visa", "mastercard", "amex"),
        doubting=("isbn", "order", "tracking", "serial"),
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        confirm=_is_phone,
        points=70,
        supporting=("phone", "tel", "call", "mobile", "fax"),
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})\b",
        hint=r"[0-9](?<=[A-Z]{2}[0-9])",
        confirm=_is_iban,
        points=85,
        supporting=("iban", "account", "bank", "transfer"),
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint=r"-[0-9]{2}-",
        confirm=_is_ssn,
        points=30,
        supporting=("ssn", "social security"),
        doubting=("order", "part", "invoice"),
    ),
    Detector(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{32,}+",
        hint=r"[0-9](?:[A-Za-z0-9_+/-]{16}|(?<=[A-Za-z0-9_+/-]{16}))",
        confirm=_is_secret,
        points=30,
        supporting=("token", "secret", "key", "apikey", "password", "bearer"),
        doubting=("public", "commit", "checksum", "hash", "http", "https"),
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = 0.5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add a ``spans`` column with the ``start``, exclusive ``end``, ``kind`` and ``score`` of each PII match.

    Offsets are zero-based and measured in code points. Spans are ordered by detector, then by start. Each detector
    takes its leftmost non-overlapping matches, and drops any that fail validation without retrying substrings.
    Spans of different kinds may overlap. At the default ``min_score``, every validated email, ip, card, phone and
    iban is reported, while an ssn or secret requires a supporting keyword. Empty or null texts have no spans.
    """
    return with_struct_fields(
        documents, F.struct(_detect_spans(min_score, detectors).alias("spans"))
    )


def mask_personal_data(
    documents: DataFrame,
    min_score: float = 0.5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts with no detected PII, including nulls, are unchanged.
    """

    def placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    text = F.make_valid_utf8(F.col("text").cast("string"))
    masked = evaluate_once(
        _detect_spans(min_score, detectors),
        lambda spans: replace_spans(text, spans, placeholder),
    )
    return with_struct_fields(documents, F.struct(masked.alias("text"))).select(
        *quoted_columns(documents)
    )


def _detect_spans(min_score: float, detectors: Sequence[Detector]) -> Column:
    scored = evaluate_once(
        sanitized_text(),
        lambda text: F.concat(
            *(_scored_matches(text, detector) for detector in detectors)
        ),
    )
    return F.filter(scored, lambda span: span["score"] >= min_score)


def _scored_matches(text: Column, detector: Detector) -> Column:
    """Return a scored span for each match, or null for a match that fails validation.

    Spark does not expose match offsets, so they are computed from the cumulative lengths of the matches and the
    gaps between them. The gaps also provide the context for scoring.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(CONTEXT_BEFORE))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_AFTER))
            span = F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.lit(detector.kind).alias("kind"),
                _score_context(
                    F.lower(F.concat_ws(" ", before, after)), detector
                ).alias("score"),
            )
            return F.when(detector.confirm(matches[index]), span)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(prefix_sums(segment_lengths), build_span)

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    gaps = F.split(text, detector.pattern)
    parts = F.struct(matches.alias("matches"), gaps.alias("gaps"))
    return F.when(
        text.rlike(detector.hint), evaluate_once(parts, build_spans)
    ).otherwise(F.array())


def _score_context(context: Column, detector: Detector) -> Column:
    points = F.lit(detector.points)
    for keywords, adjustment in (
        (detector.supporting, SUPPORT_POINTS),
        (detector.doubting, -DOUBT_POINTS),
    ):
        if keywords:
            points += F.when(
                context.rlike(f"(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])"),
                adjustment,
            ).otherwise(0)
    return F.least(points, F.lit(100)) / 100
