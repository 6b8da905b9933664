"""Document quality filtering: two fixed thresholds, followed by gradient-boosted trees over text statistics.

Words are split on ASCII whitespace. Statistics and scores are computed in a single scan with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.batches import (
    NON_SPACE,
    Words,
    with_text_fields,
    byte_mask,
    run_start_mask,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    to_utf8_buffer,
)
from tillstar.llm.samples import sample_labelled_documents
from tillstar.llm.trees import Forest, fit_forest

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Model features as (statistic, denominator, monotonic constraint). Increasing a feature never raises the score
# if its constraint is -1, and never lowers it if its constraint is 1.
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_digits", "word_chars", -1),
)

_BYTE_MASKS = {
    name: bytes(byte in charset for byte in range(256))
    for name, charset in {
        # Skip UTF-8 continuation bytes so each character is counted once.
        "word_chars": [
            byte for byte in range(256) if NON_SPACE[byte] and byte >> 6 != 0b10
        ],
        "n_symbols": b"#*$%&|<>",
        "n_capitals": string.ascii_uppercase.encode(),
        "n_punctuation": string.punctuation.encode(),
        "n_digits": string.digits.encode(),
    }.items()
}
_NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))


def train_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> Forest:
    """Train the model to predict ``labels.quality`` from at most ``sample_size`` documents.

    The sample comes from :func:`sample_labelled_documents`. Features are computed on the executors, so no text is
    collected to the driver. If there are no labels, only the fixed thresholds reject documents.
    """

    def extract_features(texts: pa.Array) -> dict:
        return {"features": list(_build_features(compute_text_statistics(texts)))}

    featurized = with_text_fields(
        sample_labelled_documents(documents, labels, sample_size),
        extract_features,
        "features array<double>",
    )
    sample = featurized.drop("text").toArrow().sort_by("draw")
    features = np.array(sample["features"].to_pylist()).reshape(-1, len(FEATURES))
    return fit_forest(
        features,
        sample["good"].to_numpy(),
        [constraint for _, _, constraint in FEATURES],
    )


def apply_quality_rules(
    documents: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add columns for the text statistics, ``base_failed``, the model's ``score`` and ``kept``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    - ``kept``: ``base_failed`` is false and ``score`` is at least ``min_score``.

    Empty or null texts have zero counts and therefore fail.
    """

    def score_batch(texts: pa.Array) -> dict:
        stats = compute_text_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
        )
        failed = (stats["n_words"] < min_words) | is_repetitive
        score = model.predict(_build_features(stats))
        return {
            **stats,
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }

    stats_schema = ", ".join(f"{name} long" for name in REPORTED_STATISTICS)
    return with_text_fields(
        documents,
        score_batch,
        f"{stats_schema}, base_failed boolean, kept boolean, score double",
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the quality rules."""
    data, offsets = to_utf8_buffer(texts)
    words = split_words(data, offsets, NON_SPACE)
    lines = split_words(data, offsets, _NON_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    n_lines = segment_sums(has_words, lines.bounds)

    def count_distinct(text_ids: np.ndarray, value_ids: np.ndarray) -> np.ndarray:
        keys = np.sort(text_ids << 32 | value_ids)
        return np.bincount(keys[run_start_mask(keys)] >> 32, minlength=len(texts))

    return {
        **{
            name: segment_sums(byte_mask(data, table), offsets)
            for name, table in _BYTE_MASKS.items()
        },
        "n_words": np.diff(words.bounds),
        "n_distinct_words": count_distinct(
            offsets_to_segment_ids(words.bounds), words.symbols
        ),
        "n_repeat_words": segment_sums(_repeated_trigram_mask(words), words.bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - count_distinct(
            offsets_to_segment_ids(lines.bounds)[has_words], lines.symbols[has_words]
        ),
    }


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.bounds)
    word_ids = words.symbols.astype(np.int64)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    keys = (
        mix64(text_ids[:-2] << 32 | word_ids[:-2]).view(np.int64)
        ^ (word_ids[1:-1] << 32 | word_ids[2:])
    )[starts]
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask


def _build_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[name] / np.maximum(stats.get(denominator, 1), 1)
            for name, denominator, _ in FEATURES
        ]
    )
