"""Compression-based quality classifier: a text is assigned to the class whose dictionary compresses it better.

One Zstandard dictionary is trained on good text and one on bad text. A text's margin is the difference between its
two compressed sizes, normalized by its length. Isotonic regression calibrates the margin into a probability.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import with_text_fields
from tillstar.llm.samples import sample_labelled_documents
from tillstar.operators.frames import literal_table
from tillstar.schemas import LONG, schema_of
from tillstar.scratch import materialize

_COMPRESSION_LEVEL = 3
_PASSAGE_BYTES = 1024
# Minimum number of passages for Zstandard's trainer. Smaller corpora are used as raw-content dictionaries.
_MIN_PASSAGES = 8
# Added to each text length so that a one-byte difference has little effect on the margin of a very short text.
_DAMPING_BYTES = 64


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    curve: Sequence[tuple[float, float]] = (
        (0.0, 0.5),
    )  # (margin, probability) calibration points, ascending


def train_compression_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    class_bytes: int = 8 << 20,
    dictionary_bytes: int = 110 << 10,
) -> CompressionModel:
    """Train on ``labels.quality`` using at most ``sample_size`` documents from :func:`sample_labelled_documents`.

    Half of each class is used to train the dictionaries, taking whole texts up to ``class_bytes`` per class. The
    held-out remainder is scored on the executors to fit the calibration curve. Without labels every score is 0.5,
    and with a single class every score is close to that class's label.
    """
    sample = materialize(
        sample_labelled_documents(documents, labels, sample_size), "sample"
    )
    sizes = sorted(sample.select("draw", "good", F.octet_length("text")).collect())
    train_keys = (
        [key]
        for is_good in (True, False)
        for key in _select_alternate_samples(sizes, is_good, class_bytes)
    )
    train_keys_df = F.broadcast(
        literal_table(documents.sparkSession, train_keys, schema_of(draw=LONG))
    )

    train_rows = sorted(
        sample.join(train_keys_df, "draw")
        .select("draw", "good", F.col("text").cast("binary"))
        .collect()
    )
    corpora = [
        b"".join(row.text for row in train_rows if row.good == is_good)
        for is_good in (True, False)
    ]
    # Use the same size for both dictionaries to avoid a bias towards the majority class.
    common_size = min(dictionary_bytes, *(len(corpus) // 2 for corpus in corpora))
    model = CompressionModel(
        *(_train_dictionary(corpus, common_size) for corpus in corpora)
    )

    scored = score_by_compression(
        sample.join(train_keys_df, "draw", "left_anti"), model
    )
    holdout = scored.select("good", "margin").toArrow()
    curve = _calibrate(holdout["margin"].to_numpy(), holdout["good"].to_numpy())
    return model._replace(curve=curve or model.curve)


def score_by_compression(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Append the ``margin`` of each text and its ``score``, the probability that it is good.

    An empty or null text gets a margin of 0 and the corresponding calibrated score.
    """

    def score_batch(texts: pa.Array) -> dict:
        compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            )
            for content in (model.good, model.bad)
        ]
        encoded = texts.cast(pa.binary()).to_pylist()
        good_sizes, bad_sizes = (
            np.array([len(compressor.compress(text)) for text in encoded])
            for compressor in compressors
        )
        margin = (bad_sizes - good_sizes) / (
            np.array([len(text) for text in encoded]) + _DAMPING_BYTES
        )
        return {"margin": margin, "score": np.interp(margin, *zip(*model.curve))}

    return with_text_fields(documents, score_batch, "margin double, score double")


def _select_alternate_samples(
    sizes: list[tuple[int, bool, int]], is_good: bool, byte_budget: int
) -> Iterator[int]:
    """Yield the ``draw`` key of every second text in a class, skipping texts over the remaining ``byte_budget``."""
    for key, _, size in [row for row in sizes if row[1] == is_good][::2]:
        if size <= byte_budget:
            byte_budget -= size
            yield key


def _train_dictionary(corpus: bytes, size: int) -> bytes:
    if size < _MIN_PASSAGES * _PASSAGE_BYTES // 2:
        return corpus[: 2 * size]
    passages = [
        corpus[start : start + _PASSAGE_BYTES]
        for start in range(0, len(corpus), _PASSAGE_BYTES)
    ]
    return zstandard.train_dictionary(
        size, passages, k=256, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _calibrate(margins: np.ndarray, is_good: np.ndarray) -> list[tuple[float, float]]:
    """Fit an isotonic regression by pooling adjacent violators, and return both endpoints of each pool.

    Probabilities use Laplace smoothing so that small pools are not overconfident.
    """
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for high, n_good, size in zip(
        unique_margins.tolist(), np.bincount(inverse, is_good).tolist(), counts.tolist()
    ):
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= n_good / size:
            low, _, prev_n_good, prev_size = pools.pop()
            n_good, size = n_good + prev_n_good, size + prev_size
        pools.append((low, high, n_good, size))
    probs = accumulate(((n_good + 1) / (size + 2) for _, _, n_good, size in pools), max)
    return [
        (endpoint, prob)
        for (low, high, _, _), prob in zip(pools, probs)
        for endpoint in (low, high)
    ]
