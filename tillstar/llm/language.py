"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training is one scan that sums n-gram counts per task and then across tasks. The model is one matrix of
log-probabilities, whose size depends on the number of languages and not on the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    iter_chunks,
    apply_text_udf,
    segment_sums,
    to_utf8_buffer,
)
from tillstar.llm.columns import with_struct_fields, unique_column_name, sanitized_text
from tillstar.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# N-grams are counted in 2**_BUCKET_BITS hash buckets, which are merged if the matrix would exceed its size limit.
_BUCKET_BITS = 17
_SPACE = ord(" ")
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# Sentinel bucket in which tasks report their document counts.
_DOC_COUNT_BUCKET = -1


class LanguageModel(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray  # one row per language and one column per bucket


def train_language_model(
    documents: DataFrame, smoothing: float = 0.1, model_bytes: int = 128 << 20
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Return an empty model if there are none.

    The matrix is capped at ``model_bytes``. With the default, the bucket count is reduced above 256 languages.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna(subset="lang")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket int, count long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")),
        "ngrams",
    )
    doc_counts = (
        totals.filter(F.col("bucket") == _DOC_COUNT_BUCKET).toArrow().sort_by("lang")
    )
    if not len(doc_counts):
        return LanguageModel([], np.zeros(0), np.zeros((0, 1), np.float32))

    n_buckets = 1 << min(
        _BUCKET_BITS, max(1, model_bytes // (4 * len(doc_counts))).bit_length() - 1
    )
    rebucketed = totals.filter(F.col("bucket") != _DOC_COUNT_BUCKET).groupBy(
        "lang", (F.col("bucket") % n_buckets).alias("bucket")
    )
    cells = rebucketed.agg(F.sum("count").cast("float").alias("count")).toArrow()
    counts = np.zeros((len(doc_counts), n_buckets), np.float32)
    counts[
        pc.index_in(cells["lang"], doc_counts["lang"]).to_numpy(),
        cells["bucket"].to_numpy(),
    ] = cells["count"].to_numpy()
    counts += smoothing
    counts /= counts.sum(axis=1, keepdims=True)
    priors = doc_counts["count"].to_numpy()
    return LanguageModel(
        doc_counts["lang"].to_pylist(), np.log(priors / priors.sum()), np.log(counts)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred``, the most likely language of the text, and ``score``, its probability.

    The prediction is "und" with a score of 0 if the text has no letters or the model has no languages.
    Ties are broken alphabetically.
    """
    return with_struct_fields(
        documents, _predict_language(documents.sparkSession, model)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any known language) with at least ``min_score``.

    An empty model cannot classify anything, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitized_text().rlike(r"\p{L}"))
    pred_col = unique_column_name(documents, "prediction")
    predictions = with_struct_fields(
        documents,
        F.struct(_predict_language(documents.sparkSession, model).alias(pred_col)),
    )
    is_target_language = F.col(pred_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col(pred_col)["score"] >= min_score)
    ).drop(pred_col)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    log_probs_bc = spark.sparkContext.broadcast(model.log_probabilities)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors

    def predict(texts: pa.Array) -> dict:
        if not len(log_priors):
            return {
                "lang_pred": labels.repeat(len(texts)),
                "score": np.zeros(len(texts)),
            }
        code_points, bounds = _normalize_code_points(texts)
        log_likelihood = np.zeros((len(log_priors), len(texts)))
        for buckets, row_offsets in _iter_ngram_matrices(
            code_points, bounds, log_probs_bc.value.shape[1]
        ):
            log_likelihood += [
                segment_sums(log_probs.take(buckets), row_offsets)
                for log_probs in log_probs_bc.value
            ]
        # Each n-gram length covers the same characters, so average the log-likelihoods to avoid overcounting.
        log_joint = log_likelihood / MAX_NGRAM_LENGTH + log_priors[:, None]
        score = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letters = (
            segment_sums(np.strings.isalpha(code_points.view("U1")), bounds) > 0
        )
        return {
            "lang_pred": labels[np.where(has_letters, log_joint.argmax(axis=0), -1)],
            "score": score * has_letters,
        }

    return apply_text_udf(predict, "lang_pred string, score double")


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the lowercased, space-padded texts, with ASCII non-letters mapped to spaces."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    utf32 = (
        to_utf8_buffer(padded)[0]
        .translate(_ASCII_NON_LETTERS_TO_SPACE)
        .decode()
        .encode("utf-32-le")
    )
    return np.frombuffer(utf32, np.uint32), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def _iter_ngram_matrices(
    code_points: np.ndarray, bounds: np.ndarray, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-bucket matrix for each n-gram length, as CSR column indices and row offsets.

    Space unigrams and n-grams with consecutive spaces are skipped, so no n-gram crosses a text boundary.
    """
    is_space = code_points == _SPACE
    is_valid_pair = ~(is_space[:-1] & is_space[1:])
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    is_valid = np.ones(len(code_points), bool)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if offset:
            is_valid = is_valid[:-1] & is_valid_pair[offset - 1 :]
        starts = np.flatnonzero(is_valid if offset else ~is_space)
        yield (hashes.take(starts) & np.uint32(n_buckets - 1)).astype(
            np.intp
        ), np.searchsorted(starts, bounds)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_buckets = 1 << _BUCKET_BITS
    ngram_counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
    doc_counts = Counter()
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        for language in chunk.field("lang").unique().to_pylist():
            texts = chunk.field("text").filter(pc.equal(chunk.field("lang"), language))
            doc_counts[language] += len(texts)
            for buckets, _ in _iter_ngram_matrices(
                *_normalize_code_points(texts), n_buckets
            ):
                ngram_counts[language] += np.bincount(buckets, minlength=n_buckets)
    for language, counts in ngram_counts.items():
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets) + 1),
                "bucket": np.append(nonzero_buckets, _DOC_COUNT_BUCKET).astype(
                    np.int32
                ),
                "count": np.append(counts[nonzero_buckets], doc_counts[language]),
            }
        )
