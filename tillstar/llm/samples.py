"""Size-limited sampling of labelled documents for classifiers trained in a single process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import sanitized_text
from tillstar.operators.dedupe import dedupe_keep_first


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``text``, ``good`` and ``draw`` for up to ``sample_size`` documents whose ``labels.quality`` is 0 or 1.

    ``draw`` is a hash of the id and the lowest hashes are selected, so the sample is uniform and deterministic.
    An id with conflicting labels is treated as low quality, an id with multiple texts uses the first in sort
    order, and null ids and labels are ignored.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(sample_size)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return dedupe_keep_first(
        sampled_docs.select(sanitized_text().alias("text"), "good", "draw"),
        "draw",
        ["text"],
    )
