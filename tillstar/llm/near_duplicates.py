"""Near-duplicate detection using MinHash LSH, star-graph candidate generation and exact Jaccard verification.

1. Hash each text into one LSH bucket per band. Rows with identical shingle sets collapse into a single node.
2. Pick the most connected member of each shared bucket as its hub. A hub and the members of its buckets form a star,
   so a node has at most one candidate edge per band regardless of bucket size.
3. Partition each star into bounded-size tiles that all include the hub. Each task verifies edges on the full shingle
   sets, and also links members that are similar to each other but not to the hub.
4. Compare members still disconnected from their hub across tiles, so partitioning a star loses no connections.

Texts are scanned twice and never shuffled; only the shingle sets of nodes that share a bucket are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    apply_text_udf,
)
from tillstar.llm.bloom import BloomFilter, digest
from tillstar.llm.columns import sanitized_text
from tillstar.llm.minhash import (
    MinHasher,
    fingerprint,
    shingle_sets,
    meets_jaccard_threshold,
    find_spanning_edges,
)
from tillstar.operators.dedupe import dedupe_keep_first
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import get_shuffle_partitions
from tillstar.scratch import materialize

# Fixed overhead per member, measured in shingles, so the tile size also limits the number of members.
_MEMBER_SHINGLES = 256
_MIN_TILE_SHINGLES = 1 << 16
_FILTER_BYTES = 64 << 20
_EDGES_PER_BATCH = 10_000


class MinHashConfig(NamedTuple):
    """MinHash LSH parameters. A pair with similarity s is missed with probability (1 - s ** rows) ** bands: by default
    2 in a million at the threshold and 1 in 200 million at 0.8. Use more bands or fewer rows for a lower ``percent``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    tile_shingles: int = (
        1 << 20
    )  # approximate limit on shingles a task compares at once; does not affect the result


def near_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two texts are linked if the Jaccard similarity of
    their shingle sets meets the threshold. ``component_id`` is the lowest id in the row's connected component, and
    ``kept`` is true if that is the row's own id. Null texts and texts with no words are never linked.
    Rows are compared by text even if their ids are equal, and null ids sort last.
    """
    return _assign_representatives(documents, config).select(
        F.col("row.doc_id"),
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row with the lowest id from each of the :func:`near_duplicate_groups`, preserving all columns.

    A size-limited Bloom filter tracks rows that are exact duplicates or are not their group's representative. Only
    rows that match it are shuffled and resolved exactly; the rest go straight from the scan to the output.
    """
    by_row = _assign_representatives(documents, config).groupBy(
        _identity_digest(F.col("row")).alias("digest")
    )
    row_stats = by_row.agg(
        F.expr("any(row = leader) as leads"), F.expr("count(*) as repeats")
    )
    duplicates = materialize(
        row_stats.filter("repeats > 1 or not leads").drop("repeats"), "contested"
    )
    maybe_duplicate = BloomFilter(
        duplicates, duplicates.count(), probes=7, max_bytes=_FILTER_BYTES
    ).admits(F.col("digest"))

    rows = documents.select(
        _identity_digest(_row_identity()).alias("digest"), F.struct("*").alias("fields")
    )
    tiebreaker = F.xxhash64(F.col("fields").dropFields("text").cast("string"))
    deduped = dedupe_keep_first(
        rows.filter(maybe_duplicate), "digest", [tiebreaker]
    ).join(duplicates, "digest", "left")
    return (
        rows.filter(~maybe_duplicate)
        .select("fields.*")
        .union(deduped.filter("leads is not false").select("fields.*"))
    )


def _row_identity() -> Column:
    """Build a row key shared only by rows with the same id and text. A group's smallest key is its representative."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )


def _identity_digest(identity: Column) -> Column:
    return digest(identity.cast("string"))


def _assign_representatives(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's key (``row``), ``n_shingles`` and group representative (``leader``)."""
    sketches = materialize(_compute_sketches(documents, config), "sketches")
    nodes = materialize(
        dedupe_keep_first(sketches.filter("n_shingles > 0"), "fingerprint", ["row"]),
        "nodes",
    )
    components = _find_components(
        documents, materialize(_find_candidates(nodes), "candidates"), config
    )

    clustered = _with_components(nodes.select("node", "fingerprint", "row"), components)
    representatives = _join_aggregate(
        clustered,
        clustered.groupBy("component").agg(F.min("row").alias("leader")),
        "component",
    )
    non_empty_docs = sketches.filter("n_shingles > 0").join(
        representatives.select("fingerprint", "leader"), "fingerprint"
    )
    empty_docs = sketches.filter("n_shingles = 0").withColumn("leader", F.col("row"))
    return non_empty_docs.unionByName(empty_docs).select("row", "n_shingles", "leader")


def _join_aggregate(df: DataFrame, aggregated: DataFrame, join_key: str) -> DataFrame:
    """Join a DataFrame to its own aggregate. Materializing the aggregate lets AQE split skewed partitions."""
    return df.join(materialize(aggregated, join_key), join_key)


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_sketches(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    hasher = MinHasher(config.bands, config.rows)

    def sketch_batch(texts: pa.Array) -> dict:
        doc_shingles = shingle_sets(texts, config.shingle_words)
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        buckets = hasher.buckets(
            [shingles for shingles in doc_shingles if len(shingles)]
        )
        return {
            "n_shingles": sizes,
            "fingerprint": [fingerprint(shingles) for shingles in doc_shingles],
            "buckets": to_list_array(
                buckets.ravel(), lengths_to_offsets((sizes > 0) * config.bands)
            ),
        }

    sketch_columns = F.inline(
        F.array(
            apply_text_udf(
                sketch_batch, "n_shingles long, fingerprint binary, buckets array<long>"
            )
        )
    )
    return documents.select(_row_identity().alias("row"), sketch_columns).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared ``buckets`` and those buckets' total size as ``weight``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = _join_aggregate(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    node_weights = collisions.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("weight")
    )
    return nodes.drop("buckets").join(node_weights, "node")


def _find_components(
    documents: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with a verified edge."""
    num_candidates, total_cost = candidates.agg(
        F.count("*"), F.sum(F.col("n_shingles") + _MEMBER_SHINGLES)
    ).first()
    # Also cap the tile size at the average workload per task.
    cost_per_task = max(
        (total_cost or 0) // get_shuffle_partitions(documents.sparkSession),
        _MIN_TILE_SHINGLES,
    )
    config = config._replace(tile_shingles=min(config.tile_shingles, cost_per_task))
    node_shingles = materialize(
        _compute_candidate_shingles(
            documents, candidates, num_candidates, config.shingle_words
        ),
        "sets",
    )

    members = candidates.select(
        "node", "n_shingles", "weight", F.explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("weight", "node"))["node"].alias("hub")
    )
    hub_members = (
        _join_aggregate(members, hubs, "bucket")
        .select("hub", "node", "n_shingles")
        .distinct()
    )
    stars = _with_slice_counts(
        materialize(
            hub_members.withColumn("probe", F.col("node") == F.col("hub")), "stars"
        ),
        config,
    )
    edges = _verify_candidate_pairs(
        stars.withColumn("component", F.col("node")), node_shingles, config.percent
    )
    components = connected_components(edges)

    split_stars = stars.filter("slices > 1").select("hub", "node", "n_shingles")
    if split_stars.isEmpty():
        return components
    unresolved = _find_unresolved_members(
        _with_components(split_stars, components), node_shingles, config.percent
    )
    if unresolved.filter("probe").isEmpty():
        return components
    cross_tile_edges = _verify_candidate_pairs(
        _with_slice_counts(unresolved, config), node_shingles, config.percent
    )
    return (
        components
        if cross_tile_edges.isEmpty()
        else connected_components(components.union(cross_tile_edges))
    )


def _compute_candidate_shingles(
    documents: DataFrame, candidates: DataFrame, num_candidates: int, shingle_words: int
) -> DataFrame:
    """Return ``node`` and ``shingles`` for each candidate. A Bloom filter avoids re-shingling most other texts."""
    candidate_keys = candidates.select(
        "node", _identity_digest(F.col("row")).alias("digest")
    )
    bloom_filter = BloomFilter(
        candidate_keys, num_candidates, probes=7, max_bytes=_FILTER_BYTES
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            (batch.filter(bloom_filter.passes(batch["digest"])) for batch in batches),
            CHUNK_BYTES,
        ):
            doc_shingles = shingle_sets(chunk.field("text"), shingle_words)
            shingles = to_list_array(
                np.concatenate(doc_shingles).view(np.int64),
                lengths_to_offsets([len(hashes) for hashes in doc_shingles]),
            )
            yield pa.record_batch(
                {"digest": chunk.field("digest"), "shingles": shingles}
            )

    texts = documents.select(
        _identity_digest(_row_identity()).alias("digest"),
        sanitized_text().alias("text"),
    )
    shingled = dedupe_keep_first(
        texts.mapInArrow(shingle_batches, "digest binary, shingles array<long>"),
        "digest",
        ["digest"],
    )
    return shingled.join(candidate_keys, "digest").select("node", "shingles")


def _with_slice_counts(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Add slice counts for each star's members (``slices``) and probes (``probe_slices``); drop stars with no probe."""
    tile_fraction = (F.col("n_shingles") + _MEMBER_SHINGLES) / config.tile_shingles
    slice_counts = members.groupBy("hub").agg(
        F.least(F.ceil(F.sum(tile_fraction)), F.count("*")).alias("slices"),
        F.least(
            F.ceil(F.sum(F.when(F.col("probe"), tile_fraction))), F.count_if("probe")
        ).alias("probe_slices"),
    )
    return _join_aggregate(members, slice_counts.filter("probe_slices > 0"), "hub")


def _verify_candidate_pairs(
    members: DataFrame, node_shingles: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return verified edges between components, using one tile per (probe slice, member slice) pair in each star."""

    def tile_id(probe_slice: Column, member_slice: Column) -> Column:
        return probe_slice * F.col("slices") + member_slice

    def slice_id(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def all_slice_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    tiles = F.transform(
        all_slice_ids("probe_slices"),
        lambda probe_slice: tile_id(probe_slice, slice_id("slices")),
    )
    probe_tiles = F.transform(
        all_slice_ids("slices"),
        lambda member_slice: tile_id(slice_id("probe_slices"), member_slice),
    )
    tiles = F.when(F.col("probe"), F.array_union(tiles, probe_tiles)).otherwise(tiles)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groupby(_iter_tile_rows(batches), itemgetter(0)):
            _, component_ids, shingles = zip(*rows)
            pairs = find_spanning_edges(
                shingles, np.array(component_ids), threshold_percent
            )
            edges += [
                {"one": component_ids[src], "other": component_ids[dst]}
                for src, dst in pairs
            ]
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(edges)
                edges = []
        if edges:
            yield pa.RecordBatch.from_pylist(edges)

    tiled = members.join(node_shingles, "node").select(
        "hub", F.explode(tiles).alias("tile"), "probe", "component", "shingles"
    )
    ordered = tiled.repartition("hub", "tile").sortWithinPartitions(
        "hub", "tile", F.desc("probe")
    )
    return materialize(ordered.mapInArrow(find_edges, "one long, other long"), "links")


def _iter_tile_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], int, np.ndarray]]:
    for batch in batches:
        shingles = np.split(
            batch["shingles"].flatten().to_numpy(),
            np.cumsum(batch["shingles"].value_lengths()),
        )
        yield from zip(
            zip(batch["hub"].to_pylist(), batch["tile"].to_pylist()),
            batch["component"].to_pylist(),
            shingles,
        )


def _find_unresolved_members(
    members: DataFrame, node_shingles: DataFrame, threshold_percent: int
) -> DataFrame:
    """Find members that could still connect two components of a star. Those outside the hub's component are probes.

    Only shingles that occur in multiple components can contribute to such an edge. Counting them takes linear time
    and gives an upper bound on similarity. This prunes, with no false negatives, the many texts that only share a
    passage and the near-duplicates just below the threshold.
    """
    star_stats = members.groupBy("hub").agg(
        F.max(F.when(F.col("node") == F.col("hub"), F.col("component"))).alias(
            "hub_component"
        ),
        F.min("n_shingles").alias("smallest"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    members = materialize(
        _join_aggregate(members, star_stats.filter("mixed"), "hub"), "mixed"
    )
    nodes = members.select("node", "component").distinct()
    shingles = nodes.join(node_shingles, "node").select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    shared_counts = (
        _join_aggregate(
            shingles.drop("component"), shingle_flags.filter("crosses"), "shingle"
        )
        .groupBy("node")
        .count()
    )
    min_combined_size = F.col("n_shingles") + F.greatest("smallest", "count")
    candidates = members.join(shared_counts, "node").filter(
        meets_jaccard_threshold(F.col("count"), min_combined_size, threshold_percent)
    )
    is_probe = (F.col("component") != F.col("hub_component")).alias("probe")
    return materialize(
        candidates.select("hub", "node", "n_shingles", "component", is_probe),
        "unsettled",
    )
