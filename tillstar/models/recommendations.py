"""Product recommendations from a truncated SVD of who bought what (Cremonesi, Koren and Turrin, 2010).

The model is a DataFrame with one short vector per product. It is learned by joins and map-side sums over the
purchase histories, so unlike alternating least squares it never gathers the buyers of a popular product in one
place, and ids may be any size. All that the application's own process holds is a matrix of rank by rank.

The functions that run in tasks are nested, so they travel with the task.
"""

from collections.abc import Iterator
from datetime import date, timedelta
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup
from tillstar.scratch import materialize

_NUM_ITERATIONS = 3
# A direction with eigenvalue e counts e / (e + _SHRINKAGE). Without that, a model that keeps every direction of a
# small catalogue would only reproduce the histories.
_SHRINKAGE = 0.02
# About how many customers and products one task scores against each other at a time.
_TILE_SIZE = 2048


def recommend_products(
    sales: DataFrame,
    products: DataFrame,
    k: int = 10,
    holdout_days: int = 180,
    rank: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Each customer's ``k`` best products among those they have not bought, by ``position``.

    Every such product is scored, and ties go to the lower id. The model has ``rank`` directions, or all that the
    histories span if those are fewer. The last ``holdout_days`` are kept from it, and ``bought_later`` tells whether
    the customer bought the product in them; pass 0 to learn from all sales.
    """
    histories = _build_purchase_histories(sales, products, holdout_days)
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return (
        _top_k_per_tile(histories, *_fit_product_factors(histories, rank, seed), k)
        .select(
            "customer_id",
            position.alias("position"),
            "product_id",
            "score",
            "bought_later",
        )
        .filter(F.col("position") <= k)
    )


def _build_purchase_histories(
    sales: DataFrame, products: DataFrame, holdout_days: int
) -> DataFrame:
    """Per customer, the sets of products ``bought`` up to the cutoff and ``later``, which the catalogue bounds."""
    listed = lookup(sales, products.select("product_id"), "product_id", "left_semi")
    lines = materialize(
        listed.select("customer_id", "transaction_date", "product_id").dropna(),
        "purchases",
    )
    cutoff = (
        lines.agg(F.max("transaction_date")).first()[0] or date.today()
    ) - timedelta(holdout_days)
    in_history = F.col("transaction_date") <= cutoff
    histories = lines.groupBy("customer_id").agg(
        F.collect_set(F.when(in_history, F.col("product_id"))).alias("bought"),
        F.collect_set(F.when(~in_history, F.col("product_id"))).alias("later"),
    )
    return materialize(histories.filter("size(bought) > 0"), "histories")


def _fit_product_factors(
    histories: DataFrame, rank: int, seed: int
) -> tuple[DataFrame, int]:
    """Each product's ``vector`` and ``scale``, and the length of the vectors.

    These are the leading eigenvectors of the co-purchase matrix, which is never formed. Subspace iteration runs on
    twice the rank to converge sooner. Products are scaled down by the root of their buyers and customers by their
    breadth, so that the vectors capture tastes rather than best sellers.
    """
    purchases = histories.selectExpr("explode(bought) as product_id")
    width = 2 * rank
    draws = f"transform(sequence(1, {width}), axis -> xxhash64(product_id, axis, {seed}) / {2.0**63}) as vector"
    factors = (
        purchases.groupBy("product_id")
        .count()
        .selectExpr("product_id", "sqrt(count) as scale", draws)
    )
    for _ in range(_NUM_ITERATIONS):
        image = materialize(
            _multiply_co_purchase_matrix(
                histories, materialize(factors, "factors"), width
            ),
            "image",
        )
        directions, eigenvalues = _principal_directions(image, width)
        factors = _rotate_factors(image, directions / eigenvalues)
        width = len(eigenvalues)
    weights = np.sqrt(eigenvalues / (eigenvalues + _SHRINKAGE))
    return materialize(
        _rotate_factors(image, (directions / eigenvalues * weights)[:, :rank]),
        "factors",
    ), min(rank, width)


def _aggregate_by_dimension(aggregate: str, width: int) -> Column:
    return F.expr(
        f"array({', '.join(aggregate.format(axis) for axis in range(width))})"
    )


def _with_customer_vectors(
    histories: DataFrame, factors: DataFrame, width: int
) -> DataFrame:
    """Add each customer's ``taste``: the mean of the scaled vectors of the products that they bought."""
    owned = lookup(
        histories.selectExpr("customer_id", "explode(bought) as product_id"),
        factors,
        "product_id",
        "inner",
    )
    taste = _aggregate_by_dimension("sum(vector[{}] / scale) / count(*)", width).alias(
        "taste"
    )
    return histories.join(owned.groupBy("customer_id").agg(taste), "customer_id")


def _multiply_co_purchase_matrix(
    histories: DataFrame, factors: DataFrame, width: int
) -> DataFrame:
    """The scaled co-purchase matrix times the factors, which for each product is the scaled sum of buyers' tastes."""
    vector = _aggregate_by_dimension("sum(taste[{}]) / sqrt(count(*))", width).alias(
        "vector"
    )
    purchases = _with_customer_vectors(histories, factors, width).selectExpr(
        "explode(bought) as product_id", "taste"
    )
    return purchases.groupBy("product_id").agg(
        F.expr("sqrt(count(*)) as scale"), vector
    )


def _principal_directions(
    factors: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors, as columns, and the falling singular values that are not numerically zero."""

    def partial_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, width)
            yield pa.record_batch(
                {
                    "cell": np.arange(width * width),
                    "value": (vectors.T @ vectors).ravel(),
                }
            )

    cells = factors.select("vector").mapInArrow(
        partial_grams, "cell long, value double"
    )
    gram = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    squares, directions = np.linalg.eigh(
        gram.reshape(width, width) if len(gram) else np.eye(width)
    )
    kept = np.flatnonzero(squares > 1e-12 * squares[-1])[::-1]
    return directions[:, kept], np.sqrt(squares[kept])


def _rotate_factors(factors: DataFrame, matrix: np.ndarray) -> DataFrame:
    def rotate(vectors: pa.Array) -> pa.Array:
        rotated = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.FixedSizeListArray.from_arrays(rotated.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return factors.withColumn("vector", F.arrow_udf(rotate, "array<double>")("vector"))


def _top_k_per_tile(
    histories: DataFrame, factors: DataFrame, width: int, k: int
) -> DataFrame:
    """Each customer's ``k`` best unbought products within each block of the catalogue, with their scores."""
    customer_blocks, product_blocks = (
        max(1, ceil(side.count() / _TILE_SIZE)) for side in (histories, factors)
    )
    customers = _with_customer_vectors(histories, factors, width).selectExpr(
        "*",
        f"pmod(xxhash64(customer_id), {customer_blocks}) as customer_block",
        f"explode(sequence(0L, {product_blocks - 1})) as product_block",
    )
    products = factors.selectExpr(
        "*",
        f"explode(sequence(0L, {customer_blocks - 1})) as customer_block",
        f"pmod(xxhash64(product_id), {product_blocks}) as product_block",
    )

    def choose(buyers: pa.Table, offers: pa.Table) -> pa.Table:
        offers = offers.sort_by("product_id")
        ids = offers["product_id"].to_numpy()

        def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
            return vectors.combine_chunks().flatten().to_numpy().reshape(-1, width)

        def listed(name: str) -> np.ndarray:
            lists = buyers[name].combine_chunks()
            marks = np.zeros((len(buyers), len(ids)), bool)
            found = lists.flatten().to_numpy()
            here = np.isin(found, ids)
            marks[
                lists.value_parent_indices().to_numpy()[here],
                np.searchsorted(ids, found[here]),
            ] = True
            return marks

        # Rounding keeps the order of summation from deciding between products that tie.
        scores = (
            matrix(buyers["taste"])
            @ matrix(offers["vector"]).T
            * offers["scale"].to_numpy()
        ).round(9)
        scores[listed("bought")] = -np.inf
        least = (
            np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
        )
        tied = scores == least
        picks = np.nonzero(
            ((scores > least) | tied & (tied.cumsum(axis=1) <= k)) & np.isfinite(scores)
        )
        columns = (
            buyers["customer_id"].take(picks[0]),
            ids[picks[1]],
            scores[picks],
            listed("later")[picks],
        )
        return pa.table(
            columns, names=["customer_id", "product_id", "score", "bought_later"]
        )

    tile = ("customer_block", "product_block")
    schema = "customer_id bigint, product_id bigint, score double, bought_later boolean"
    return (
        customers.groupBy(*tile)
        .cogroup(products.groupBy(*tile))
        .applyInArrow(choose, schema)
    )
