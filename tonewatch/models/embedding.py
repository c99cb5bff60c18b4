"""Low-dimensional spectral embedding of posts, based on word co-occurrence.

Short posts on the same topic rarely share words, but their words occur in similar contexts. The
leading eigenvectors of the regularised word co-occurrence matrix capture this (Qin and Rohe,
"Regularized spectral clustering under the degree-corrected stochastic blockmodel", 2013). The
matrix is never materialised: each subspace iteration multiplies by it in one pass over all posts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.session import ship_library

# Fraction of the weighted mean degree added to each word's degree, so rare cliques do not dominate.
_REGULARISATION = 0.3
# Added to every eigenvalue, so that the iteration favours the positive ones.
_SHIFT = 0.05
_EPSILON = 1e-30


def embed(
    texts: DataFrame,
    weights: DataFrame,
    num_buckets: int,
    dimensions: int,
    num_iterations: int,
    seed: int,
) -> DataFrame:
    """Add a unit-length ``features`` vector computed from each post's ``terms``.

    ``weights`` has the columns (word, posts, weight). Words are hashed into ``num_buckets``
    buckets, which bounds the size of all collected and broadcast data.
    """

    def hash_to_bucket(word: Column | str) -> Column:
        return F.pmod(F.hash(word), F.lit(num_buckets))

    ship_library(texts.sparkSession)
    mean_weight = F.sum(F.col("weight") * F.col("posts")) / F.sum("posts")
    bucket_weights = _as_matrix(
        weights.groupBy(hash_to_bucket("word")).agg(mean_weight), num_buckets
    )[:, 0]
    buckets = F.array_distinct(F.transform("terms", hash_to_bucket)).alias("places")
    hashed_posts = texts.select(buckets)

    degrees = _multiply_cooccurrence(
        hashed_posts, bucket_weights, np.ones((num_buckets, 1))
    ).clip(min=_EPSILON)
    scale = 1 / np.sqrt(
        degrees + _REGULARISATION * np.average(degrees, weights=degrees)
    )
    basis = np.random.default_rng(seed).normal(size=(num_buckets, dimensions))
    for _ in range(num_iterations):
        product = scale * _multiply_cooccurrence(
            hashed_posts, bucket_weights, scale * basis
        )
        basis, _ = np.linalg.qr(product + _SHIFT * basis)
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(scale * basis)

    @F.arrow_udf("array<double>")
    def embed_batch(rows: pa.Array) -> pa.Array:
        vectors = (
            _BagOfWordsMatrix(rows, bucket_weights).times(broadcast_basis.value)
            + _EPSILON
        )
        return pa.array(list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))

    return texts.withColumn("features", array_to_vector(embed_batch(buckets)))


class _BagOfWordsMatrix:
    """A sparse document-term matrix of word weights for a batch of posts, L2-normalised by row."""

    def __init__(self, rows: pa.Array, weights: np.ndarray):
        self.posts = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        self.places = rows.flatten().to_numpy()
        values = weights[self.places]
        self.values = values / np.sqrt(np.bincount(self.posts, values**2))[self.posts]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.posts, self.values * column[self.places])
            for column in matrix.T
        ]
        return np.column_stack(sums)


def _multiply_cooccurrence(
    hashed_posts: DataFrame, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Left-multiply ``matrix`` by the weighted co-occurrence matrix, excluding its diagonal."""
    broadcast_matrix = hashed_posts.sparkSession.sparkContext.broadcast(matrix)
    names = [f"column_{index}" for index in range(matrix.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(broadcast_matrix.value.T)
        for batch in batches:
            rows = _BagOfWordsMatrix(batch["places"], weights)
            for total, column, post_sums in zip(
                sums, broadcast_matrix.value.T, rows.times(broadcast_matrix.value).T
            ):
                context_sums = post_sums[rows.posts] - rows.values * column[rows.places]
                total += np.bincount(
                    rows.places, rows.values * context_sums, len(total)
                )
        nonzero_buckets = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *(total[nonzero_buckets] for total in sums)],
            ["place", *names],
        )

    partial_sums = hashed_posts.mapInArrow(
        multiply_partition, "place long" + "".join(f", {name} double" for name in names)
    )
    product = _as_matrix(partial_sums.groupBy("place").sum(*names), len(matrix))
    broadcast_matrix.destroy()
    return product


def _as_matrix(df: DataFrame, num_buckets: int) -> np.ndarray:
    """Collect (bucket, values...) rows into a dense matrix, filling missing buckets with zeros."""
    buckets, *columns = (column.to_numpy() for column in df.toArrow().columns)
    return np.column_stack(
        [np.bincount(buckets, column, num_buckets) for column in columns]
    )
