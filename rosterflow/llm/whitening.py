"""Whitening of embeddings from exact integer statistics.

Entries are cut to steps of 1/64, so that sums and cross-products are whole numbers and come out the
same however the rows are spread over tasks. A task shifts each dimension to begin at 0 and packs its
bit planes across rows into 64-bit words: bit r of a word of plane b is bit b of row r. The number of
common bits of two planes, weighted by their places, adds up to the cross-product of two dimensions.
Spark adds the tasks' products; the covariance is centred in whole numbers and only then decomposed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are cut to this many steps a unit, and to steps of at most 2**31 from 0.
STEPS = 64
MOST = float(1 << 31)
#: Components with a smaller share of the largest variance are rounding errors and cannot be scaled to 1.
LEAST_SHARE = 1e-11


def usable(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite entries."""
    return embeddings.filter(F.forall(column, lambda c: F.abs(c) < float("inf")))


def levels(vectors: pa.Array, width: int) -> np.ndarray:
    """The steps of all entries, one row a vector."""
    entries = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    return np.clip(np.floor(entries * STEPS), -MOST, MOST).astype(np.int64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns of ``[1, x]``, summed over the rows, as Python integers.

    The first row and column hold the number of rows and the sums."""
    low = np.concatenate([[0], x.min(axis=0)])
    shifted = np.concatenate([np.ones((1, len(x)), np.int64), x.T - low[1:, None]])
    places = max(int(shifted.max()).bit_length(), 1)
    rows = np.zeros((len(low), places, -(-len(x) // 64) * 64), bool)
    for place in range(places):
        rows[:, place, :len(x)] = (shifted >> place) & 1
    planes = np.packbits(rows.reshape(len(low) * places, -1), axis=1, bitorder="little").view(np.uint64)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = common[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    exact = np.int64 if 2 * places + len(x).bit_length() < 62 else object
    weights = np.array([1 << place for place in range(places)], exact)
    products = common.reshape(-1, places).astype(exact) @ weights
    products = products.reshape(len(low), places, len(low)).transpose(0, 2, 1) @ weights
    # Back from the shifted columns to those of x.
    products, low = products.astype(object), low.astype(object)
    products = products + np.outer(low, products[0])
    return products + np.outer(products[:, 0], low)


@dataclass(frozen=True)
class Whitening:
    """Mean and scaled principal components of ``n`` vectors, in steps; strongest component first.

    ``explained`` is each component's share of the total variance. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(cls, embeddings: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
        """Learn from all usable vectors of the most frequent length; others are left out.

        Only the products of pairs of dimensions come to Spark's driver. Dimensions without variance
        give no component, so that there can be fewer than ``components``."""
        vectors = usable(embeddings, column).select(F.col(column).alias("vector"))
        common = (vectors.groupBy(F.size("vector").alias("width")).count().filter("width > 0")
                  .orderBy(F.desc("count"), "width").first())
        if common is None:
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        width = common["width"]

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(cross_products(levels(batch["vector"], width)) for batch in batches if len(batch))
            if isinstance(total, np.ndarray):
                a, b = np.triu_indices(width + 1)
                yield pa.record_batch({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
                                       "product": pa.array(total[a, b].tolist(), pa.decimal128(38, 0))})

        sums = (vectors.filter(F.size("vector") == width).mapInArrow(products, "a int, b int, product decimal(38,0)")
                .groupBy("a", "b").agg(F.sum("product").alias("product")))
        whole = np.zeros((width + 1, width + 1), object)
        for row in sums.collect():
            whole[row["a"], row["b"]] = whole[row["b"], row["a"]] = int(row["product"])
        return cls.of(whole, components)

    @classmethod
    def of(cls, products: np.ndarray, components: int) -> Whitening:
        """The model of summed ``cross_products``."""
        n, sums = products[0, 0], products[0, 1:]
        covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
        variances, vectors = np.linalg.eigh(covariance)
        strongest = np.argsort(-variances, kind="stable")[:components]
        strongest = strongest[variances[strongest] > LEAST_SHARE * max(variances[-1], 0)]
        projection = vectors[:, strongest] / np.sqrt(variances[strongest])
        errors = projection.T @ covariance @ projection - np.eye(len(strongest))
        return cls(n, sums, projection, variances[strongest] / max(np.trace(covariance), np.finfo(float).tiny),
                   float(np.abs(errors).max(initial=0.0)))

    def apply(self, embeddings: DataFrame, column: str = "embedding") -> DataFrame:
        """All usable rows with ``whitened`` (array<double>, one entry a component) and ``deviation``:
        the sum over dimensions of (n * steps - sum of steps)**2, exact. Columns of these names are replaced."""
        width = len(self.sums)
        rows = usable(embeddings, column).filter(F.size(column) == width)
        n, sums, mean, projection = self.n, self.sums, (self.sums / max(self.n, 1)).astype(float), self.projection

        def whiten(vectors: pa.Array) -> pa.Array:
            x = levels(vectors, width)
            values = (x - mean) @ projection
            whitened = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            far = max(float(np.abs(x).max(initial=0)) * n, *(abs(float(s)) for s in sums)) * 2
            exact = np.int64 if far * far * width < 2.0 ** 62 else object
            apart = x.astype(exact) * n - sums.astype(exact)
            return pa.StructArray.from_arrays([whitened, pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))],
                                              ["whitened", "deviation"])

        if not self.n:
            return rows.withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(0).cast("decimal(38,0)")})
        # So marked, it is not run a second time to find out which arrays are empty.
        found = F.arrow_udf(whiten, "whitened array<double>, deviation decimal(38,0)").asNondeterministic()(column)
        return rows.withColumn("deviation", found).withColumns({"whitened": F.col("deviation.whitened"),
                                                                "deviation": F.col("deviation.deviation")})
