"""Exact nearest neighbours by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. Vectors of
one pivot and a narrow range of distances, an annulus, share a bound on their
product with a query: it follows from the triangle inequality. A query first
looks into the most promising annuli until it has enough neighbours, and then
only into those whose bound reaches its last neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.common import read, stored

#: Pivots, drawn from the vectors by a hash of the id, and annuli of each; the index has no more cells than their product.
PIVOTS, ANNULI = 64, 24
#: Vectors and queries that are multiplied at a time.
VECTORS, QUERIES = 4096, 2048


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


class Index:
    """Pivots and, for each annulus in use, its size and the largest distance and norm in it."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        apart = self.distances(pivots)
        self.width = max(1e-9, float(np.median(apart)) * 1.5 / ANNULI)
        self.cells = pd.DataFrame({"cell": [], "n": [], "nearest": [], "farthest": [], "norm": []})

    def distances(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * x @ self.pivots.T))

    def keys(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and distance from the cell's pivot."""
        far = self.distances(x)
        pivot = far.argmin(1)
        far = far[np.arange(len(x)), pivot]
        return pivot * ANNULI + np.minimum(far / self.width, ANNULI - 1).astype(np.int64), far

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest product each query can have with a vector of each cell."""
        pivot = self.cells.cell.to_numpy(np.int64) // ANNULI
        nearest, farthest, norm = (self.cells[c].to_numpy() for c in ("nearest", "farthest", "norm"))
        square, apart = (queries**2).sum(1)[:, None], self.distances(queries)[:, pivot]
        least = np.maximum(0, np.maximum(apart - farthest, nearest - apart))
        by_distance = (square + norm**2 - least**2) / 2
        by_angle = (queries @ self.pivots.T)[:, pivot] + np.sqrt(square) * farthest
        bound = np.minimum(by_distance, by_angle)
        return bound + 1e-6 * (1 + np.abs(bound))


def top_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64) -> DataFrame:
    """The ``k`` largest products of every query with all other vectors: (query_id, rank, id_col, score).

    Components count as floor(``scale`` * x), so scores are whole numbers; equal
    scores rank by smaller id. Rows without an id, and vectors that are null or
    have null or non-finite components, take no part; a shorter vector ends in
    zeros. Rows with the query's own id are no neighbours of it, and a repeated
    query id is asked once.
    """
    spark = vectors.sparkSession
    valid = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.expr("id is not null and size(x) > 0 and not exists(x, c -> c is null or isnan(c) or abs(c) = double('inf'))")
    )
    empty = "query_id long, rank int, id long, score long"
    sample = valid.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], empty).withColumnRenamed("id", id_col)
    width = valid.agg(F.max(F.size("x"))).first()[0]

    def whole(lists) -> np.ndarray:
        out = np.zeros((len(lists), width))
        for row, x in zip(out, lists, strict=True):
            row[: len(x)] = x
        return np.floor(out * scale)

    index = Index(np.unique(whole(sample.x), axis=0))
    shared = spark.sparkContext.broadcast(index)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = whole([v.values.to_numpy() for v in batch.column("x")])
                cell, far = shared.value.keys(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("asks"), pa.array(cell), pa.array(far), pa.array(np.sqrt((x**2).sum(1))), pa.array([v.tobytes() for v in x], pa.binary())],
                    ["id", "asks", "cell", "far", "norm", "x"],
                )

    keyed = stored(valid.mapInArrow(key, "id long, asks boolean, cell long, far double, norm double, x binary"), "vectors")
    index.cells = keyed.groupBy("cell").agg(F.count("*").alias("n"), F.min("far").alias("nearest"), F.max("far").alias("farthest"), F.max("norm").alias("norm")).toPandas().sort_values("cell")
    indexed = spark.sparkContext.broadcast(index)
    parts = F.broadcast(spark.createDataFrame([(int(cell), int(-(-n // VECTORS))) for cell, n in zip(index.cells.cell, index.cells.n, strict=True)], "cell long, parts long"))
    members = keyed.join(parts, "cell").select("id", "x", "cell", F.pmod(F.xxhash64("id", "x"), "parts").alias("part"))
    queries = keyed.where("asks").dropDuplicates(["id"])
    groups = max(1, -(-queries.count() // QUERIES))
    queries = queries.select("id", "x", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("asked"))

    def visits(first: bool):
        """The cells that each query looks into: until they hold k others, or the rest that may hold better ones than ``least``."""

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = indexed.value.cells
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    bounds = indexed.value.bounds(_matrix(part.column("x").to_pylist()))
                    order = np.argsort(-bounds, axis=1)
                    before = np.cumsum(cells.n.to_numpy()[order], axis=1) - cells.n.to_numpy()[order]
                    seen = np.zeros(bounds.shape, bool)
                    np.put_along_axis(seen, order, before < k + 1, axis=1)
                    if not first:
                        seen = ~seen & (bounds >= np.nan_to_num(part.column("least").to_numpy(zero_copy_only=False).astype(float), nan=-np.inf)[:, None])
                    query, cell = np.nonzero(seen)
                    query = pa.array(query)
                    yield pa.RecordBatch.from_arrays([*(part.column(c).take(query) for c in ("id", "x", "asked")), pa.array(cells.cell.to_numpy(np.int64)[cell])], ["id", "x", "asked", "cell"])

        return choose

    def multiply(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        held = held.sort_values("id")
        ids, own = held.id.to_numpy(), asked.id.to_numpy()
        scores = _matrix(asked.x) @ _matrix(held.x).T
        scores[own[:, None] == ids] = -np.inf
        ranked = scores * len(ids) - np.arange(len(ids))  # smaller ids first among equals
        best = np.argpartition(-ranked, min(k, len(ids)) - 1, axis=1)[:, :k]
        out = pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "id": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()})
        return out[np.isfinite(out.score)].astype("int64")

    def answered(queries: DataFrame, first: bool) -> DataFrame:
        asked = queries.mapInArrow(visits(first), "id long, x binary, asked long, cell long")
        asked = asked.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        held = members.join(asked.select("cell", "part", "asked").distinct(), ["cell", "part"])
        held = held.select("id", "x", *[F.col(c).alias(f"held_{c}") for c in ("cell", "part", "asked")])
        return asked.groupBy("cell", "part", "asked").cogroup(held.groupBy("held_cell", "held_part", "held_asked")).applyInPandas(multiply, "query_id long, id long, score long")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = stored(best(answered(queries, True)), "neighbours")
    last = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    rest = answered(queries.join(last, "id", "left"), False)
    return best(near.drop("rank").unionByName(rest)).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
