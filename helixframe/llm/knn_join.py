"""Exact nearest neighbours by inner product: a Voronoi join.

Every vector belongs to the cell of its nearest pivot.  From a summary of each
cell (its radius) follows the highest score that it could hold for a query,
and the pivots' own scores tell what a query has for certain.  A query is
copied only to the cells that may improve on that, and solved there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import checkpointed, ship_package

PIVOTS = 64
CHUNK_ROWS = 8192
#: Up to this bound of the scores, 64-bit floating point holds every sum exactly.
EXACT = 2.0 ** 52


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exactly."""
    if len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _assign(pivots: np.ndarray):
    """Cell of each vector, its part of the cell, and its distance from the pivot, rounded up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (pivots.astype(np.float64) ** 2).sum(axis=1)
        for batch in batches:
            vectors = _matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
            near = (norms - 2 * (vectors @ pivots.T)).argmin(axis=1) if len(vectors) else np.zeros(0, np.int64)
            distance = np.sqrt(((vectors - pivots[near]) ** 2).sum(axis=1)) * (1 + 1e-9) + 1e-6
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(near, pa.int32()), pa.array(distance)],
                                             ["id", "vector", "cell", "distance"])
    return run


def _route(pivots: np.ndarray, pivot_ids: np.ndarray, cells: np.ndarray, radius: np.ndarray, k: int):
    """The cells that may hold one of the ``k`` best for each query, with the score to reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _matrix(batch["vector"], pivots.shape[1])
            scores = _scores(queries, pivots)
            own = batch["id"].to_numpy()[:, None] == pivot_ids
            certain = np.where(own, np.iinfo(np.int64).min, scores)
            floor = np.sort(certain, axis=1)[:, -k] if len(pivots) >= k else np.full(len(queries), np.iinfo(np.int64).min)
            norm = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
            most = scores[:, cells] + norm[:, None] * radius + 1
            query, cell = np.nonzero(most >= floor[:, None])
            rows = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays(
                [rows["id"], rows["vector"], pa.array(cells[cell], pa.int32()), pa.array(floor[query])],
                ["id", "vector", "cell", "floor"])
    return run


def _solve(k: int, width: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, ids = _matrix(left["vector"].combine_chunks(), width), left["id"].to_numpy()
        others = right["id"].to_numpy()
        order = np.argsort(others, kind="stable")
        vectors, others = _matrix(right["vector"].combine_chunks(), width)[order], others[order]
        floor, found = left["floor"].to_numpy(), []
        for at in range(0, len(queries), 512):
            part = slice(at, at + 512)
            scores = _scores(queries[part], vectors)
            able = (scores >= floor[part, None]) & (ids[part, None] != others)
            for i in np.flatnonzero(able.any(axis=1)).tolist():
                place = np.flatnonzero(able[i])
                if len(place) > k:  # the k-th score keeps its ties, in order of id
                    own = scores[i, place]
                    place = place[own >= np.partition(own, -k)[-k]]
                    place = place[np.argsort(-scores[i, place], kind="stable")[:k]]
                found.append((np.full(len(place), ids[at + i]), others[place], scores[i, place]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, itself left out.

    Both tables hold ``id`` (long) and ``vector`` (array of long).  Ties go to
    the lower id.  Vectors that are null or hold nulls take no part; where
    lengths differ, missing components count as zero.  A query gets all
    others if there are fewer than ``k``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "query_id long, rank int, vec_id long, score long"
    whole = "id is not null and vector is not null and forall(vector, x -> x is not null)"
    vectors, queries = vectors.select("id", "vector").where(whole), queries.select("id", "vector").where(whole)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow().combine_chunks()
    if not drawn.num_rows:
        return spark.createDataFrame([], schema)
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0])
    points, ids = _matrix(drawn["vector"].combine_chunks(), width), drawn["id"].to_numpy()
    placed = checkpointed(vectors.mapInArrow(_assign(points), "id long, vector array<long>, cell int, distance double"))
    summary = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).toPandas()
    cells, radius = summary["cell"].to_numpy(), summary["radius"].to_numpy()
    routed = checkpointed(queries.mapInArrow(_route(points, ids, cells, radius, k),
                                             "id long, vector array<long>, cell int, floor long"))
    # cells and their queries are dealt out in chunks, each pair of chunks to one task
    asked = {r["cell"]: r["count"] for r in routed.groupBy("cell").count().collect()}
    parts = spark.createDataFrame([(int(c), -(-int(n) // CHUNK_ROWS), -(-asked.get(int(c), 0) // CHUNK_ROWS))
                                   for c, n in zip(cells, summary["n"], strict=True)], "cell int, chunks int, blocks int")

    def dealt(df: DataFrame, own: str, other: str, first: str, second: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(first)
        return df.join(F.broadcast(parts.where("blocks > 0")), "cell").select(
            *df.columns, mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(second))

    asking = dealt(routed, "blocks", "chunks", "block", "chunk").groupBy("cell", "chunk", "block")
    held = dealt(placed.drop("distance"), "chunks", "blocks", "chunk", "block").groupBy("cell", "chunk", "block")
    found = asking.cogroup(held).applyInArrow(_solve(k, width), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
