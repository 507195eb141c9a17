"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on random lines, and a block of vectors keeps one
sorted array per line. A query opens a window around its own projection on
each line and counts how often every vector falls into one. Windows widen step
by step (virtual rehashing) until enough vectors have collided on the needed
number of lines; those are then measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.frames import stored

LINES = 64
#: Collisions on this share of the lines make a vector a candidate.
THRESHOLD = 0.66
#: Half widths of the windows, in units of a unit vector's projection.
WIDTHS = tuple(0.7 * 1.2**k for k in range(12))
#: A query stops widening once this share of a block, and this many vectors, are candidates.
MEASURED, MEASURED_ROWS = 0.1, 1000
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 20_000


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """``(query_id, vec_id, cosine)``: up to ``k`` nearest of a block for every query, nearest first.

    ``ids`` must ascend. A query never finds its own id.
    """
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit = vectors / norms[:, None]
    lines = np.random.default_rng(11).normal(size=(vectors.shape[1], LINES))
    places = (unit @ lines).T
    order = np.argsort(places, axis=1, kind="stable")
    places = np.take_along_axis(places, order, axis=1)
    query_norms = np.sqrt((queries * queries).sum(axis=1))
    centres = (queries / query_norms[:, None]) @ lines
    least = min(len(ids), max(MEASURED_ROWS, math.ceil(MEASURED * len(ids))))
    need = math.ceil(THRESHOLD * LINES)
    windows = [np.stack([np.searchsorted(places[j], [centres[:, j] - w, centres[:, j] + w]) for j in range(LINES)]) for w in WIDTHS]
    for i in range(len(queries)):
        counts = np.zeros(len(ids), dtype=np.int64)
        inside = [(0, 0)] * LINES
        for step in windows:
            reached = []
            for line, (low, high), (a, b) in zip(order, step[:, :, i].tolist(), inside, strict=True):
                reached += [line[low:a], line[b:high]] if a < b else [line[low:high]]
            counts += np.bincount(np.concatenate(reached), minlength=len(ids))
            inside = step[:, :, i].tolist()
            near = np.flatnonzero(counts >= need)
            if len(near) >= least:
                break
        else:
            near = np.arange(len(ids))  # few rows, or a query far from all: measure the block
        near = near[ids[near] != query_ids[i]]
        cosines = (vectors[near] @ queries[i]) / (norms[near] * query_norms[i])
        for at in np.lexsort((ids[near], -cosines))[:k].tolist():
            yield int(query_ids[i]), int(ids[near[at]]), float(cosines[at])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_vectors(vectors: DataFrame, k: int = 5, query_every: int = 50, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest by cosine of every query found.

    Queries are the rows whose id is divisible by ``query_every``; all rows but
    the query itself are candidates, ties go to the smaller id. Rows without an
    id, and vectors that are null, empty, zero or hold null or non-finite
    numbers, take no part; all others must have one length. Of equal vectors
    only the ``k + 1`` smallest ids can be among the nearest, so the rest are
    left out of the index. Repeated rows count once.
    """
    numbers = F.transform(F.col(embedding), lambda x: x.cast("double"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), numbers.alias("v")).where(F.col("id").isNotNull() & fine)
    rows = stored(rows.dropDuplicates(["id", "v"]), "vectors")
    queries = rows.where(F.col("id") % query_every == 0)
    copies = Window.partitionBy("v").orderBy("id")
    indexed = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    n, m = indexed.count(), queries.count()
    blocks, turns = max(1, math.ceil(n / BLOCK_VECTORS)), max(1, math.ceil(m / BLOCK_QUERIES))
    # Every block of vectors meets every block of queries, each pair in a task of its own.
    indexed = indexed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    queries = queries.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left = left.sort_values("id")
            found = list(search_block(_matrix(left["v"]), left["id"].to_numpy(), _matrix(right["v"]), right["id"].to_numpy(), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = indexed.groupBy(F.col("block").cast("int"), F.col("turn").cast("int")).cogroup(queries.groupBy(F.col("block").cast("int"), F.col("turn").cast("int"))).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
