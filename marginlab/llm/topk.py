"""Exact top-k search by inner product with MaxScore pruning, over shards of vectors."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of one shard, queries of one block, and vectors scored at a time.
SHARD, QUERY_BLOCK, _STEP = 16_384, 4_096, 2_048


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def best_matches(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest inner products with ``query``, as (ids, scores); ties go to the smaller id.

    ``ids`` ascend.  A component's score bound is what it can add at most over
    the worst vector.  Components whose bounds together cannot lift a vector
    over the k-th score are non-essential: all vectors are scored on the others,
    and the rest is looked up only where a vector can still win.
    """
    top_ids, top = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for low in range(0, len(ids), _STEP):
        part, names = vectors[low: low + _STEP], ids[low: low + _STEP]
        ends = np.stack([part.min(axis=0) * query, part.max(axis=0) * query])
        least, bound = ends.min(axis=0), np.abs(ends[1] - ends[0])
        order = np.argsort(-bound, kind="stable")
        open_after = bound[order].sum() - np.cumsum(bound[order]) + least[order].sum() - np.cumsum(least[order])
        lowest = top[-1] if len(top) == k else None
        reach = np.cumsum(bound[order][::-1])[::-1] + least.sum()
        essential = len(order) if lowest is None else int((reach > lowest).sum())
        if not essential and lowest is not None:
            continue
        score = part[:, order[:essential]] @ query[order[:essential]]
        at = np.arange(len(part))
        for first in range(essential, len(order), 8):
            at = at[score[at] + open_after[first - 1] > lowest]
            terms = order[first: first + 8]
            score[at] += part[at[:, None], terms] @ query[terms]
        at = at[names[at] != own]
        if lowest is not None:
            at = at[score[at] > lowest]
        top_ids, top = np.concatenate([top_ids, names[at]]), np.concatenate([top, score[at]])
        keep = np.lexsort((top_ids, -top))[:k]
        top_ids, top = top_ids[keep], top[keep]
    return top_ids, top


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """For every row of ``queries`` its k best rows of ``vectors``: query_id, rank, id and score.

    Components become floor(scale * x).  Rows without an id, null vectors and
    vectors with a null or non-finite component take no part; a query does not
    find its own id.  Queries and vectors meet in cells of a block of queries and
    a shard of vectors, so a task's memory does not depend on either table.
    """
    def scaled(rows: DataFrame) -> DataFrame:
        x = F.col(vector_col).cast("array<double>")
        valid = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        return rows.where(F.col(id_col).isNotNull() & valid).select(
            F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("x"))

    asked, stored = scaled(queries), scaled(vectors)
    shards, blocks = stored.count() // SHARD + 1, asked.count() // QUERY_BLOCK + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    stored = stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        ids, data = right["id"].to_numpy(), _matrix(right["x"])
        found = []
        for own, query in zip(left["id"].to_pylist(), _matrix(left["x"]) if left.num_rows else []):
            width = min(len(query), data.shape[1])
            names, scores = best_matches(query[:width], own, ids, data[:, :width], k)
            found.append(pa.table({"query_id": np.full(len(names), own), "id": names, "score": scores}))
        empty = pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "id", "score")})
        return pa.concat_tables([empty, *found])

    found = asked.groupBy("block", "shard").cogroup(stored.groupBy("block", "shard")).applyInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, source: str, k: int = 10, every: int = 100) -> DataFrame:
    """The k best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(os.path.join(source, "embeddings.parquet")).select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
