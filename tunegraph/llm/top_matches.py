"""Exact top-k search by inner product, with the kth score found from histograms.

Every query is scored against every vector, block by block. A first pass counts
each query's scores in wide bins, and the sum from the top says which bin holds
the kth score. Further passes count inside that bin until it is one score wide.
A last pass gives the vectors that reach it. Scores are worked out anew in each
pass, so they are never written, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.spark_tools import saved

BINS = 1 << 14
# Scores that a task holds at a time.
HELD_SCORES = 2_000_000
_NO_SCORE = -(2**63)


def _matrix(rows: pa.Table, size: int) -> np.ndarray:
    return rows["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; the fast way where doubles can hold them."""
    most = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0).astype(float) * a.shape[1]
    return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2**53 else a @ b.T


def _scored(rows: pa.Table, k: int, found: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], dict], schema: pa.Schema) -> pa.Table:
    """Score the queries of a cell against its vectors and hand on those that may be among the top k.

    A score below the kth of its cell is below the kth of all.
    """
    asked = rows.filter(rows["asked"])
    vectors = rows.filter(pa.compute.invert(rows["asked"])).sort_by("id")
    out = []
    if len(asked) and len(vectors):
        size = rows["size"][0].as_py()
        all_of, ids = _matrix(vectors, size), vectors["id"].to_numpy()
        step = max(1, HELD_SCORES // len(vectors))
        for first in range(0, len(asked), step):
            part = asked.slice(first, step)
            query = {c: part[c].to_numpy() for c in ("id", "low", "above")}
            scores = _products(_matrix(part, size), all_of)
            scores[query["id"][:, None] == ids[None, :]] = _NO_SCORE
            least = query["low"]
            if len(ids) > k:
                least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
            out.append(pa.table(found(query, ids, scores, scores >= np.maximum(least, _NO_SCORE + 1)[:, None]), schema))
    return pa.concat_tables(out) if out else schema.empty_table()


def _counter(k: int, width: int, step: int):
    """Counts the scores of each query's window in bins of ``step``."""
    schema = pa.schema([("id", pa.int64()), ("bin", pa.int64()), ("scores", pa.int64())])

    def found(query, ids, scores, keep):
        place = scores - query["low"][:, None]
        row, column = np.nonzero(keep & (place < width))
        bins, counts = np.unique(row * BINS + place[row, column] // step, return_counts=True)
        return {"id": query["id"][bins // BINS], "bin": bins % BINS, "scores": counts}

    return lambda rows: _scored(rows, k, found, schema)


def _picker(k: int):
    """Picks the scores above each query's kth, and of those equal to it the smallest ids that still fit."""
    schema = pa.schema([("id", pa.int64()), ("match", pa.int64()), ("score", pa.int64())])

    def found(query, ids, scores, keep):
        tied = scores == query["low"][:, None]
        row, column = np.nonzero(keep & (~tied | (np.cumsum(tied, axis=1) <= k - query["above"][:, None])))
        return {"id": query["id"][row], "match": ids[column], "score": scores[row, column]}

    return lambda rows: _scored(rows, k, found, schema)


def top_matches(
    vectors: DataFrame, asked: Column, k: int = 10, scale: int = 1024, block_rows: int = 5_000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every row where ``asked`` holds, the ``k`` other rows of highest inner product.

    Components are first turned into the whole numbers floor(scale * x), so
    scores are exact. Returns ``query_id``, ``rank`` (from 1), the id and
    ``score``; equal scores go to the smaller id. A query has fewer rows if there
    are fewer others.

    A vector that is null or holds null or non-finite parts takes no part, and
    vectors of different lengths are never compared. Ids must be unique
    integers; rows without one are left out. Scores must fit 64 bits. Other
    columns are not read; an empty table gives an empty result.

    Queries and vectors meet in cells of about ``block_rows`` of each.
    """
    ship_package(vectors.sparkSession)
    v = F.col("v")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(asked, F.lit(False)).alias("asked"))
    sound = v.isNotNull() & F.col("id").isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = saved(rows.where(sound).select("id", "asked", F.size("v").alias("size"), F.transform(v, lambda x: F.floor(x * scale)).alias("v")))
    most, length, total, queries = rows.agg(
        F.max(F.aggregate(v, F.lit(0).cast("long"), lambda m, x: F.greatest(m, F.abs(x)))), F.max("size"), F.count("id"), F.count_if("asked")).first()

    blocks, query_blocks = max(1, math.ceil(total / block_rows)), max(1, math.ceil(queries / block_rows))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    cell = ["size", "query_block", "block"]
    columns = [*cell, "asked", "id", "v", "low", "above"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    none = F.lit(0).cast("long")
    beside = rows.withColumns({"asked": F.lit(False), "block": block(blocks), "query_block": every(query_blocks), "low": none, "above": none}).select(*columns)
    questions = rows.where("asked").withColumns({"query_block": block(query_blocks), "block": every(blocks)})

    reach = (most or 0) ** 2 * (length or 0)
    width = 2 * reach + 1
    bounds = saved(rows.where("asked").select("id", F.lit(-reach).cast("long").alias("low"), F.lit(0).cast("long").alias("above")))

    def each_cell(step, schema: str) -> DataFrame:
        return beside.unionByName(questions.join(bounds, "id").select(*columns)).groupBy(*cell).applyInArrow(step, schema)

    while width > 1:
        step = math.ceil(width / BINS)
        counts = each_cell(_counter(k, width, step), "id long, bin long, scores long").groupBy("id", "bin").agg(F.sum("scores").alias("scores"))
        higher = F.coalesce(F.sum("scores").over(Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        reached = counts.join(bounds, "id").withColumn("above", F.col("above") + higher).where((F.col("above") < k) & (F.col("above") + F.col("scores") >= k))
        narrowed = reached.select("id", (F.col("low") + F.col("bin") * step).alias("new_low"), F.col("above").alias("new_above"))
        # A query with fewer than k others keeps its first bound, which all of them reach.
        bounds = saved(bounds.join(narrowed, "id", "left").select("id", F.coalesce("new_low", "low").alias("low"), F.coalesce("new_above", "above").alias("above")))
        width = step

    matches = each_cell(_picker(k), "id long, match long, score long")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "match"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("id").alias("query_id"), "rank", F.col("match").alias(id_col), "score")
