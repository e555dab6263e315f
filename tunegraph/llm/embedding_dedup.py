"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.spark_tools import connected_components, join_sized, saved

# A task compares two blocks of about this many vectors, at most so many pairs at a time.
BLOCK_ROWS = 10_000
TILE_PAIRS = 4_000_000
# A vector visits a share of the cells, so their number bounds the copies that are shuffled.
MOST_CELLS = 32


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def packed(vector: np.ndarray) -> bytes:
    """A vector's components as bytes, in single precision where that is exact."""
    short = vector.astype(np.float32)
    return (short if (short == vector).all() else vector).tobytes()


def unpacked(vectors: pd.Series, size: int) -> np.ndarray:
    """The packed vectors of ``size`` components as rows in double precision."""
    return np.stack([np.frombuffer(v, np.float32 if len(v) == 4 * size else np.float64) for v in vectors]).astype(np.float64)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Unit centroids: each round assigns vectors by cosine and renormalises the sums of the cells."""
    unit = unit_rows(vectors)
    centres = unit[np.random.default_rng(seed).permutation(len(unit))[:k]]
    for _ in range(rounds):
        home = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, unit)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _assigner(centres: np.ndarray, threshold: float):
    """Gives each vector its home cell and every cell that may be home to a vector linked with it.

    Let u be at home in A and v in B, with u.v >= t. Then (v.B - v.A) + (u.A - u.B)
    = (v - u).(B - A) <= |v - u| |B - A| <= sqrt(2 - 2t) |B - A|, so at least one of
    the two brackets is at most half of that, and its vector visits the other's home.
    """
    apart = np.stack([np.linalg.norm(centres - c, axis=1) for c in centres])
    reach = apart * math.sqrt(max(0.0, 2 - 2 * threshold)) / 2 + 1e-9  # for rounding

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0).to_pylist()
            homes = np.zeros(len(lists), dtype=np.int32)
            cells: list[list[int]] = [[] for _ in lists]
            vectors = [b""] * len(lists)
            for size in sorted({len(v) for v in lists}):
                rows = [i for i, v in enumerate(lists) if len(v) == size]
                whole = np.array([lists[i] for i in rows], dtype=np.float64)
                near = unit_rows(whole) @ centres.T if size == centres.shape[1] else np.ones((len(rows), 1))
                for i, v, cosines in zip(rows, whole, near, strict=True):
                    vectors[i], homes[i] = packed(v), int(np.argmax(cosines))
                    cells[i] = np.flatnonzero(cosines[homes[i]] - cosines <= reach[homes[i], :len(cosines)]).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(vectors, pa.binary()), pa.array(homes), pa.array(cells, pa.list_(pa.int32()))],
                names=["id", "copies", "label", "size", "vector", "home", "cells"],
            )

    return assign


def _joined(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Join the groups that the links (x, y) connect; ``root`` holds each position's lowest one in its group."""
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _linker(threshold: float):
    """Compares a block of vectors at home in a cell with itself, with another such block or with one of visitors.

    Where each of a pair visits the other's home, both cells see the pair, and
    only the lower one counts it.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        unit = unit_rows(unpacked(rows["vector"], int(rows["size"].iloc[0])))
        ids, copies, home, block = (rows[c].to_numpy() for c in ("id", "copies", "home", "block"))
        cell, low, high = (int(rows[c].iloc[0]) for c in ("cell", "low", "high"))
        cells = rows["cells"].to_numpy()
        visits = np.zeros((len(rows), max(c.max() for c in cells) + 1), dtype=bool)
        visits[np.repeat(np.arange(len(rows)), [len(c) for c in cells]), np.concatenate(cells)] = True

        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, root = np.zeros(len(rows)), np.arange(len(rows))
        tile = max(1, TILE_PAIRS // max(1, len(second)))
        for start in range(0, len(first), tile):
            x, y = np.nonzero(unit[first[start:start + tile]] @ unit[second].T >= threshold)
            x, y = first[start + x], second[y]
            # Those of the first block are at home here.
            keep = ~((home[y] < cell) & visits[x, home[y]])
            if low == high:
                keep &= x < y
            x, y = x[keep], y[keep]
            links += np.bincount(x, copies[y], len(rows)) + np.bincount(y, copies[x], len(rows))
            root = _joined(root, x, y)
        linked = links > 0
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": links[linked].astype("int64")})

    return link


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    cell_rows: int = 500,
    sample_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of equal labels with a cosine of at least ``threshold`` and keep one per group.

    Returns per vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (it is that smallest id). Ids must be unique integers. A vector is
    linked with nothing when it or its label is null, or it is empty, zero or
    has null or non-finite parts; vectors of other lengths are never compared.
    Other columns are not read; an empty table gives an empty result.

    Centroids are fitted on at most ``sample_rows`` vectors (those with the
    lowest hash of their id), about one for each ``cell_rows`` rows and at most
    one for each 20 of the sample, but no more than ``MOST_CELLS``. Every vector is
    compared with those at home in its own cell and in all others near enough to
    hold a vector linked with it, so no link is lost at a cell border. Cells are cut
    into blocks, and equal vectors are compared once.
    """
    ship_package(vectors.sparkSession)
    v = F.col("v")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).alias("label"))
    good = (
        v.isNotNull() & F.col("label").isNotNull() & F.exists(v, lambda x: x != 0)
        & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    rows = rows.withColumn("good", F.coalesce(good, F.lit(False)))
    keyed = rows.select("id", "v", "label", F.when(F.col("good"), F.xxhash64("label", "v")).alias("k1"), F.when(F.col("good"), F.xxhash64("v", F.lit(1), "label")).alias("k2"))
    keys = ["k1", "k2"]
    same = saved(keyed.where("k1 is not null").groupBy(*keys).agg(F.min("id").alias("first"), F.count("id").alias("copies")))
    distinct = join_sized(keyed, same.select(F.col("first").alias("id"), "copies"), ["id"])

    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]
    sizes = sample.map(len)
    sample = sample[sizes == sizes.mode().iloc[0]] if len(sample) else sample
    k = max(1, min(math.ceil(same.count() / cell_rows), len(sample) // 20, MOST_CELLS))
    centres = spherical_kmeans(np.stack(sample), k) if len(sample) else np.ones((1, 1))

    placed = saved(distinct.select("v", "id", "copies", F.col("label").cast("string").alias("label"), F.size("v").alias("size")).mapInArrow(
        _assigner(centres, threshold), "id long, copies long, label string, size int, vector binary, home int, cells array<int>"))
    cell = ["label", "size", "cell"]
    visits = placed.withColumn("cell", F.explode("cells"))
    at_home = F.col("home") == F.col("cell")
    in_blocks = lambda which: F.ceil(F.count(F.when(which, 1)) / BLOCK_ROWS).cast("int")
    blocks = visits.groupBy(*cell).agg(in_blocks(at_home).alias("homes"), in_blocks(~at_home).alias("guests")).where("homes > 0")
    deal = lambda among: F.pmod(F.xxhash64("id"), F.greatest(among, F.lit(1))).cast("int")
    # Visitors meet only those at home, whose blocks come first.
    paired = (
        join_sized(visits, saved(blocks), cell)
        .withColumn("block", F.when(at_home, deal(F.col("homes"))).otherwise(F.col("homes") + deal(F.col("guests"))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(at_home, F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", "homes", "guests")
    )
    links = saved(paired.groupBy(*cell, "low", "high").applyInPandas(_linker(threshold), "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    joined = connected_components(links.select("a", "b")).withColumnRenamed("node", "first")

    found = same.join(counts, "first", "left").join(joined, "first", "left").select(
        *keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return keyed.select("id", *keys).join(found, keys, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
