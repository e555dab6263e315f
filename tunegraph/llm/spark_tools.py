"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.config import checkpoint_root
from tunegraph.operators.relational import index_rows

# A side of a join is broadcast only after a count shows that it has no more rows than this.
BROADCAST_ROWS = 500_000


def saved(df: DataFrame) -> DataFrame:
    """Compute a table once into the shared checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of a table, whatever characters its name has."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have: ``name``, with underscores added as needed."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_hash(df: DataFrame, salt: int = 0) -> Column:
    """A 64-bit hash of a row's values and of which of them are null; another ``salt`` gives an independent one."""
    parts = [F.lit(salt)]
    for c, (_, kind) in zip(all_columns(df), df.dtypes, strict=True):
        if kind.startswith("map<"):  # entries have no fixed order
            c = F.when(c.isNotNull(), F.array_sort(F.transform(F.map_entries(c), lambda e: F.to_json(e, {"ignoreNullFields": "false"}))))
        elif "<" in kind:
            c = F.to_json(c, {"ignoreNullFields": "false"})
        parts += [c, c.isNull()]
    return F.xxhash64(*parts)


def join_sized(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join with a table of narrow rows: broadcast when its counted size allows, else shuffled.

    Pass a ``small`` that is already saved, as it is counted first.
    """
    return large.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, keys, how)


def numbered(df: DataFrame, groups: list[str], unique: str, rows: int, out: str, block_rows: int = 5_000, ties: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each group 0, 1, 2... in a fixed pseudo-random order of the ``unique`` column.

    Where that column may repeat, ``ties`` are further columns that tell its rows apart.

    ``rows`` is the row count of the whole table; it sets how many blocks each
    group is cut into, so that no task numbers more than about ``block_rows``.
    """
    blocks = max(1, math.ceil(rows / block_rows))
    return index_rows(df, groups, F.pmod(F.xxhash64(F.lit("block"), unique, *ties), F.lit(blocks)), [unique, *ties], out)


def crc_fold(column: str, folds: int) -> Column:
    """crc32 of a column's text modulo ``folds``: a fixed split of the rows into folds."""
    return F.crc32(F.col(column).cast("string")) % folds


def connected_components(edges: DataFrame) -> DataFrame:
    """The connected component of every node of an undirected graph of (a, b) longs.

    Returns (node, component), where the component is its smallest node; nodes
    without an edge to another node don't occur. Alternates large-star and
    small-star steps (Kiveris et al., 2014): the edge count never grows, a
    node's smallest neighbour is found with a partial aggregation, and the
    number of steps grows with the logarithm of the node count.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = saved(small.select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return saved(stars.union(stars.select("component", "component")).distinct())
