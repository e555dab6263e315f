"""Sharding along a Hilbert curve through several metadata dimensions.

Neighbours on the curve are near each other in every dimension, so a run of it
holds few values of each, and a reader that filters on any of them skips most
shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.llm.spark_tools import join_sized, numbered, saved


def with_hilbert_index(points: DataFrame, axes: list[str], bits: int, out: str) -> DataFrame:
    """Add the place on a Hilbert curve of points with whole coordinates from 0 to 2^bits - 1.

    Follows Skilling's transform (2004): from the top bit down, invert or exchange
    the lower bits of the axes, take the Gray code, and interleave the bits.
    """
    n = len(axes)
    powers = ", ".join(f"{2**b}L" for b in range(bits - 1, 0, -1))
    steps = f"flatten(transform(array({powers}), q -> transform(sequence(0, {n - 1}), i -> named_struct('q', q, 'i', i))))"
    turned = f"""aggregate({steps}, array({", ".join(f"cast({a} as long)" for a in axes)}), (x, s) -> if(
        (x[s.i] & s.q) != 0,
        transform(x, (v, k) -> if(k = 0, v ^ (s.q - 1), v)),
        transform(x, (v, k) -> if(k = 0 or k = s.i, v ^ ((x[0] ^ x[s.i]) & (s.q - 1)), v))))"""
    gray = "transform(_x, (v, k) -> aggregate(slice(_x, 1, k + 1), 0L, (a, b) -> a ^ b))"
    flips = f"aggregate(array({powers}), 0L, (t, q) -> if((_g[{n - 1}] & q) != 0, t ^ (q - 1), t))"
    index = f"aggregate(sequence({bits - 1}, 0), 0L, (h, b) -> aggregate(_g, h, (h, v) -> 2 * h + (shiftright(v ^ _t, b) & 1L)))"
    return points.withColumn("_x", F.expr(turned)).withColumn("_g", F.expr(gray)).withColumn("_t", F.expr(flips)).withColumn(out, F.expr(index)).drop("_x", "_g", "_t")


def _codes(cells: DataFrame, dimension: str, bits: int) -> DataFrame:
    """Give each value of a dimension a code, in value order, so that codes hold about equal rows."""
    values = cells.groupBy(dimension).agg(F.sum("rows").alias("n"))
    order = Window.orderBy(dimension)
    middle = F.sum("n").over(order) - F.col("n") / 2
    return values.select(dimension, F.floor(middle * 2**bits / F.sum("n").over(Window.partitionBy())).cast("int").alias(f"{dimension}_code"))


def hilbert_shards(docs: DataFrame, shards: int = 40, bits: int = 5, id_col: str = "doc_id", text_col: str = "text", dimensions: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Put every document into one of ``shards`` runs of the curve, with row counts at most one apart.

    The dimensions are the given columns (of limited variety, null counts as an
    empty value) and the text's size in steps of a factor of two. Returns a row
    per document: the id, ``size`` (UTF-8 bytes of the text plus 16 for its
    record), ``text_crc32`` (0 for a null text), ``curve`` (place of its cell on
    the curve), ``shard`` and ``slot`` (0, 1, 2... inside the shard). Ids must be
    unique. Other columns are not read; an empty table gives an empty result.
    """
    text_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (text_bytes + 16).alias("size"), F.coalesce(F.crc32(text_col), F.lit(0)).cast("long").alias("text_crc32"),
        *[F.coalesce(F.col(d).cast("string"), F.lit("")).alias(n) for d, n in zip(dimensions, names, strict=True)], F.floor(F.log2(text_bytes + 1)).cast("int").alias("size_class")))
    names = [*names, "size_class"]
    cells = saved(rows.groupBy(*names).agg(F.count("id").alias("rows")))
    coded = cells
    for name in names:
        coded = coded.join(_codes(cells, name, bits), name)
    coded = saved(with_hilbert_index(coded, [f"{n}_code" for n in names], bits, "curve").select(*names, "rows", "curve"))
    before = Window.orderBy("curve", *names).rowsBetween(Window.unboundedPreceding, -1)
    coded = saved(coded.select(*names, "curve", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))

    total = rows.count()
    rank = F.col("start") + F.col("n")
    placed = join_sized(numbered(rows, names, "id", total, "n"), coded, names)
    placed = placed.withColumn("rank", rank).withColumn("shard", F.expr(f"cast(rank * {shards} div {max(1, total)} as int)"))
    return placed.select(
        F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard",
        F.expr(f"rank - (cast(shard as long) * {total} + {shards - 1}) div {shards}").alias("slot"))
