"""Relational operators: dedup, projection, sorted sets, last-by-key, numbering, chunking.

Scale notes
-----------
* Dedup and set aggregation use hash aggregation with a map-side partial step,
  so copies of a hot row or values of a hot key are combined before the shuffle.
* ``index_rows`` numbers rows 0..n-1 without a global sort on one task: rows are
  cut into blocks, the per-block counts (a summary whose size is set by the
  block parameter, not by the data) give each block's starting number, and rows
  are numbered inside their own block.  The big side is shuffled once, on the
  block keys, and each window partition holds one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.config import checkpoint_root


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows; structs and arrays compare in full and in order."""
    return df.dropDuplicates()


def dedup_projected(df: DataFrame, dropped: Iterable[str]) -> DataFrame:
    """Remove rows that become equal once ``dropped`` columns are gone."""
    return df.drop(*dropped).dropDuplicates()


def extract_nested_field(df: DataFrame, column: str, field: str) -> DataFrame:
    """Replace a struct column by one of its fields, keeping the column's place."""
    return df.withColumn(column, F.col(column).getField(field))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new)


def sorted_set(c: Column | str) -> Column:
    """Ascending sorted distinct non-NULL values of a column; empty array if none."""
    return F.array_sort(F.collect_set(c))


def collect_sorted_sets(df: DataFrame, keys: Sequence[str], sets: Mapping[str, str]) -> DataFrame:
    """One row per key with ``{output: sorted distinct non-NULL values of input}``.

    All sets come out of one aggregation, so the input is shuffled once.
    """
    return df.groupBy(*keys).agg(*[sorted_set(src).alias(out) for out, src in sets.items()])


def last_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per key, the ``fields`` of the row with the greatest ``order`` tuple (last write wins)."""
    picked = F.max_by(F.struct(*fields), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_last.{f}").alias(f) for f in fields if f not in keys])


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def index_rows(
    df: DataFrame,
    groups: Sequence[str],
    block: Column,
    order: Sequence[str],
    out: str = "n",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group.

    Rows are ordered by ``block`` and then by ``order``; ``block`` must be
    monotone in the wanted order (such as ``floor(offset / size)``) or any
    bucket when the order between blocks does not matter.  ``order`` must make
    rows unique within a block.  Choose blocks so that both the number of
    blocks per group (prefix-summed in one task per group) and the rows per
    block (sorted in one task) stay bounded as the data grows.
    """
    blocked = df.withColumn("_blk", block)
    counts = blocked.groupBy(*groups, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_blk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*groups, "_blk").orderBy(*order)
    numbered = blocked.withColumn("_rn", F.row_number().over(inside))
    return (
        numbered.join(starts, [*groups, "_blk"])
        .withColumn(out, (F.col("_base") + F.col("_rn") - 1).cast("long"))
        .drop("_blk", "_base", "_rn")
    )


def in_ranges(df: DataFrame, order: Sequence[str], part: str = "part") -> DataFrame:
    """Deal rows out in ranges of the ``order`` columns and add ``part``, which ascends with them.

    The ranges come from a sample, so they are about equal whatever the values
    are. The result is checkpointed, as a second run could cut them elsewhere;
    pass an input that is cheap to compute, because sampling reads it once more.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)


def number_in_order(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "n", part: str = "part") -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ascending ``order``.

    Rows are dealt out in ranges, so a group of any size is numbered by many
    tasks. Only a range's first group can begin in an earlier one, so the starts
    that are passed on are at most one row per range. Group columns mustn't be
    null. ``part`` stays in the result.
    """
    ranged = in_ranges(df, [*groups, *order], part)
    counts = ranged.groupBy(*groups, part).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, part, F.sum("_rows").over(before).alias("_start")).where("_start > 0")
    inside = F.row_number().over(Window.partitionBy(part, *groups).orderBy(*order))
    numbered = ranged.withColumn("_row", inside).join(F.broadcast(starts), [*groups, part], "left")
    return numbered.select(*ranged.columns, (F.coalesce("_start", F.lit(0)) + F.col("_row") - 1).cast("long").alias(out))


def join_hot_keys(
    large: DataFrame, small: DataFrame, key: str, rows_per_part: int, how: str = "inner", counted: DataFrame | None = None
) -> DataFrame:
    """Inner or left join on ``key`` that spreads the rows of frequent keys over several tasks.

    Use it where rows are small but expand after the join, which adaptive skew
    splitting can't foresee.  A key with more than ``rows_per_part`` rows in
    ``large`` is cut into parts by a hash of the whole row, and its rows of
    ``small`` are repeated for each part.  Rows of ``large`` should be distinct,
    as equal ones stay together.  ``counted`` may give rows with the keys of
    ``large`` that are cheaper to count.
    """
    counts = (large if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_part)
    hot = counts.select(key, F.ceil(F.col("_n") / rows_per_part).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    spread = large.withColumn("_row", F.xxhash64(*large.columns)).join(hot, key, "left").withColumn("_part", F.pmod("_row", parts).cast("int"))
    repeated = small.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return spread.drop("_row", "_parts").join(repeated.drop("_parts"), [key, "_part"], how).drop("_part")


def hash_block(column: str, blocks: int) -> Column:
    """A bucket number in ``[0, blocks)`` from a column's hash, for order-free numbering."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(blocks))


def chunk_of(index: Column | str, size: int) -> Column:
    """Chunk number of a 0-based position for chunks of ``size``; the last may be short."""
    idx = F.col(index) if isinstance(index, str) else index
    return F.floor(idx / F.lit(size)).cast("int")


def ordered_chunks(df: DataFrame, key: str, size: int) -> DataFrame:
    """Cut the distinct non-null keys, in ascending order, into chunks of ``size``; the last may be short."""
    checkpoint_root(df.sparkSession)
    keys = distinct_keys(df, key).checkpoint(eager=True)
    return number_in_order(keys.withColumn("_all", F.lit(0)), ["_all"], [key]).select(key, chunk_of("n", size).alias("chunk"))


def chunk_keys(df: DataFrame, key: str, size: int, block_rows: int = 1_000_000) -> DataFrame:
    """Assign distinct keys to chunks of ``size``: every chunk is full except at most one.

    Which key lands in which chunk follows a hash of the key, not any order.
    Keys are counted first so each numbering block holds about ``block_rows``
    keys, however many keys there are.
    """
    keys = distinct_keys(df, key)
    blocks = max(1, -(-keys.count() // block_rows))
    numbered = index_rows(keys, [], hash_block(key, blocks), [key], out="_pos")
    return numbered.select(key, chunk_of("_pos", size).alias("chunk"))
