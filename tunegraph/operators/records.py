"""Operators over topic records (``topic, partition, offset, timestamp, key, value``).

A record is identified by ``(partition, offset)``; a redelivered record is an
exact copy, so equal rows are removed by hash, without a sort.  Ordering within a topic partition is
by offset, and positions are computed with the blocked numbering of
``relational.index_rows`` so no topic partition is sorted on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.functions.text import message_id, quote_and_join, strip_enclosing_quotes, strip_space
from tunegraph.operators.relational import index_rows

# Offsets per numbering block: bounds the rows one window task sorts.
OFFSET_BLOCK = 1 << 18


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record; the exact copies of a redelivered record collapse."""
    return df.distinct()


def with_message_ids(df: DataFrame, out: str = "id") -> DataFrame:
    """Add the artist id each record's value carries (NULL when it has none)."""
    return df.withColumn(out, message_id("value"))


def id_records(messages: DataFrame) -> DataFrame:
    """Distinct records of the id topic as ``(partition, offset, timestamp, id)``.

    The value is decoded and trimmed once, in its own projection, before the
    quote stripping reads it several times.
    """
    return _with_ids(distinct_records(messages.select("partition", "offset", "timestamp", "value")))


def distinct_ids(messages: DataFrame) -> DataFrame:
    """The distinct artist ids of the id topic; redelivered records need no removal for that."""
    return _with_ids(messages).where(F.col("id").isNotNull()).select("id").distinct()


def _with_ids(records: DataFrame) -> DataFrame:
    trimmed = records.select("partition", "offset", "timestamp", strip_space(F.col("value").cast("string")).alias("_v"))
    unquoted = strip_enclosing_quotes("_v")
    return trimmed.select("partition", "offset", "timestamp", F.when(strip_space(unquoted) != "", unquoted).alias("id"))


def number_records(records: DataFrame, out: str = "n", block: int = OFFSET_BLOCK) -> DataFrame:
    """Add the 0-based position of each record within its partition, by offset."""
    return index_rows(records, ["partition"], F.floor(F.col("offset") / F.lit(block)), ["offset"], out=out)


def count_windows(numbered: DataFrame, size: int, full_only: bool, n: str = "n") -> DataFrame:
    """Cut numbered records into windows of ``size`` per partition.

    Each output row holds ``partition, window, first_offset, last_offset, size``
    and ``ids`` in offset order (NULL for a record without id).  With
    ``full_only`` a short last window is left out.
    """
    win = F.floor(F.col(n) / F.lit(size)).cast("int")
    grouped = (
        numbered.withColumn("window", win)
        .groupBy("partition", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("offset", "id"))).alias("_recs"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).cast("int").alias("size"),
        )
    )
    if full_only:
        grouped = grouped.where(F.col("size") == size)
    return grouped.select(
        "partition", "window", "first_offset", "last_offset", "size",
        F.transform("_recs", lambda r: r["id"]).alias("ids"),
    )


def pending_records(numbered: DataFrame, size: int, n: str = "n") -> DataFrame:
    """Per partition, the records after its last full window: ``held`` and their ids."""
    totals = numbered.groupBy("partition").agg(F.count(F.lit(1)).alias("_total"))
    tail = (
        numbered.join(totals, "partition")
        .where(F.col(n) >= F.col("_total") - F.pmod(F.col("_total"), F.lit(size)))
        .groupBy("partition")
        .agg(
            F.array_sort(F.collect_list(F.struct("offset", "id"))).alias("_recs"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )
    return (
        totals.join(tail, "partition", "left")
        .select(
            "partition",
            F.pmod(F.col("_total"), F.lit(size)).cast("int").alias("held"),
            "first_offset",
            "last_offset",
            F.coalesce(F.transform("_recs", lambda r: r["id"]), F.array().cast("array<string>")).alias("ids"),
        )
    )


def window_ids_text(windows: DataFrame) -> DataFrame:
    """Render each window's ids as double-quoted values joined by spaces."""
    return windows.select("partition", "window", quote_and_join("ids", " ").alias("ids_text"))


def offset_audit(records: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: rows, distinct offsets, redeliveries, range and gaps."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_c"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        (F.sum("_c") - F.count(F.lit(1))).alias("redelivered"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
    )


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is earlier than that of some lower offset in their partition.

    ``behind_us`` is the largest earlier-offset timestamp minus the record's own,
    in microseconds.  The running maximum is computed per offset block, and the
    maximum of all earlier blocks is added from a per-block summary, so no
    partition is scanned by one task.
    """
    keys = ["topic", "partition"]
    blk = F.floor(F.col("offset") / F.lit(block))
    recs = records.select(*keys, "offset", "timestamp").withColumn("_blk", blk)
    per_block = recs.groupBy(*keys, "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_base = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier_blocks).alias("_base"))
    earlier_rows = Window.partitionBy(*keys, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = recs.withColumn("_run", F.max("timestamp").over(earlier_rows))
    joined = within.join(block_base, [*keys, "_blk"])
    prior = F.greatest(F.col("_run"), F.col("_base"))
    lag_us = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return (
        joined.where(prior > F.col("timestamp"))
        .select(*keys, "offset", "timestamp", lag_us.alias("behind_us"))
    )
