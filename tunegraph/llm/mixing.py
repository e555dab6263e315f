"""Mixing sources to target weights with proportionate-fair (Pfair) block scheduling.

A source with a of the D slots of a round has its k-th block (from 0) released
at slot floor(k * D / a) and due before slot ceil((k + 1) * D / a). Giving each
slot to the released block that is due first meets every deadline (Baruah et
al., 1996), so after any number of slots each source is less than one block from
its target. All sources are level again at the end of a round, so one round is
worked out and repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.llm.spark_tools import all_columns, join_sized, numbered, row_hash, saved

_ROUND = """
aggregate(
  sequence(0, slots - 1),
  named_struct('done', transform(sources, s -> 0), 'turns', cast(array() as array<int>)),
  (state, t) -> aggregate(
    array(array_min(filter(
      transform(sources, (s, i) -> named_struct(
        'due', cast(ceil((state.done[i] + 1) * slots / s.parts) as int), 'i', i,
        'released', state.done[i] < s.parts and floor(state.done[i] * slots / s.parts) <= t)),
      b -> b.released)).i),
    state,
    (was, pick) -> named_struct(
      'done', transform(was.done, (n, i) -> if(i = pick, n + 1, n)),
      'turns', concat(was.turns, array(pick))))
).turns
"""


def block_schedule(sources: DataFrame, weight: Column, slots: int = 1000) -> DataFrame:
    """Work out one round of slots from (source, rows) and each source's weight.

    Weights are rounded to parts of about ``slots``; a missing, negative or tiny
    weight becomes one part, so that no source is left out. Returns a row per
    slot of the round: ``source_no``, ``block`` (number of the source's block in
    the round), ``parts`` (the source's blocks a round), ``slots``, ``slot`` and
    ``before``: for each source its rows, parts and blocks in earlier slots.
    """
    share = F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    whole = sources.agg(F.sum(share).alias("total"))
    parted = sources.crossJoin(F.broadcast(whole)).select(  # one row of totals
        "source_no", "rows", F.greatest(F.lit(1), F.coalesce(F.round(share * slots / F.col("total")), F.lit(1))).cast("int").alias("parts"))
    gathered = parted.agg(F.sort_array(F.collect_list(F.struct("source_no", "rows", "parts"))).alias("sources"), F.sum("parts").cast("int").alias("slots"))
    turns = saved(gathered.where("slots > 0").select("sources", "slots", F.expr(_ROUND).alias("turns")))
    at = turns.select("sources", "slots", "turns", F.posexplode("turns").alias("slot", "pick"))
    before = F.expr("transform(sources, (s, i) -> named_struct('rows', s.rows, 'parts', s.parts, 'blocks', size(filter(slice(turns, 1, slot), p -> p = i))))")
    return at.select(F.expr("sources[pick].source_no").alias("source_no"), F.expr("sources[pick].parts").alias("parts"), "slots", "slot", before.alias("before")).withColumn(
        "block", F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1)


def _placed(rows: DataFrame, weight: Column | None, block_rows: int = 32, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``slot`` and ``position`` in the mixture to rows of ``id``, ``source`` and any other columns."""
    counts = saved(rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows")))
    sources = saved(counts.withColumn("source_no", F.row_number().over(Window.orderBy("source")) - 1))
    weight = F.pow(F.col("rows"), F.lit(0.7)) if weight is None else weight
    schedule = saved(block_schedule(sources.withColumn("w", weight), F.col("w")))

    named = rows.join(F.broadcast(sources.select(F.col("source").alias("name"), "source_no")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    placed = numbered(named, ["source_no"], "id", total, "n", ties=ties).withColumn("of_source", F.floor(F.col("n") / block_rows))
    parts = F.broadcast(schedule.select("source_no", "parts").distinct())
    placed = placed.join(parts, "source_no").withColumns({"round": F.floor(F.col("of_source") / F.col("parts")), "block": (F.col("of_source") % F.col("parts")).cast("int")})
    earlier = F.expr(f"aggregate(before, 0L, (sum, s) -> sum + least(s.rows, {block_rows}L * (round * s.parts + s.blocks)))")
    return join_sized(placed, schedule.drop("parts"), ["source_no", "block"]).select(
        *rows.columns, (F.col("round") * F.col("slots") + F.col("slot")).alias("slot"), (earlier + F.col("n") % block_rows).alias("position"))


def mix_sources(docs: DataFrame, weight: Column | None = None, block_rows: int = 32, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Interleave the sources of a corpus block by block in proportion to target weights.

    ``weight`` is an expression over ``source`` and ``rows`` (the source's row
    count); by default rows^0.7, which brings small sources forward. For weights
    of your own, look them up: ``F.create_map(...)[F.col("source")]``.

    Returns a row per document: the id, ``source``, ``slot`` and ``position``
    (0, 1, 2... through the mixture). Inside a source, documents follow in a
    fixed pseudo-random order. No row is dropped or repeated: the slots of a
    source that has run out are passed over, so the others share its part in
    proportion. Rows with a null or repeated id each get a place of their own; a
    null source is a source of its own. Other columns are not read; an empty
    table gives an empty result. The number of sources is that of a mixture
    (hundreds, not millions).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"))
    return _placed(rows, weight, block_rows).select(F.col("id").alias(id_col), F.col("source").alias(source_col), "slot", "position")


def in_mixed_order(docs: DataFrame, weight: Column | None = None, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Every row with all its columns, laid out so that written files follow the mixture from first to last.

    Rows are numbered whole, not looked up by id, so null and repeated ids are kept as they are.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), row_hash(docs).alias("hash"), F.struct(*all_columns(docs)).alias("row"))
    return _placed(rows, weight, ties=["hash"]).repartitionByRange("position").sortWithinPartitions("position").select("row.*")
