"""A prefix trie of conversations, with subtree sums by centroid decomposition.

Conversations that begin with the same turns share a node for each of them, as
the nodes of a trie. Numbers of a whole subtree are rolled up over the forest of
parent edges: every component is cut at its centroid, a node that leaves no part
with more than half of the weight. What stands below the centroid is added up
once and given to all nodes on the way from the centroid to the component's top,
and the parts are cut in turn. Any node above another is given its value by the
one cut that parts them, so a chain of a million turns takes about twenty
rounds and no task has to climb it.

Components too large for one task are cut by joins, all at once, and the others
within tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.spark_tools import join_sized, saved
from tunegraph.operators.relational import number_in_order

# Nodes of the largest component that is cut within one task.
TASK_NODES = 4_000
# Nodes that a group of small components has on average.
GROUP_NODES = 1_000
# Conversations named in one piece of the text that an end's digest is taken of.
PIECE_IDS = 256

_NODE = "struct<a:long,b:long>"
_ROOT = "named_struct('a', 0L, 'b', 0L)"


def _prefixes(turns: DataFrame) -> DataFrame:
    """The node of every turn: a 128-bit hash of all turns up to it, which also tells its parent's.

    The hash is the exclusive or of one value per place and turn, so a long
    conversation is hashed range by range and the ranges put together.
    """
    rows = number_in_order(saved(turns), ["id"], ["turn", "x", "y"])
    rows = rows.select("id", "part", "n", "chars", F.xxhash64("n", "x", "y").alias("a"), F.xxhash64("y", "x", "n").alias("b"))
    both = {"a": F.bit_xor("a"), "b": F.bit_xor("b")}
    before = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("id", "part").agg(*[x.alias(c) for c, x in both.items()])
    earlier = parts.select("id", "part", *[F.bit_xor(c).over(before).alias(f"{c}0") for c in both]).where("a0 is not null")  # at most one a range
    until = Window.partitionBy("part", "id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    whole = rows.select("*", *[x.over(until).alias(f"{c}1") for c, x in both.items()]).join(F.broadcast(earlier), ["id", "part"], "left")
    node = {c: F.col(f"{c}1").bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))) for c in both}
    return whole.select(
        "id", (F.col("n") + 1).alias("depth"), "chars",
        F.struct(*[x.alias(c) for c, x in node.items()]).alias("node"), F.struct(*[x.bitwiseXOR(F.col(c)).alias(c) for c, x in node.items()]).alias("parent"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's pieces, which follow each other in order."""
    now, digest = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends", pa.string())])
    for batch in batches:
        out = []
        for a, b, piece in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (a, b) == now:
                digest.update(b"," + piece.encode())
                continue
            if now:
                out.append((*now, digest.hexdigest()))
            now, digest = (a, b), hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
    if now:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*now, digest.hexdigest()), strict=True))], schema)


def _ends(last: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node, ascending and joined by commas, without holding them all."""
    ids = F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",")
    pieces = last.groupBy("node", F.floor(F.col("id") / PIECE_IDS).alias("piece")).agg(ids.alias("ids"))
    sorted_pieces = pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return sorted_pieces.select("a", "b", "ids").mapInArrow(_digests, "a long, b long, ends string").select(F.struct("a", "b").alias("node"), "ends")


def centroid_sums(parents: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """Sum ``values`` over the subtree of every node of a forest, where ``parents`` has -1 for a top."""
    children: list[list[int]] = [[] for _ in parents]
    tops = []
    for node, parent in enumerate(parents):
        (children[parent] if parent >= 0 else tops).append(node)
    order = list(tops)
    for node in order:
        order.extend(children[node])
    size = [1] * len(parents)
    for node in reversed(order):
        if parents[node] >= 0:
            size[parents[node]] += size[node]

    cut, sums = [False] * len(parents), [[0] * len(v) for v in values]
    while tops:
        top = tops.pop()
        centre, half = top, size[top] / 2
        while (heavy := next((k for k in children[centre] if size[k] > half and not cut[k]), None)) is not None:
            centre = heavy
        below = [centre]
        for node in below:
            below.extend(k for k in children[node] if not cut[k])
        totals, weight, node = [sum(v) for v in zip(*[values[k] for k in below], strict=True)], size[centre], centre
        while True:
            sums[node] = [s + t for s, t in zip(sums[node], totals, strict=True)]
            size[node] -= weight
            if node == top:
                break
            node = parents[node]
        cut[centre] = True
        tops.extend(k for k in children[centre] if not cut[k])
        if centre != top:
            tops.append(top)
    return sums


def _solve(rows: pa.Table) -> pa.Table:
    a, b, up_a, up_b, leaves, saved_ = (rows[c].to_pylist() for c in ("a", "b", "up_a", "up_b", "leaves", "saved"))
    place = {key: i for i, key in enumerate(zip(a, b, strict=True))}
    # The node above a component's top is a centroid cut before, so it isn't here.
    parents = [place.get(key, -1) for key in zip(up_a, up_b, strict=True)]
    sums = centroid_sums(parents, list(zip(leaves, saved_, strict=True)))
    return pa.table({"a": a, "b": b, "leaves": [s[0] for s in sums], "saved": [s[1] for s in sums]}, pa.schema([(c, pa.int64()) for c in ("a", "b", "leaves", "saved")]))


def _cut(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut every component at its centroid; gives the rows of the parts and the sums passed up.

    A row is one node on the path of one conversation. A node weighs as many
    rows as stand on it, so the rows from it to the ends of its paths are the
    weight of its subtree.
    """
    ends = rows.groupBy("component", "id").agg(F.max("depth").alias("end"))
    weights = saved(rows.join(ends, ["component", "id"]).groupBy("component", "node", "depth").agg(F.sum(F.col("end") - F.col("depth") + 1).alias("weight"), F.min("id").alias("through")))
    whole = weights.groupBy("component").agg(F.max("weight").alias("whole"))
    heavy = weights.join(whole, "component").where("2 * weight >= whole")
    centre = F.min_by(F.struct("node", "depth", "through"), F.struct("weight", "node")).alias("centre")
    marked = join_sized(rows, saved(heavy.groupBy("component").agg(centre)), ["component"])

    below = marked.where("depth >= centre.depth").groupBy("component", "id").agg(
        F.max(F.expr("node = centre.node")).alias("inside"), F.max(F.expr("if(depth = centre.depth + 1, node, null)")).alias("part"))
    told = saved(marked.join(below.where("inside"), ["component", "id"], "left").withColumn("inside", F.expr("inside is not null and depth >= centre.depth")))
    totals = told.where("inside").groupBy("component").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    passed = told.where("id = centre.through and depth <= centre.depth").select("component", "node").join(totals, "component").select("node", "leaves", "saved")
    parts = told.where("node <> centre.node").withColumn("component", F.when(F.col("inside"), F.col("part")).otherwise(F.col("component")))
    return parts.select(*rows.columns), passed


def _rolled_up(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Sum ``leaves`` and ``saved`` of ``nodes`` over their subtrees, by node."""
    one = nodes.select("id", "depth", "node", "parent", "leaves", "saved", F.expr(_ROOT).alias("component"))
    ready, passed = one, []
    if nodes.count() > TASK_NODES:
        # Only conversations with a node of their own are needed: a copy's path is that of its original.
        own = nodes.select("id", "depth", "parent", "leaves", "saved")
        rows = saved(paths.select("id", "depth", "node").join(nodes.select("id").distinct(), "id", "left_semi").join(own, ["id", "depth"], "left").withColumn("component", F.expr(_ROOT)))
        ready = None
        while True:
            sizes = rows.groupBy("component").agg(F.count("leaves").alias("nodes"))
            large = saved(sizes.where(F.col("nodes") > TASK_NODES).select("component"))
            small = join_sized(rows, large, ["component"], "left_anti").where("leaves is not null").select(*one.columns)
            ready = small if ready is None else ready.unionByName(small)
            if large.isEmpty():
                break
            parts, sums = _cut(join_sized(rows, large, ["component"], "left_semi"))
            rows = saved(parts)
            passed.append(saved(sums))
    ready = saved(ready)
    groups = max(1, ready.count() // GROUP_NODES)
    solved = (
        ready.select(F.pmod(F.xxhash64("component"), F.lit(groups)).alias("group"), "node.a", "node.b", F.col("parent.a").alias("up_a"), F.col("parent.b").alias("up_b"), "leaves", "saved")
        .groupBy("group").applyInArrow(_solve, "a long, b long, leaves long, saved long")
        .select(F.struct("a", "b").alias("node"), "leaves", "saved")
    )
    for sums in passed:
        solved = solved.unionByName(sums)
    return solved.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_trie(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The nodes of the trie of all conversations, where a step is one turn's role and text.

    Returns a row per node: ``conv_id`` (smallest conversation that begins with
    the node's turns), ``depth`` (0 for the root), ``parent_conv_id``, ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (childless nodes
    in its subtree), ``saved_tokens`` (characters that its subtree saves: each
    node's last text once for every conversation but one) and ``ends_sha256``
    (digest of the ids of conversations that end here, ascending, joined by commas).

    Turns follow by number, null first; equal numbers follow in a fixed order,
    and repeated rows are repeated turns. A null role or text is empty. ``ids``
    may add conversations without any turn. Ids are integers; rows without one
    belong to no conversation. Other columns are not read. Without conversations
    there is no node.
    """
    ship_package(turns.sparkSession)
    turns = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(k) for c, k in ((role_col, "role"), (text_col, "text"))])
    turns = turns.select("id", "turn", F.xxhash64("role", "text").alias("x"), F.xxhash64("text", "role").alias("y"), F.length("text").alias("chars"))
    steps = saved(_prefixes(turns))
    everyone = steps.select("id")
    if ids is not None:
        everyone = everyone.union(ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long")))
    starts = everyone.distinct().select("id", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"), F.expr(_ROOT).alias("node"), F.lit(None).cast(_NODE).alias("parent"))
    paths = saved(steps.unionByName(starts))

    nodes = paths.groupBy("node", "depth").agg(F.min("id").alias("id"), F.count("id").alias("n_convs"), F.first("parent").alias("parent"), F.first("chars").alias("chars"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("id").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({
        "leaves": F.expr("cast(n_children = 0 as long)"), "saved": (F.col("n_convs") - 1) * F.col("chars")}))
    ended = paths.groupBy("id").agg(F.max_by("node", "depth").alias("node"))
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("id").alias("parent_conv_id"))
    found = nodes.join(_rolled_up(nodes, paths), "node").join(_ends(ended), "node", "left")
    return join_sized(found, saved(above), ["parent"], "left").select(
        F.col("id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
