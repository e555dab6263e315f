"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf. Within a group, such as a source, every 16 consecutive nodes
make a parent, level by level, up to the group's top; the tops make the root in
the same way. A node finds its siblings by an equijoin on computed places: the
one at slot zero asks for the nodes at the slots after its own, and gives the
digest of them all to the next level. On the way back down each node is told
what stands beside its path, so that one row can be checked against the root
without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.spark_tools import all_columns, join_sized, saved
from tunegraph.operators.relational import number_in_order

FANOUT = 16

_BESIDE = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts joined end to end."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each written as its length in bytes, a colon and its text; null is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def siblings_digest(beside: Column) -> Column:
    """Digest of all siblings on a node's path to the root, level by level and from left to right."""
    return digest(F.array_join(F.transform(beside, lambda b: F.concat(b.before, b.after)), ""))


def folded_root(leaf: Column, beside: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(beside, leaf, lambda below, b: digest(b.before, below, b.after))


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Runs of siblings: the place of each run and its nodes' digests in order."""
    asked = nodes.where(F.col("n") % fanout == 0).select("tree", "height", F.explode(F.sequence(F.col("n"), F.col("n") + fanout - 1)).alias("n"))
    found = asked.join(nodes.select("tree", "n", "node"), ["tree", "n"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("n", "node"))), lambda s: s.node)
    return found.groupBy("tree", "height", F.floor(F.col("n") / fanout).alias("run")).agg(in_order.alias("siblings"))


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level and the top of every tree, from leaves with their tree's ``height``."""
    levels, tops = [], nodes.where("height = 0")
    for level in range(nodes.agg(F.max("height")).first()[0] or 0):
        levels.append(saved(_runs(nodes.where(F.col("height") > level), fanout)))
        nodes = levels[-1].select("tree", F.col("run").alias("n"), digest(F.array_join("siblings", "")).alias("node"), "height")
        tops = tops.unionByName(nodes.where(F.col("height") == level + 1))
    return levels, saved(tops.select("tree", "height", "node"))


def _placed(rows: DataFrame, fanout: int) -> DataFrame:
    """Number the rows of each tree by (at, node) and add its ``height``, the levels above its leaves."""
    placed = saved(number_in_order(rows, ["tree"], ["at", "node"]).drop("part"))
    sizes = saved(placed.groupBy("tree").agg(F.count("n").alias("size")))
    height, most = F.lit(0), sizes.agg(F.max("size")).first()[0] or 0
    reach = 1
    while reach < most:
        height, reach = height + (F.col("size") > reach).cast("int"), reach * fanout
    return join_sized(placed, sizes.select("tree", height.alias("height")), ["tree"])


def _beside(slot: Column) -> Column:
    """The digests before and after a slot of the run ``siblings``."""
    s, size = slot.cast("int"), F.size("siblings")
    part = lambda start, length: F.array_join(F.slice("siblings", start, length), "")
    return F.array(F.struct(part(F.lit(1), s).alias("before"), part(s + 2, size - s).alias("after")))


def _told(nodes: DataFrame, levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Add ``beside``, what stands beside the path to the root, to nodes placed by (tree, n).

    ``above`` holds it for the top of each tree. Every level hands it down to the
    runs of the next, so it is written once for each run and not for each leaf.
    """
    tops = above.select("tree", "height", F.lit(0).cast("long").alias("run"), F.lit(None).cast("array<string>").alias("siblings"), F.col("beside").alias("higher"))
    held = tops.where(F.col("height") == len(levels))
    for level in reversed(range(len(levels))):
        if level + 1 < len(levels):
            each = held.where("siblings is not null").select("tree", "run", "siblings", "higher", F.posexplode("siblings").alias("slot", "node"))
            lower = each.select("tree", (F.col("run") * fanout + F.col("slot")).alias("run"), F.concat(_beside(F.col("slot")), "higher").alias("higher"))
            known = lower.unionByName(tops.where(F.col("height") == level + 1).select("tree", "run", "higher"))
        else:
            known = held.select("tree", "run", "higher")
        held = levels[level].join(known, ["tree", "run"]).select("tree", "height", "run", "siblings", "higher")
    if levels:
        held = held.unionByName(tops.where("height = 0"))
    found = nodes.withColumn("run", F.floor(F.col("n") / fanout)).join(held.drop("height"), ["tree", "run"])
    beside = F.when(F.col("siblings").isNull(), F.col("higher")).otherwise(F.concat(_beside(F.col("n") % fanout), "higher"))
    return found.withColumn("beside", beside).drop("run", "siblings", "higher")


def dataset_manifest(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """Build the manifest over leaf digests and give every row its place in it.

    ``leaf`` names the column of leaf digests (``leaf_digest``), ``group`` that
    of the groups and ``order`` the column that puts a group's leaves in order.
    Returns the columns of ``rows`` with ``subroot`` (top of the row's group),
    ``root`` and ``beside``, from which ``folded_root`` works the root out again;
    columns that had these names are replaced.

    A null group is a group of its own and comes first; the others follow by
    their bytes. Rows with equal ``order`` follow by their leaves, a null one
    comes first, and equal rows each have a leaf of their own. One leaf alone is
    its group's top. An empty table gives no rows. Leave long texts out of
    ``rows``, as these are written several times.
    """
    others = [c for c, name in zip(all_columns(rows), rows.columns, strict=True) if name.lower() not in ("subroot", "root", "beside")]
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    placed = saved(_placed(saved(rows.select(tree.alias("tree"), F.col(order).alias("at"), F.col(leaf).alias("node"), F.struct(*others).alias("row"))), fanout))
    levels, subroots = _levels(placed.select("tree", "n", "node", "height"), fanout)

    tops = saved(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("at"), "node", F.col("height").alias("own_height")), fanout))
    top_levels, root = _levels(tops.select("tree", "n", "node", "height"), fanout)
    above = _told(tops, top_levels, root.select("tree", "height", F.array().cast(_BESIDE).alias("beside")), fanout)
    above = saved(above.select(F.col("at").alias("tree"), F.col("own_height").alias("height"), "beside"))

    named = join_sized(placed, subroots.select("tree", F.col("node").alias("subroot")), ["tree"])
    top = root.first()
    return _told(named, levels, above, fanout).select("row.*", "subroot", F.lit(top.node if top else None).cast("string").alias("root"), "beside")
