"""Which catalog ids belong to one artist: connected components of the links between entities and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.config import checkpoint_root
from tunegraph.operators.relational import join_hot_keys

# Edges of one node that a single task takes; a node with more is spread over several tasks.
TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The connected component of every node of an undirected graph of edges (a, b).

    Returns (node, component), where the component is its smallest node; nodes
    without an edge to another node don't occur. Alternates large-star and
    small-star steps (Kiveris et al., 2014): every node is linked with the
    smallest one beside it until only stars are left. The edge count never
    grows, and the number of steps grows with the logarithm of the node count.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(eager=True)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = join_hot_keys(both.where("b > a"), least, "a", TASK_EDGES).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_hot_keys(large, least, "a", TASK_EDGES).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.*").where("a <> b").distinct().checkpoint(eager=True)
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component")).distinct().checkpoint(eager=True)


def artist_identities(links: DataFrame) -> DataFrame:
    """Group the ids of ``links`` (entity, id) that a chain of links connects.

    Returns one row per id: ``id``, ``identity`` (the lowest id of its group by
    code point), and how many ``ids`` and ``entities`` the group has. Repeated
    links count once, links with a null are left out. An entity and an id are
    different things even if they are spelled alike.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("entity", "id").dropna().distinct().checkpoint(eager=True)
    # The lowest id of an entity stands for the entity, so the graph to search holds ids alone.
    firsts = links.groupBy("entity").agg(F.min("id").alias("first"))
    groups = connected_components(join_hot_keys(links, firsts, "entity", TASK_EDGES).select(F.col("id").alias("a"), F.col("first").alias("b")))
    identity = F.coalesce("component", "id").alias("identity")
    ids = links.select("id").distinct().join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", identity)
    entities = firsts.select(F.col("first").alias("id")).join(groups.withColumnRenamed("node", "id"), "id", "left").select(identity)
    counted = ids.select("identity", F.lit(1).alias("i"), F.lit(0).alias("e")).union(entities.select("identity", F.lit(0), F.lit(1)))
    sizes = counted.groupBy("identity").agg(F.sum("i").alias("ids"), F.sum("e").alias("entities"))
    return join_hot_keys(ids, sizes, "identity", TASK_EDGES).select("id", "identity", "ids", "entities")
