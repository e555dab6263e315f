"""Graph-query operators over a knowledge graph stored as triples ``(s, p, o, lang)``.

The graph query asks for humans (``P31 = Q5``) with a catalog artist id
(``P1902``), some citizenship (``P27``) and an occupation (``P106``) whose class
reaches artist (``Q483501``) through zero or more subclass (``P279``) steps, then
adds optional values: English labels of the person and of linked gender,
instrument, birthplace and genre entities, plus pseudonyms, birth and death.
Its answer has one row per combination of one value per optional set.

Evaluation plan
---------------
1. The graph is the distinct union of the statement tables, filtered to the
   properties in use before the union so the filter reaches the Parquet scan.
2. The subclass closure is a breadth-first search backwards from the root over
   the subclass edges, cut from the graph once: joins with a frontier whose
   rounds are checkpointed, so lineage stays short and a lost executor only
   repeats one round.
3. Required patterns are checked with one aggregation per subject (flags
   combined map-side), then joined to the person's catalog ids.
4. Optional values are gathered in long form, one row per ``(human, attribute,
   value)``, and folded into one sorted array per attribute with a single
   aggregation.  The answer rows are produced by exploding those arrays, so no
   join fans out more than once and the product is only made where it is the
   answer itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.config import checkpoint_root
from tunegraph.functions.dates import age_in_years, year_of
from tunegraph.schemas import FACT_COLUMNS

# Vocabulary of the graph query.
LABEL = "rdfs:label"
ENGLISH = "en"
INSTANCE_OF = "P31"
HUMAN = "Q5"
CATALOG_ID = "P1902"
CITIZENSHIP = "P27"
OCCUPATION = "P106"
SUBCLASS_OF = "P279"
ARTIST_CLASS = "Q483501"

# Optional values taken from the English label of a linked entity.
LABELLED_PROPERTIES = {"gender": "P21", "instrument": "P1303", "birthplace": "P19", "genre": "P136"}
# Optional values taken from the statement's object as stored.
DIRECT_PROPERTIES = {"pseudonym": "P742", "birth": "P569", "death": "P570"}
DATE_PROPERTIES = ["P569", "P570"]

# Attribute order of the long form; knownAs is the English label of the person.
ATTRIBUTES = ["knownAs", "gender", "genre", "instrument", "pseudonym", "birth", "death", "birthplace"]

QUERY_PROPERTIES = sorted(
    {LABEL, INSTANCE_OF, CATALOG_ID, CITIZENSHIP, OCCUPATION, SUBCLASS_OF}
    | set(LABELLED_PROPERTIES.values())
    | set(DIRECT_PROPERTIES.values())
)


def graph_of(statements: Iterable[DataFrame], properties: Sequence[str] | None = None) -> DataFrame:
    """Distinct union of statement tables, optionally only for some properties."""
    parts = []
    for df in statements:
        df = df.select("s", "p", "o", "lang")
        if properties is not None:
            df = df.where(F.col("p").isin(list(properties)))
        parts.append(df)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out.distinct()


def store_graph(graph: DataFrame, path: str) -> DataFrame:
    """Write a graph partitioned by property and read it back.

    Every pattern of the query then reads only its property's partition, and
    the distinct union behind ``graph`` is computed once instead of once per
    pattern.
    """
    # The distinct behind ``graph`` already spread rows evenly by hash; sorting each
    # task's rows by property keeps one open file per task instead of shuffling by
    # property, which would put a whole property in one task.
    graph.sortWithinPartitions("p").write.mode("overwrite").partitionBy("p").parquet(path)
    return graph.sparkSession.read.parquet(path).select("s", "p", "o", "lang")


def match_pattern(graph: DataFrame, p: str, o: str | None = None, s_as: str = "s", o_as: str = "o") -> DataFrame:
    """Statements with property ``p`` (and object ``o`` when given) as ``(s_as, o_as)``."""
    cond = F.col("p") == p
    if o is not None:
        cond = cond & (F.col("o") == o)
    return graph.where(cond).select(F.col("s").alias(s_as), F.col("o").alias(o_as))


def labels_in(graph: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Labels tagged exactly ``lang`` as ``(entity, label)``; ``en-gb`` or ``EN`` do not match."""
    return graph.where((F.col("p") == LABEL) & (F.col("lang") == lang)).select(
        F.col("s").alias("entity"), F.col("o").alias("label")
    )


# Steps taken between two checkpoints of the subclass search.
STEPS_PER_ROUND = 4


def subclass_closure(graph: DataFrame, root: str = ARTIST_CLASS, edge: str = SUBCLASS_OF) -> DataFrame:
    """Every class reaching ``root`` by zero or more ``edge`` steps, with the least step count.

    Breadth-first search from the root against the edge direction. Each round
    goes a few steps on from the classes that the last one reached at its end,
    keeps the least step count per class and is checkpointed. A class found
    again, through a cycle or a diamond, keeps its lower count, so the search
    ends by itself.
    """
    spark = graph.sparkSession
    checkpoint_root(spark)
    edges = match_pattern(graph, edge, s_as="sub", o_as="sup").distinct().checkpoint(eager=True)
    reached, depth = spark.createDataFrame([(root, 0)], "class string, steps int"), 0
    while True:
        found = reached
        frontier = reached.where(F.col("steps") == depth).select("class")
        for step in range(depth + 1, depth + STEPS_PER_ROUND + 1):
            frontier = edges.join(frontier.withColumnRenamed("class", "sup"), "sup").select(F.col("sub").alias("class")).distinct()
            found = found.unionByName(frontier.withColumn("steps", F.lit(step)))
        reached = found.groupBy("class").agg(F.min("steps").alias("steps")).checkpoint(eager=True)
        depth += STEPS_PER_ROUND
        if reached.where(F.col("steps") == depth).isEmpty():
            return reached


def requirement_flags(graph: DataFrame, closure: DataFrame, with_id: bool = True) -> DataFrame:
    """Per subject with any catalog id (or with none): is_human, has_citizenship, has_artist_occupation."""
    p, o = F.col("p"), F.col("o")
    plain = graph.where(p.isin(CITIZENSHIP, CATALOG_ID) | ((p == INSTANCE_OF) & (o == HUMAN))).select("s", "p")
    artists = graph.where(p == OCCUPATION).join(closure.select(F.col("class").alias("o")), "o", "left_semi").select("s", "p")
    return (
        plain.unionByName(artists).groupBy("s")
        .agg(
            F.max(p == CATALOG_ID).alias("_has_id"),
            F.max(p == INSTANCE_OF).alias("is_human"),
            F.max(p == CITIZENSHIP).alias("has_citizenship"),
            F.max(p == OCCUPATION).alias("has_artist_occupation"),
        )
        .where(F.col("_has_id") == with_id)
        .drop("_has_id")
    )


def qualifying_pairs(graph: DataFrame, closure: DataFrame) -> DataFrame:
    """Distinct ``(human, id)`` pairs meeting every required pattern of the graph query."""
    flags = requirement_flags(graph, closure)
    ok = flags.where(F.col("is_human") & F.col("has_citizenship") & F.col("has_artist_occupation"))
    ids = match_pattern(graph, CATALOG_ID, s_as="human", o_as="id")
    # The graph is distinct, so (human, id) pairs of one property are already unique.
    return ids.join(ok.select(F.col("s").alias("human")), "human", "left_semi")


def direct_values(graph: DataFrame, humans: DataFrame, attributes: Sequence[str] = tuple(DIRECT_PROPERTIES)) -> DataFrame:
    """Values stored in the statements themselves (pseudonym, birth, death), in the form of ``attributes_long``."""
    properties = {a: DIRECT_PROPERTIES[a] for a in attributes}
    name_of_p = F.create_map(*[x for a, p in properties.items() for x in (F.lit(p), F.lit(a))])
    return (
        graph.where(F.col("p").isin(list(properties.values())))
        .select(F.col("s").alias("human"), "p", F.col("o").alias("value"))
        .join(humans, "human", "left_semi")
        .select("human", name_of_p[F.col("p")].alias("attribute"), "value")
    )


def attributes_long(graph: DataFrame, humans: DataFrame) -> DataFrame:
    """Optional values of ``humans`` as distinct ``(human, attribute, value)`` rows.

    ``humans`` has one column ``human``.  A linked entity adds a value only
    through a label tagged exactly ``en``; an entity without one adds nothing.
    Only linked values need a dedup (two entities may share a label); labels
    and stored values are unique because the graph is distinct.
    """
    labels = labels_in(graph)
    known = labels.join(humans.withColumnRenamed("human", "entity"), "entity", "left_semi").select(
        F.col("entity").alias("human"), F.lit("knownAs").alias("attribute"), F.col("label").alias("value")
    )
    name_of_p = F.create_map(*[x for a, p in LABELLED_PROPERTIES.items() for x in (F.lit(p), F.lit(a))])
    linked = (
        graph.where(F.col("p").isin(list(LABELLED_PROPERTIES.values())))
        .select(F.col("s").alias("human"), "p", F.col("o").alias("entity"))
        .join(humans, "human", "left_semi")
        .join(labels, "entity")
        .select("human", name_of_p[F.col("p")].alias("attribute"), F.col("label").alias("value"))
        .distinct()
    )
    return known.unionByName(linked).unionByName(direct_values(graph, humans))


def attribute_sets(long: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per human with a sorted distinct array per attribute (empty when none)."""
    aggs = [
        F.array_sort(F.collect_set(F.when(F.col("attribute") == a, F.col("value")))).alias(a)
        for a in attributes
    ]
    return long.groupBy("human").agg(*aggs)


def explode_sets(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """One row per combination of one value per array column; an empty or NULL array gives NULL."""
    for a in attributes:
        df = df.withColumn(a, F.explode_outer(a))
    return df


def fact_rows(pairs: DataFrame, sets: DataFrame, as_of_year: int) -> DataFrame:
    """Answer rows of the graph query for qualifying ``pairs`` given per-human value ``sets``."""
    joined = pairs.join(sets, "human", "left")
    rows = explode_sets(joined, ATTRIBUTES)
    return rows.withColumn("age", age_in_years("birth", "death", as_of_year)).select(*FACT_COLUMNS)


def pairs_and_sets(graph: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The qualifying ``(human, id)`` pairs, all or only those of ``ids``, and each human's value sets."""
    pairs = qualifying_pairs(graph, subclass_closure(graph))
    if ids is not None:
        pairs = pairs.join(ids.select("id"), "id", "left_semi")
    # The pairs feed both the value gathering and the final rows; checkpointing
    # them (one row per qualifying person and id) keeps either use from
    # recomputing the required patterns or the id restriction.
    pairs = pairs.checkpoint(eager=True)
    return pairs, attribute_sets(attributes_long(graph, pairs.select("human").distinct()))


def graph_facts(graph: DataFrame, as_of_year: int, ids: DataFrame | None = None) -> DataFrame:
    """The graph query's answer, for every catalog id or only for ``ids`` (column ``id``).

    Restricting to ``ids`` happens right after the required patterns, before
    any optional value is gathered.  Needs a checkpoint directory.
    """
    return fact_rows(*pairs_and_sets(graph, ids), as_of_year)


def touched_people(old: DataFrame, new: DataFrame, old_closure: DataFrame, new_closure: DataFrame) -> DataFrame:
    """Everyone whose facts may differ between two versions of a graph, as ``human``.

    That is the subject of any changed statement, whoever is linked to an entity
    with a changed label, and whoever has an occupation that began or ceased to
    count as artist.
    """
    flagged = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    changed = flagged.groupBy("s", "p", "o", "lang").agg(F.count("_new").alias("_in")).where("_in = 1").checkpoint(eager=True)
    relabelled = changed.where(F.col("p") == LABEL).select(F.col("s").alias("o")).distinct()
    classes = old_closure.select("class").unionByName(new_closure.select("class")).groupBy("class").count().where("count = 1").select(F.col("class").alias("o"))
    both = old.unionByName(new).select("s", "p", "o")
    linked = both.where(F.col("p").isin(list(LABELLED_PROPERTIES.values()))).join(relabelled, "o", "left_semi")
    occupied = both.where(F.col("p") == OCCUPATION).join(classes, "o", "left_semi")
    return changed.select("s").unionByName(linked.select("s")).unionByName(occupied.select("s")).distinct().select(F.col("s").alias("human"))


def facts_after_change(facts: DataFrame, old: DataFrame, new: DataFrame, as_of_year: int) -> tuple[DataFrame, DataFrame]:
    """Bring the facts of the graph ``old`` up to the graph ``new`` by working out again only the people touched.

    Returns the new facts, and the rows that went and came: ``change`` ('removed'
    or 'added') and the fact columns.
    """
    closure = subclass_closure(new)
    people = touched_people(old, new, subclass_closure(old), closure).checkpoint(eager=True)
    own = new.join(people.withColumnRenamed("human", "s"), "s", "left_semi")
    pairs = qualifying_pairs(own, closure).checkpoint(eager=True)
    around = own.where(F.col("p") != LABEL).unionByName(new.where(F.col("p") == LABEL))
    fresh = fact_rows(pairs, attribute_sets(attributes_long(around, pairs.select("human").distinct())), as_of_year).checkpoint(eager=True)
    before = facts.join(people, "human", "left_semi").select(*FACT_COLUMNS)
    sides = before.withColumn("_came", F.lit(False)).unionByName(fresh.withColumn("_came", F.lit(True)))
    changes = sides.groupBy(*FACT_COLUMNS).agg(F.min("_came").alias("_came"), F.count("_came").alias("_sides")).where("_sides = 1")
    updated = facts.join(people, "human", "left_anti").select(*FACT_COLUMNS).unionByName(fresh)
    return updated, changes.select(F.when(F.col("_came"), "added").otherwise("removed").alias("change"), *FACT_COLUMNS)


def fact_row_counts(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows each ``(human, id)`` contributes to the answer: the product of max(1, set size)."""
    sizes = [F.greatest(F.coalesce(F.size(F.col(a)), F.lit(0)), F.lit(1)).cast("long") for a in ATTRIBUTES]
    product = sizes[0]
    for s in sizes[1:]:
        product = product * s
    return pairs.join(sets, "human", "left").select("human", "id", product.alias("rows"))


def unreadable_dates(graph: DataFrame) -> DataFrame:
    """Birth and death statements whose year cannot be read, as distinct ``(s, p, o)``."""
    return (
        graph.where(F.col("p").isin(DATE_PROPERTIES))
        .where(year_of("o").isNull())
        .select("s", "p", "o")
        .distinct()
    )
