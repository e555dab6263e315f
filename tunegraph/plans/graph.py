"""Graph-query jobs over the triples and ontology tables.

All jobs start from the same graph: the distinct union of both statement
tables, filtered to the properties the job needs before the union so the
filter is pushed into the Parquet scans.  The as-of year for ages is 2026.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.config import DEFAULT_AS_OF_YEAR, join_path, work_dir
from tunegraph.functions.dates import age_in_years
from tunegraph.operators import catalog as cat
from tunegraph.operators import graph as gq
from tunegraph.operators import identities
from tunegraph.operators.records import distinct_ids, id_records
from tunegraph.operators.relational import sorted_set
from tunegraph.plans.common import current_table, replace_table, run_folder
from tunegraph.plans.shared_sql import GRAPH_CTES, GRAPH_FACTS_CTES, ID_RECORDS_CTE, VALUE_SET_CTES, age_sql, year_sql
from tunegraph.schemas import FACT_COLUMNS
from tunegraph.sources.tables import read_table, table_version

SUBCLASS_CLOSURE_SQL = "WITH RECURSIVE " + GRAPH_CTES + "SELECT class, steps FROM closure"

QUALIFYING_ARTISTS_SQL = "WITH RECURSIVE " + GRAPH_CTES + "SELECT human, id FROM pairs"

ENGLISH_LABELS_SQL = "WITH RECURSIVE " + GRAPH_CTES + "SELECT entity, label FROM en"

ARTIST_ATTRIBUTES_LONG_SQL = "WITH RECURSIVE " + GRAPH_CTES + ",\n" + VALUE_SET_CTES + "\n" + " UNION ".join(
    f"SELECT human, '{a}' AS attribute, v AS value FROM v_{a} WHERE human IN (SELECT human FROM humans)"
    for a in ["knownAs", "gender", "instrument", "birthplace", "genre", "pseudonym", "birth", "death"]
)

ARTIST_AGES_SQL = "WITH RECURSIVE " + GRAPH_CTES + ",\n" + VALUE_SET_CTES + f"""
SELECT h.human, b.v AS birth, d.v AS death, {age_sql('b.v', 'd.v')} AS age
FROM humans h LEFT JOIN v_birth b ON b.human = h.human LEFT JOIN v_death d ON d.human = h.human
"""

UNQUALIFIED_GRAPH_ENTITIES_SQL = "WITH RECURSIVE " + GRAPH_CTES + """
SELECT s, is_human, has_citizenship, has_artist_occupation FROM (
  SELECT DISTINCT i.s,
    EXISTS (SELECT 1 FROM g x WHERE x.s = i.s AND x.p = 'P31' AND x.o = 'Q5') AS is_human,
    EXISTS (SELECT 1 FROM g x WHERE x.s = i.s AND x.p = 'P27') AS has_citizenship,
    EXISTS (SELECT 1 FROM g x JOIN closure c ON c.class = x.o WHERE x.s = i.s AND x.p = 'P106') AS has_artist_occupation
  FROM g i WHERE i.p = 'P1902')
WHERE NOT (is_human AND has_citizenship AND has_artist_occupation)
"""

ENTITIES_MISSING_ENGLISH_LABEL_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
links AS (SELECT DISTINCT x.o AS entity, x.p AS property, x.s AS human
          FROM g x JOIN humans h ON h.human = x.s WHERE x.p IN ('P21', 'P1303', 'P19', 'P136')),
tags AS (SELECT s AS entity, list_sort(list(DISTINCT lang) FILTER (WHERE lang IS NOT NULL)) AS tags
         FROM g WHERE p = 'rdfs:label' GROUP BY s)
SELECT l.entity, l.property, count(DISTINCT l.human) AS uses, coalesce(any_value(t.tags), []::VARCHAR[]) AS tags
FROM links l LEFT JOIN tags t ON t.entity = l.entity
WHERE NOT EXISTS (SELECT 1 FROM en WHERE en.entity = l.entity)
GROUP BY l.entity, l.property
"""

ARTIST_PSEUDONYM_SETS_SQL = "WITH RECURSIVE " + GRAPH_CTES + """
SELECT p.human, p.id, list_sort(list(DISTINCT x.o)) AS pseudonyms
FROM pairs p JOIN g x ON x.s = p.human AND x.p = 'P742' GROUP BY p.human, p.id
"""

GRAPH_ARTIST_FACTS_SQL = "WITH RECURSIVE " + GRAPH_FACTS_CTES + "SELECT * FROM facts"

REQUESTED_ARTIST_FACTS_SQL = "WITH RECURSIVE " + GRAPH_FACTS_CTES + "," + ID_RECORDS_CTE + """
SELECT * FROM facts WHERE id IN (SELECT id FROM id_records WHERE id IS NOT NULL)
"""

GRAPH_IDS_MISSING_FROM_CATALOG_SQL = "WITH RECURSIVE " + GRAPH_CTES + """
SELECT p.id, list_sort(list(DISTINCT p.human)) AS humans FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM artists_raw a WHERE a.id = p.id) GROUP BY p.id
"""

FACT_ROWS_PER_PERSON_SQL = "WITH RECURSIVE " + GRAPH_FACTS_CTES + """
SELECT human, id, count(*) AS rows FROM facts GROUP BY human, id
"""

GRAPH_VS_LANDED_FACTS_SQL = "WITH RECURSIVE " + GRAPH_FACTS_CTES + """,
landed AS (SELECT DISTINCT human, id, knownAs, age, gender, genre, instrument, pseudonym, birth, death, birthplace
           FROM artist_facts),
fresh AS (SELECT * FROM facts WHERE id IN (SELECT id FROM artist_facts))
SELECT 'landed_only' AS side, * FROM (SELECT * FROM landed EXCEPT SELECT * FROM fresh)
UNION ALL
SELECT 'graph_only' AS side, * FROM (SELECT * FROM fresh EXCEPT SELECT * FROM landed)
"""

GRAPH_DATE_CHECKS_SQL = "WITH RECURSIVE " + GRAPH_CTES + f"""
SELECT DISTINCT s, p, o FROM g WHERE p IN ('P569', 'P570') AND {year_sql('o')} IS NULL
"""

REQUESTED_IDS_WITHOUT_FACTS_SQL = "WITH RECURSIVE " + GRAPH_FACTS_CTES + "," + ID_RECORDS_CTE + """
SELECT id, count(*) AS records FROM id_records
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM facts)
GROUP BY id
"""

ARTIST_IDENTITIES_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
links AS (SELECT DISTINCT s AS entity, o AS id FROM g WHERE p = 'P1902'),
reached(id, other) AS (
  SELECT id, id FROM links
  UNION
  SELECT r.id, b.id FROM reached r JOIN links a ON a.id = r.other JOIN links b ON b.entity = a.entity)
SELECT r.id, min(r.other) AS identity, count(DISTINCT r.other) AS ids, count(DISTINCT l.entity) AS entities
FROM reached r JOIN links l ON l.id = r.other GROUP BY r.id
"""


def load_graph(spark: SparkSession, data_dir: str, properties=None, store: bool = True) -> DataFrame:
    """The distinct union of triples and ontology, limited to ``properties`` if given.

    With ``store`` the graph is written once, partitioned by property, to a
    fresh folder under the checkpoint root, and read back from there.
    """
    props = gq.QUERY_PROPERTIES if properties is None else properties
    graph = gq.graph_of([read_table(spark, data_dir, "triples"), read_table(spark, data_dir, "ontology")], props)
    return gq.store_graph(graph, work_dir(spark, "graph")) if store else graph


def current_facts(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """The graph query's answer for every catalog id, kept under ``base`` and brought up to date when the graph changed.

    Each version of the graph is stored with its facts. A new one starts from
    the last, and only people touched by changed statements are worked out again.
    """
    version = "-".join(table_version(spark, data_dir, name) for name in ("triples", "ontology"))
    known = current_table(spark, join_path(base, "versions"))
    last = known.first() if known else None
    if not last or last.version != version:
        path = join_path(base, f"graph-{uuid.uuid4().hex}")
        graph = gq.store_graph(load_graph(spark, data_dir, store=False), path)
        if last:
            old = spark.read.parquet(last.graph).select("s", "p", "o", "lang")
            facts, _ = gq.facts_after_change(spark.read.parquet(last.facts), old, graph, DEFAULT_AS_OF_YEAR)
        else:
            facts = gq.graph_facts(graph, DEFAULT_AS_OF_YEAR)
        facts.write.parquet(f"{path}-facts")
        last = replace_table(spark, join_path(base, "versions"), spark.createDataFrame([(version, path, f"{path}-facts")], "version string, graph string, facts string")).first()
    return spark.read.parquet(last.facts).select(*FACT_COLUMNS)


def _graph_and_pairs(spark: SparkSession, data_dir: str):
    """The stored graph and its qualifying pairs, worked out once for all their uses."""
    graph = load_graph(spark, data_dir)
    return graph, gq.qualifying_pairs(graph, gq.subclass_closure(graph)).checkpoint(eager=True)


def subclass_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes reaching the artist class by subclass steps, with the least step count."""
    return gq.subclass_closure(load_graph(spark, data_dir, [gq.SUBCLASS_OF], store=False))


def qualifying_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """(person, catalog id) pairs meeting the graph query's required patterns."""
    return _graph_and_pairs(spark, data_dir)[1]


def english_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity's labels tagged exactly 'en'."""
    return gq.labels_in(load_graph(spark, data_dir, [gq.LABEL], store=False))


def artist_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying people's optional values, one row per (human, attribute, value)."""
    graph, pairs = _graph_and_pairs(spark, data_dir)
    return gq.attributes_long(graph, pairs.select("human").distinct())


def artist_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying people's ages by year, one row per (birth, death) combination."""
    graph, pairs = _graph_and_pairs(spark, data_dir)
    humans = pairs.select("human").distinct()
    sets = gq.attribute_sets(gq.direct_values(graph, humans, ["birth", "death"]), ["birth", "death"])
    rows = gq.explode_sets(humans.join(sets, "human", "left"), ["birth", "death"])
    return rows.select(
        "human", "birth", "death",
        age_in_years("birth", "death", DEFAULT_AS_OF_YEAR).alias("age"),
    )


def unqualified_graph_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities with a catalog id that fail a required pattern, with the flags that explain it."""
    graph = load_graph(spark, data_dir)
    flags = gq.requirement_flags(graph, gq.subclass_closure(graph))
    return flags.where(~(F.col("is_human") & F.col("has_citizenship") & F.col("has_artist_occupation")))


def entities_missing_english_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked entities whose values drop out of the facts for lack of an English label."""
    graph, pairs = _graph_and_pairs(spark, data_dir)
    humans = pairs.select("human").distinct()
    links = (
        graph.where(F.col("p").isin(list(gq.LABELLED_PROPERTIES.values())))
        .select(F.col("s").alias("human"), F.col("p").alias("property"), F.col("o").alias("entity"))
        .join(humans, "human", "left_semi")
    )
    label_info = (
        graph.where(F.col("p") == gq.LABEL)
        .groupBy(F.col("s").alias("entity"))
        .agg(sorted_set("lang").alias("tags"), F.max(F.col("lang") == gq.ENGLISH).alias("_has_en"))
    )
    uses = links.groupBy("entity", "property").agg(F.countDistinct("human").alias("uses"))
    return (
        uses.join(label_info, "entity", "left")
        .where(~F.coalesce(F.col("_has_en"), F.lit(False)))
        .select("entity", "property", "uses", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))
    )


def artist_pseudonym_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying pairs' sorted pseudonyms (values the view leaves out)."""
    graph, pairs = _graph_and_pairs(spark, data_dir)
    pseudonyms = (
        gq.match_pattern(graph, gq.DIRECT_PROPERTIES["pseudonym"], s_as="human", o_as="value")
        .groupBy("human")
        .agg(sorted_set("value").alias("pseudonyms"))
    )
    return pairs.join(pseudonyms, "human").select("human", "id", "pseudonyms")


def graph_artist_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph query's answer for every catalog id in the graph."""
    return gq.graph_facts(load_graph(spark, data_dir), DEFAULT_AS_OF_YEAR)


def requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist ids requested on the id topic."""
    return distinct_ids(read_table(spark, data_dir, "id_messages"))


def requested_artist_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph query's answer restricted to ids requested on the id topic."""
    return gq.graph_facts(load_graph(spark, data_dir), DEFAULT_AS_OF_YEAR, ids=requested_ids(spark, data_dir))


def graph_ids_missing_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying graph ids the catalog lacks, which the view's right join drops."""
    _, pairs = _graph_and_pairs(spark, data_dir)
    catalog_ids = read_table(spark, data_dir, "artists_raw").select("id")
    return (
        pairs.join(catalog_ids, "id", "left_anti")
        .groupBy("id")
        .agg(sorted_set("human").alias("humans"))
    )


def fact_rows_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per (human, id): the product of their value-set sizes, without building the rows."""
    return gq.fact_row_counts(*gq.pairs_and_sets(load_graph(spark, data_dir)))


def graph_vs_landed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows present only in the landed facts or only in a fresh graph evaluation."""
    landed = read_table(spark, data_dir, "artist_facts").select(*FACT_COLUMNS)
    fresh = gq.graph_facts(load_graph(spark, data_dir), DEFAULT_AS_OF_YEAR, ids=landed.select("id").distinct())
    both = landed.withColumn("_l", F.lit(True)).unionByName(fresh.withColumn("_l", F.lit(False)))
    sides = both.groupBy(*FACT_COLUMNS).agg(F.max("_l").alias("_in_l"), F.min("_l").alias("_only_l"))
    # _in_l: present in landed; _only_l: never seen on the graph side.
    return sides.where(F.col("_in_l") == F.col("_only_l")).select(
        F.when(F.col("_only_l"), F.lit("landed_only")).otherwise(F.lit("graph_only")).alias("side"), *FACT_COLUMNS
    )


def graph_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth and death statements whose year cannot be read."""
    return gq.unreadable_dates(load_graph(spark, data_dir, gq.DATE_PROPERTIES, store=False))


def requested_ids_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids the graph query cannot enrich, with their record counts."""
    graph = load_graph(spark, data_dir)
    recs = id_records(read_table(spark, data_dir, "id_messages")).where(F.col("id").isNotNull())
    counts = recs.groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    pairs = gq.qualifying_pairs(graph, gq.subclass_closure(graph))
    return counts.join(pairs.select("id"), "id", "left_anti")


def graph_artist_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist view rebuilt from a fresh graph evaluation instead of landed facts.

    It is made from each person's value sets, so the product of their values is
    never built.
    """
    pairs, sets = gq.pairs_and_sets(load_graph(spark, data_dir))
    valued = pairs.join(sets, "human", "left").checkpoint(eager=True)
    merged = {"wikidata_genres": "genre", "instruments": "instrument"}
    id_sets = valued.groupBy("id").agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(out) for out, c in merged.items()])
    people = gq.explode_sets(valued, ["knownAs", "gender", "birth", "death", "birthplace"])
    people = people.withColumn("age", age_in_years("birth", "death", DEFAULT_AS_OF_YEAR)).select(*cat.ATTRIBUTE_COLUMNS).distinct()
    view = cat.view_of(id_sets, people, read_table(spark, data_dir, "artists_raw"))
    return replace_table(spark, run_folder(spark, "graph_artist_view", data_dir), view)


def artist_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids that belong to one artist, as chains of graph entities link them."""
    return identities.artist_identities(gq.match_pattern(load_graph(spark, data_dir, [gq.CATALOG_ID], store=False), gq.CATALOG_ID, s_as="entity", o_as="id"))
