"""Reports that compare the catalog's documents with the graph's facts, and follow artists over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.functions.docs import parse_artist_docs
from tunegraph.functions.text import plain_name
from tunegraph.operators import graph as gq
from tunegraph.operators.credits import explode_credits
from tunegraph.operators.records import distinct_records
from tunegraph.operators.relational import sorted_set
from tunegraph.operators.results import result_rows
from tunegraph.plans.graph import load_graph
from tunegraph.plans.harvest import CREDITS_CTE
from tunegraph.plans.shared_sql import GRAPH_CTES
from tunegraph.schemas import FACT
from tunegraph.sources.tables import read_table
from tunegraph.streaming.landing import land_facts

GENRE_VOCABULARY_DRIFT_SQL = """
WITH graph AS (SELECT * FROM triples UNION SELECT * FROM ontology),
labels AS (SELECT g.s, l.o AS label FROM graph g JOIN graph l ON l.s = g.o
           WHERE g.p = 'P136' AND l.p = 'rdfs:label' AND l.lang = 'en'),
heard AS (SELECT DISTINCT i.o AS id, label FROM labels JOIN graph i USING (s) WHERE i.p = 'P1902'),
catalog AS (SELECT DISTINCT id, unnest(genres) AS genre FROM artists_raw)
SELECT label AS graph_genre, genre AS catalog_genre, count(*) AS artists
FROM heard JOIN catalog USING (id)
WHERE genre IS NOT NULL AND genre NOT IN (SELECT label FROM labels) GROUP BY ALL
"""

PLAYLIST_DEMOGRAPHICS_SQL = "WITH " + CREDITS_CTE + """,
heard AS (SELECT playlist_id, artist_id, count(*) AS n FROM credits GROUP BY ALL),
genders AS (SELECT DISTINCT id, gender FROM artist_facts WHERE gender IS NOT NULL),
ages AS (SELECT DISTINCT id, age FROM artist_facts WHERE age IS NOT NULL),
parts AS (SELECT playlist_id, artist_id, n, coalesce(gender, 'unknown') AS gender FROM heard LEFT JOIN genders ON id = artist_id),
means AS (SELECT playlist_id, gender, avg(age) AS mean_age FROM parts JOIN ages ON id = artist_id GROUP BY ALL),
totals AS (SELECT playlist_id, count(*) AS total FROM credits GROUP BY ALL)
SELECT playlist_id, gender, count(*) AS artists, sum(n)::BIGINT AS credits, sum(n) / any_value(total) AS credit_share, any_value(mean_age) AS mean_age
FROM parts JOIN totals USING (playlist_id) LEFT JOIN means USING (playlist_id, gender) GROUP BY playlist_id, gender
"""

GRAPH_LINK_CANDIDATES_SQL = "WITH RECURSIVE " + GRAPH_CTES + r""",
people AS (
  SELECT DISTINCT i.s FROM g i
  WHERE i.p = 'P31' AND i.o = 'Q5' AND i.s NOT IN (SELECT s FROM g WHERE p = 'P1902' AND s IS NOT NULL)
    AND EXISTS (SELECT 1 FROM g x WHERE x.s = i.s AND x.p = 'P27')
    AND EXISTS (SELECT 1 FROM g x JOIN closure c ON c.class = x.o WHERE x.s = i.s AND x.p = 'P106')),
names AS (
  SELECT s AS human, NULL::VARCHAR AS id, o AS name FROM g JOIN people USING (s) WHERE p = 'P742' OR (p = 'rdfs:label' AND lang = 'en')
  UNION ALL
  SELECT NULL, id, name FROM artists_raw WHERE id NOT IN (SELECT o FROM g WHERE p = 'P1902' AND o IS NOT NULL)),
plain AS (SELECT human, id, trim(regexp_replace(lower(name), '[\s\x0B\x{85}\pZ]+', ' ', 'g')) AS name FROM names)
SELECT name, list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)) AS ids, list_sort(list(DISTINCT human) FILTER (WHERE human IS NOT NULL)) AS humans
FROM plain WHERE name <> '' GROUP BY name HAVING count(id) > 0 AND count(human) > 0
"""


def _valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "artist_messages").select("partition", "offset", "timestamp", "value")
    return parse_artist_docs(distinct_records(records)).where(F.col("reason").isNull()).select(
        "id", F.col("followers.total").alias("followers"), "timestamp", F.struct("timestamp", "partition", "offset").alias("arrival"))


def view_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's newest follower total and its time, beside the time of its newest graph facts.

    An enrichment is stale where ``facts_at`` is NULL or earlier than ``snapshot_at``.
    """
    newest = _valid_documents(spark, data_dir).groupBy("id").agg(F.max_by(F.struct("followers", "timestamp"), "arrival").alias("d"))
    messages = read_table(spark, data_dir, "fact_messages")
    times = distinct_records(messages.select("partition", "offset", "timestamp"))
    rows = land_facts(messages)[0].select("partition", "offset", "id").distinct()
    facts = rows.join(times, ["partition", "offset"]).groupBy("id").agg(F.max("timestamp").alias("facts_at"))
    return newest.join(facts, "id", "left").select("id", "d.followers", F.col("d.timestamp").alias("snapshot_at"), "facts_at")


def monthly_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's last follower total per month (in UTC) and its change since the month before that has one."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    months = (
        _valid_documents(spark, data_dir).where(F.col("followers").isNotNull())
        .groupBy("id", F.trunc(day, "month").alias("month"))
        .agg(F.max_by("followers", "arrival").alias("followers"), F.count(F.lit(1)).alias("snapshots"))
    )
    before = F.lag("followers").over(Window.partitionBy("id").orderBy("month"))
    return months.select("id", "month", "followers", (F.col("followers") - before).alias("change"), "snapshots")


def genre_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph genre, the catalog genres of the same artists that are no graph genre, to map the vocabularies."""
    graph = load_graph(spark, data_dir, [gq.LABEL, gq.CATALOG_ID, gq.LABELLED_PROPERTIES["genre"]])
    genres = gq.match_pattern(graph, gq.LABELLED_PROPERTIES["genre"], o_as="entity")
    labels = genres.join(gq.labels_in(graph), "entity").select("s", F.col("label").alias("graph_genre")).distinct()
    heard = labels.join(gq.match_pattern(graph, gq.CATALOG_ID, o_as="id"), "s").select("id", "graph_genre").distinct()
    catalog = read_table(spark, data_dir, "artists_raw").select("id", F.explode("genres").alias("catalog_genre")).where(F.col("catalog_genre").isNotNull()).distinct()
    own = catalog.join(labels.select(F.col("graph_genre").alias("catalog_genre")).distinct(), "catalog_genre", "left_anti")
    return heard.join(own, "id").groupBy("graph_genre", "catalog_genre").agg(F.count("id").alias("artists"))


def playlist_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is heard on each playlist: artists, credits and mean age per gender of the graph facts.

    An artist without a known gender counts as ``unknown``, one with several counts
    in full under each. Credits are counted per playlist and artist before the
    facts are joined, so that repeated credits don't move.
    """
    credits = explode_credits(read_table(spark, data_dir, "playlists"), ["playlist_id"])
    heard = credits.groupBy("playlist_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    facts = read_table(spark, data_dir, "artist_facts").groupBy(F.col("id").alias("artist_id")).agg(
        F.collect_set("gender").alias("genders"), F.sum_distinct("age").alias("ages"), F.count_distinct("age").alias("aged"))
    gender = F.explode(F.when(F.size("genders") > 0, F.col("genders")).otherwise(F.array(F.lit("unknown")))).alias("gender")
    parts = heard.join(facts, "artist_id", "left").select("playlist_id", gender, "n", "ages", "aged")
    by_gender = parts.groupBy("playlist_id", "gender").agg(
        F.count(F.lit(1)).alias("artists"), F.sum("n").alias("credits"), F.try_divide(F.sum("ages"), F.sum("aged")).alias("mean_age"))
    totals = heard.groupBy("playlist_id").agg(F.sum("n").alias("total"))
    return by_gender.join(totals, "playlist_id").select("playlist_id", "gender", "artists", "credits", (F.col("credits") / F.col("total")).alias("credit_share"), "mean_age")


def graph_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by catalog artists without a graph entity and graph artists without a catalog id."""
    graph = load_graph(spark, data_dir)
    flags = gq.requirement_flags(graph, gq.subclass_closure(graph), with_id=False)
    people = flags.where("is_human and has_citizenship and has_artist_occupation").select("s")
    pseudonyms = gq.match_pattern(graph, gq.DIRECT_PROPERTIES["pseudonym"], o_as="name")
    called = gq.labels_in(graph).toDF("s", "name").unionByName(pseudonyms).join(people, "s", "left_semi")
    catalog = read_table(spark, data_dir, "artists_raw").select("id", "name").join(gq.match_pattern(graph, gq.CATALOG_ID, o_as="id"), "id", "left_anti")
    by_name = lambda names, key, out: names.select(plain_name("name").alias("name"), key).where("name <> ''").groupBy("name").agg(sorted_set(key).alias(out))
    return by_name(catalog.where("id is not null"), "id", "ids").join(by_name(called, "s", "humans"), "name")


def land_result_documents(documents: DataFrame, path: str) -> DataFrame:
    """Land JSON result documents (column ``text``) as JSON fact rows in a new folder ``path`` and return them."""
    result_rows(documents).write.option("ignoreNullFields", "false").json(path)
    return documents.sparkSession.read.schema(FACT).json(path)
