"""Catalog and view jobs: cleaning catalog documents and building the artist view.

The view joins landed graph facts to cleaned catalog documents.  Its plan
shuffles each input once for its dedup (partial aggregation first, so copies
of a hot row combine map-side), then once more on ``id`` for the joins; the
genre and instrument sets come out of a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.functions.docs import encode_artist_doc
from tunegraph.operators import catalog as cat
from tunegraph.operators.relational import dedup_rows
from tunegraph.plans.common import replace_table, run_folder
from tunegraph.schemas import ARTIST_FIELDS, FACT_COLUMNS
from tunegraph.sources.tables import read_table

# DuckDB reference SQL, over views named after the tables.
CLEAN_CATALOG_CTE = """
catalog_distinct AS (SELECT DISTINCT id, followers, genres, external_urls, href, images, name, popularity, type, uri
                     FROM artists_raw),
catalog_projected AS (SELECT DISTINCT id, followers, genres, name, popularity FROM catalog_distinct),
clean AS (SELECT id, followers.total AS followers, genres AS spotify_genres, name, popularity FROM catalog_projected)
"""

CLEAN_CATALOG_SQL = "WITH " + CLEAN_CATALOG_CTE + "SELECT * FROM clean"

DISTINCT_CATALOG_DOCUMENTS_SQL = """
SELECT DISTINCT id, followers, genres, external_urls, href, images, name, popularity, type, uri FROM artists_raw
"""

CATALOG_SNAPSHOT_VARIANTS_SQL = "WITH " + CLEAN_CATALOG_CTE + """
SELECT id, count(*) AS snapshots, min(followers) AS min_followers, max(followers) AS max_followers
FROM clean GROUP BY id
"""

FACT_SETS_CTE = """
fact_sets AS (
  SELECT id,
         coalesce(list_sort(list(DISTINCT genre) FILTER (WHERE genre IS NOT NULL)), []::VARCHAR[]) AS wikidata_genres,
         coalesce(list_sort(list(DISTINCT instrument) FILTER (WHERE instrument IS NOT NULL)), []::VARCHAR[]) AS instruments
  FROM facts GROUP BY id),
fact_attrs AS (SELECT DISTINCT id, age, birth, birthplace, death, gender, human, knownAs FROM facts)
"""

ARTIST_GENRE_INSTRUMENT_SETS_SQL = (
    "WITH facts AS (SELECT * FROM artist_facts), " + FACT_SETS_CTE + "SELECT * FROM fact_sets"
)

VIEW_SELECT = """
SELECT c.id, s.wikidata_genres, a.age, a.birth, a.birthplace, a.death, a.gender, a.human, a.knownAs,
       s.instruments, c.followers, c.spotify_genres, c.name, c.popularity
FROM clean c LEFT JOIN fact_sets s ON s.id = c.id LEFT JOIN fact_attrs a ON a.id = c.id
"""

ARTIST_VIEW_SQL = (
    "WITH facts AS (SELECT * FROM artist_facts), " + CLEAN_CATALOG_CTE + "," + FACT_SETS_CTE + VIEW_SELECT
)

VIEW_ROWS_PER_ID_SQL = "WITH " + CLEAN_CATALOG_CTE + """,
snap AS (SELECT id, count(*) AS snapshots FROM clean GROUP BY id),
attr AS (SELECT id, count(*) AS attribute_rows
         FROM (SELECT DISTINCT id, age, birth, birthplace, death, gender, human, knownAs FROM artist_facts)
         GROUP BY id)
SELECT s.id, s.snapshots, coalesce(a.attribute_rows, 0) AS attribute_rows,
       s.snapshots * greatest(1, coalesce(a.attribute_rows, 0)) AS rows
FROM snap s LEFT JOIN attr a ON a.id = s.id
"""

DISTINCT_ARTIST_FACTS_SQL = """
SELECT DISTINCT human, id, knownAs, age, gender, genre, instrument, pseudonym, birth, death, birthplace
FROM artist_facts
"""

CATALOG_DOCUMENT_CHECKS_SQL = """
SELECT DISTINCT id, 'popularity_range' AS "check" FROM artists_raw WHERE popularity IS NULL OR popularity < 0 OR popularity > 100
UNION SELECT DISTINCT id, 'type' FROM artists_raw WHERE type IS DISTINCT FROM 'artist'
UNION SELECT DISTINCT id, 'uri' FROM artists_raw WHERE uri IS DISTINCT FROM ('spotify:artist:' || id)
UNION SELECT DISTINCT id, 'genres_null' FROM artists_raw WHERE genres IS NULL
UNION SELECT DISTINCT id, 'followers_null' FROM artists_raw WHERE followers IS NULL OR followers.total IS NULL
UNION SELECT DISTINCT id, 'name_blank' FROM artists_raw WHERE name IS NULL OR NOT regexp_matches(name, '\\S')
"""


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents cleaned for the view (two-stage dedup, flat followers)."""
    return cat.clean_catalog(read_table(spark, data_dir, "artists_raw"))


def distinct_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents without exact duplicates (nested values compared in full)."""
    return dedup_rows(read_table(spark, data_dir, "artists_raw").select(*ARTIST_FIELDS))


def catalog_snapshot_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: snapshots surviving cleaning and their follower range."""
    return cat.snapshot_variants(read_table(spark, data_dir, "artists_raw"))


def artist_genre_instrument_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed fact id: sorted genre and instrument sets used by the view."""
    return cat.genre_instrument_sets(read_table(spark, data_dir, "artist_facts"))


def encode_artist_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct catalog document as JSON text with explicit nulls, as published."""
    docs = dedup_rows(read_table(spark, data_dir, "artists_raw").select(*ARTIST_FIELDS))
    return docs.select("id", encode_artist_doc().alias("json"))


def catalog_document_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows breaking the document shape, one row per (id, check)."""
    return cat.document_checks(read_table(spark, data_dir, "artists_raw"))


def distinct_artist_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fact rows without the repeats that overlapping windows produce."""
    return read_table(spark, data_dir, "artist_facts").select(*FACT_COLUMNS).distinct()


def artist_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised artist view from landed facts and catalog documents (flagship job)."""
    facts = read_table(spark, data_dir, "artist_facts")
    artists = read_table(spark, data_dir, "artists_raw")
    return replace_table(spark, run_folder(spark, "artist_view", data_dir), cat.view_join(facts, artists))


def view_rows_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the view has the rows it has per id: snapshots times distinct attribute rows."""
    facts = read_table(spark, data_dir, "artist_facts")
    artists = read_table(spark, data_dir, "artists_raw")
    snaps = cat.clean_catalog(artists).groupBy("id").agg(F.count(F.lit(1)).alias("snapshots"))
    attrs = cat.attribute_rows(facts).groupBy("id").agg(F.count(F.lit(1)).alias("attribute_rows"))
    joined = snaps.join(attrs, "id", "left").withColumn(
        "attribute_rows", F.coalesce(F.col("attribute_rows"), F.lit(0)).cast("long")
    )
    return joined.select(
        "id", "snapshots", "attribute_rows",
        (F.col("snapshots") * F.greatest(F.lit(1), F.col("attribute_rows"))).alias("rows"),
    )
