"""Harvest jobs: manifests to playlist entries, credits, and the artists' catalog documents.

Repeated manifest entries resolve again, so the credit bag grows with the
entries; summaries that only need counts or distinct sets (per manifest, per
artist) work from per-playlist summaries instead of the expanded bag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.config import join_path, work_dir
from tunegraph.functions.docs import encode_artist_doc
from tunegraph.operators import catalog as cat
from tunegraph.operators import credits as cr
from tunegraph.operators.records import id_records
from tunegraph.operators.relational import chunk_keys, sorted_set
from tunegraph.plans.common import finish_run, finished_runs, run_folder
from tunegraph.plans.shared_sql import ID_RECORDS_CTE
from tunegraph.schemas import row_of
from tunegraph.sources.tables import read_table
from tunegraph.sources.topics import to_topic_records, write_topic

# Catalog lookups are made for at most this many ids per request.
CATALOG_CHUNK = 49

CREDIT = row_of(path=T.StringType(), entry_pos=T.IntegerType(), playlist_id=T.StringType(), item_pos=T.IntegerType(), artist_pos=T.IntegerType(), artist_id=T.StringType())

ENTRIES_CTE = """
tokens AS (
  SELECT path, i, regexp_replace(string_split(text, ',')[i], '^\\s+|\\s+$', '', 'g') AS entry
  FROM (SELECT path, text, unnest(range(1, len(string_split(text, ',')) + 1)) AS i
        FROM manifests WHERE text IS NOT NULL)),
entries AS (
  SELECT path, (row_number() OVER (PARTITION BY path ORDER BY i) - 1)::INTEGER AS entry_pos, entry,
         regexp_extract(entry, '([^:]*)$', 1) AS playlist_id
  FROM tokens WHERE entry <> '')
"""

CREDITS_CTE = """
pl_items AS (
  SELECT playlist_id, i - 1 AS item_pos, items[i] AS item
  FROM (SELECT playlist_id, items, unnest(range(1, len(items) + 1)) AS i FROM playlists)),
pl_artists AS (
  SELECT playlist_id, item_pos, item.track.id AS track_id, j - 1 AS artist_pos, item.track.artists[j] AS a
  FROM (SELECT *, unnest(range(1, len(item.track.artists) + 1)) AS j FROM pl_items WHERE item.track IS NOT NULL)),
credits AS (
  SELECT playlist_id, item_pos::INTEGER AS item_pos, artist_pos::INTEGER AS artist_pos, track_id, a.id AS artist_id
  FROM pl_artists WHERE a.id IS NOT NULL)
"""

HARVEST_CTE = ENTRIES_CTE + "," + CREDITS_CTE + """,
harvest AS (
  SELECT e.path, e.entry_pos, e.playlist_id, c.item_pos, c.artist_pos, c.artist_id
  FROM entries e JOIN credits c ON c.playlist_id = e.playlist_id)
"""

SPLIT_MANIFEST_ENTRIES_SQL = "WITH " + ENTRIES_CTE + "SELECT path, entry_pos, entry, playlist_id FROM entries"

RESOLVE_MANIFEST_ENTRIES_SQL = "WITH " + ENTRIES_CTE + """
SELECT e.path, e.entry_pos, e.playlist_id, (p.playlist_id IS NOT NULL) AS found, len(p.items)::INTEGER AS items
FROM entries e LEFT JOIN playlists p ON p.playlist_id = e.playlist_id
"""

EXPLODE_PLAYLIST_CREDITS_SQL = "WITH " + CREDITS_CTE + "SELECT * FROM credits"

ARTIST_PLAYLISTS_SQL = "WITH " + CREDITS_CTE + """
SELECT artist_id, count(*) AS credits, list_sort(list(DISTINCT playlist_id)) AS playlists
FROM credits GROUP BY artist_id
"""

PLAYLIST_GENRE_SETS_SQL = "WITH " + CREDITS_CTE + """,
artist_genres AS (SELECT id, unnest(genres) AS genre FROM artists_raw),
pg AS (SELECT DISTINCT c.playlist_id, g.genre FROM credits c JOIN artist_genres g ON g.id = c.artist_id
       WHERE g.genre IS NOT NULL)
SELECT p.playlist_id, coalesce(list_sort(list(pg.genre) FILTER (WHERE pg.genre IS NOT NULL)), []::VARCHAR[]) AS genres
FROM playlists p LEFT JOIN pg ON pg.playlist_id = p.playlist_id GROUP BY p.playlist_id
"""

CREDITS_BY_MANIFEST_SQL = "WITH " + HARVEST_CTE + """,
ent AS (SELECT path, count(*) AS entries,
               count(*) FILTER (WHERE playlist_id IN (SELECT playlist_id FROM playlists)) AS resolved
        FROM entries GROUP BY path),
hc AS (SELECT path, count(*) AS credits, count(DISTINCT artist_id) AS artists FROM harvest GROUP BY path)
SELECT m.path, coalesce(ent.entries, 0) AS entries, coalesce(ent.resolved, 0) AS resolved,
       coalesce(hc.credits, 0) AS credits, coalesce(hc.artists, 0) AS artists
FROM manifests m LEFT JOIN ent ON ent.path = m.path LEFT JOIN hc ON hc.path = m.path
"""

HARVEST_CREDITS_SQL = "WITH " + HARVEST_CTE + "SELECT * FROM harvest"


def _manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifests")


def _playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlists")


def split_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest's clean playlist entries, in order, repeats kept."""
    return cr.manifest_entries(_manifests(spark, data_dir))


def resolve_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest entry resolved to its playlist, flagging unknown playlists."""
    return cr.resolve_entries(cr.manifest_entries(_manifests(spark, data_dir)), _playlists(spark, data_dir))


def explode_playlist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every playlist flattened into artist credits in track order."""
    return cr.explode_credits(_playlists(spark, data_dir), ["playlist_id"])


def artist_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited artist: credit count and the playlists crediting it."""
    credits = cr.explode_credits(_playlists(spark, data_dir), ["playlist_id"])
    return credits.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("credits"), sorted_set("playlist_id").alias("playlists")
    )


def playlist_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each playlist described by the catalog genres of the artists it credits."""
    playlists = _playlists(spark, data_dir)
    pairs = cr.explode_credits(playlists, ["playlist_id"]).select("playlist_id", "artist_id").distinct()
    artist_genres = (
        read_table(spark, data_dir, "artists_raw")
        .select(F.col("id").alias("artist_id"), F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )
    genres = pairs.join(artist_genres, "artist_id").select("playlist_id", "genre").distinct()
    per_playlist = genres.groupBy("playlist_id").agg(sorted_set("genre").alias("genres"))
    return playlists.select("playlist_id").join(per_playlist, "playlist_id", "left").select(
        "playlist_id", F.coalesce("genres", F.array().cast("array<string>")).alias("genres")
    )


def credits_by_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest: entries, resolved entries, credits and distinct artists of its harvest.

    Credits are summed from per-playlist credit counts, and distinct artists
    come from distinct (manifest, playlist) and (playlist, artist) pairs, so
    repeated entries of popular playlists are never expanded.
    """
    manifests = _manifests(spark, data_dir)
    playlists = _playlists(spark, data_dir)
    resolved = cr.resolve_entries(cr.manifest_entries(manifests), playlists)
    credits = cr.explode_credits(playlists, ["playlist_id"])
    per_playlist = credits.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_credits"))
    entry_counts = (
        resolved.join(per_playlist, "playlist_id", "left")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("found"), F.lit(1))).alias("resolved"),
            F.coalesce(F.sum("_credits"), F.lit(0)).alias("credits"),
        )
    )
    listed = resolved.where("found").select("path", "playlist_id").distinct()
    artists = (
        listed.join(credits.select("playlist_id", "artist_id").distinct(), "playlist_id")
        .groupBy("path")
        .agg(F.countDistinct("artist_id").alias("artists"))
    )
    zero = F.lit(0).cast("long")
    return (
        manifests.select("path")
        .join(entry_counts, "path", "left")
        .join(artists, "path", "left")
        .select(
            "path",
            F.coalesce("entries", zero).alias("entries"),
            F.coalesce("resolved", zero).alias("resolved"),
            F.coalesce(F.col("credits").cast("long"), zero).alias("credits"),
            F.coalesce("artists", zero).alias("artists"),
        )
    )


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.harvest_credits(_manifests(spark, data_dir), _playlists(spark, data_dir))


def harvest_new_manifests(spark: SparkSession, manifests: DataFrame, playlists: DataFrame, base: str) -> DataFrame:
    """Harvest the manifests that no earlier run under ``base`` has finished; return the credits of all runs.

    A manifest counts as finished together with its credits. One whose run was
    stopped halfway is harvested again, and its first attempt is never read.
    """
    done = finished_runs(spark, base, "manifests", row_of(path=T.StringType()))
    new = manifests.join(done, "path", "left_anti").checkpoint(eager=True)
    if not new.isEmpty():
        finish_run(spark, base, credits=cr.harvest_credits(new, playlists), manifests=new.select("path"))
    return finished_runs(spark, base, "credits", CREDIT)


def harvest_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered bag of artist credits of every manifest entry; each manifest is harvested once."""
    return harvest_new_manifests(spark, _manifests(spark, data_dir), _playlists(spark, data_dir), run_folder(spark, "harvest_credits", data_dir))


def harvested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist ids of the harvest."""
    return _credits(spark, data_dir).select(F.col("artist_id").alias("id")).distinct()


def harvest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog document per harvested artist id that the catalog knows."""
    return cat.one_document_per_id(read_table(spark, data_dir, "artists_raw"), harvested_ids(spark, data_dir))


def catalog_lookup_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct harvested ids in lookup chunks of at most 49."""
    return chunk_keys(harvested_ids(spark, data_dir), "id", CATALOG_CHUNK)


def fan_out(credits: DataFrame, documents: DataFrame) -> DataFrame:
    """The two outputs of one harvest as ``(topic, value)`` messages.

    Every credit goes to ``spotify_ids`` (repeats kept); every found document
    goes to ``spotify`` as JSON with explicit nulls.
    """
    ids = credits.select(F.lit("spotify_ids").alias("topic"), F.col("artist_id").alias("value"))
    docs = documents.select(F.lit("spotify").alias("topic"), encode_artist_doc().alias("value"))
    return ids.unionByName(docs)


def harvest_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one harvest to the id topic and the document topic; return the messages.

    The harvest is checkpointed once, so both outputs come from the same
    harvest.  Both topics are written through the files transport (appends, so
    a replayed batch adds copies but never loses messages) and read back.
    """
    credits = _credits(spark, data_dir).checkpoint(eager=True)
    ids = credits.select(F.col("artist_id").alias("id")).distinct()
    documents = cat.one_document_per_id(read_table(spark, data_dir, "artists_raw"), ids)
    base = work_dir(spark, "harvest_fan_out")
    messages = fan_out(credits, documents)
    target = join_path(base, "topics")
    spark.createDataFrame([], "topic string, key binary, value binary").write.mode("overwrite").parquet(target)
    for topic in ("spotify_ids", "spotify"):
        write_topic(to_topic_records(messages.where(F.col("topic") == topic), topic, "value"), target)
    landed = spark.read.parquet(target)
    return landed.select("topic", F.col("value").cast("string").alias("value"))


UNCATALOGUED_CREDIT_IDS_SQL = "WITH " + ID_RECORDS_CTE + """
SELECT id, count(*) AS records FROM id_records
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM artists_raw)
GROUP BY id
"""


def uncatalogued_credit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids the catalog does not know, with their record counts."""
    recs = id_records(read_table(spark, data_dir, "id_messages")).where(F.col("id").isNotNull())
    counts = recs.groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(read_table(spark, data_dir, "artists_raw").select("id"), "id", "left_anti")


ARTIST_REACH_SQL = "WITH " + HARVEST_CTE + """,
pop AS (SELECT id, max(popularity) AS max_popularity FROM artists_raw GROUP BY id)
SELECT h.artist_id, count(*) AS credits, count(DISTINCT h.playlist_id) AS playlists,
       count(DISTINCT h.path) AS manifests, any_value(pop.max_popularity) AS max_popularity
FROM harvest h LEFT JOIN pop ON pop.id = h.artist_id GROUP BY h.artist_id
"""

MANIFEST_ENRICHMENT_COVERAGE_SQL = "WITH " + HARVEST_CTE + """,
pairs AS (SELECT DISTINCT path, artist_id FROM harvest),
per_path AS (
  SELECT path, count(*) AS artists,
         count(*) FILTER (WHERE artist_id IN (SELECT id FROM artists_raw)) AS catalogued,
         count(*) FILTER (WHERE artist_id IN (SELECT id FROM artist_facts)) AS enriched
  FROM pairs GROUP BY path)
SELECT m.path, coalesce(p.artists, 0) AS artists, coalesce(p.catalogued, 0) AS catalogued,
       coalesce(p.enriched, 0) AS enriched
FROM manifests m LEFT JOIN per_path p ON p.path = m.path
"""


def _playlist_artist_credits(playlists: DataFrame) -> DataFrame:
    """Credits per (playlist, artist), counted map-side before any join."""
    return (
        cr.explode_credits(playlists, ["playlist_id"])
        .groupBy("playlist_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def _manifest_artists(entries: DataFrame, per_pair: DataFrame) -> DataFrame:
    """Distinct (path, artist) pairs of the harvest, from distinct (path, playlist) entries."""
    listed = entries.select("path", "playlist_id").distinct()
    return listed.join(per_pair.select("playlist_id", "artist_id"), "playlist_id").select("path", "artist_id").distinct()


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per harvested artist: credits in the harvest, playlists, manifests and best catalog popularity.

    Credits are summed as (entries naming a playlist) x (credits of the artist
    on it), so repeated entries of popular playlists are never expanded.
    """
    entries = cr.manifest_entries(_manifests(spark, data_dir))
    per_pair = _playlist_artist_credits(_playlists(spark, data_dir))
    per_playlist = entries.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_e"))
    credits = (
        per_pair.join(per_playlist, "playlist_id")
        .groupBy("artist_id")
        .agg((F.sum(F.col("_c") * F.col("_e"))).cast("long").alias("credits"), F.count(F.lit(1)).alias("playlists"))
    )
    manifests = _manifest_artists(entries, per_pair).groupBy("artist_id").agg(F.count(F.lit(1)).alias("manifests"))
    popularity = read_table(spark, data_dir, "artists_raw").groupBy(F.col("id").alias("artist_id")).agg(
        F.max("popularity").alias("max_popularity")
    )
    return (
        credits.join(manifests, "artist_id")
        .join(popularity, "artist_id", "left")
        .select("artist_id", "credits", "playlists", "manifests", "max_popularity")
    )


def manifest_enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest: distinct harvested artists, how many the catalog knows, how many have landed facts."""
    manifests = _manifests(spark, data_dir)
    pairs = _manifest_artists(cr.manifest_entries(manifests), _playlist_artist_credits(_playlists(spark, data_dir)))
    catalogued = read_table(spark, data_dir, "artists_raw").select(F.col("id").alias("artist_id")).distinct()
    enriched = read_table(spark, data_dir, "artist_facts").select(F.col("id").alias("artist_id")).distinct()
    flagged = (
        pairs.join(catalogued.withColumn("_cat", F.lit(1)), "artist_id", "left")
        .join(enriched.withColumn("_enr", F.lit(1)), "artist_id", "left")
    )
    per_path = flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("artists"), F.count("_cat").alias("catalogued"), F.count("_enr").alias("enriched")
    )
    zero = F.lit(0).cast("long")
    return manifests.select("path").join(per_path, "path", "left").select(
        "path", *[F.coalesce(c, zero).alias(c) for c in ("artists", "catalogued", "enriched")]
    )
