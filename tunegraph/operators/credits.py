"""Harvest operators: manifest entries, playlist resolution and artist credits.

A manifest names playlists; each entry resolves to its playlist (again for a
repeated entry); each playlist expands to its track credits in order.  The
entries of very popular playlists are spread over several tasks before they
expand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.functions.text import manifest_tokens, playlist_id_of
from tunegraph.operators.relational import join_hot_keys

# Entries of one playlist that one task expands, each into as many as a few thousand credits.
ENTRIES_PER_PART = 1_000


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """``(path, entry_pos, entry, playlist_id)`` for every kept token of every manifest."""
    return manifests.select("path", F.posexplode(manifest_tokens("text")).alias("entry_pos", "entry")).select(
        "path", F.col("entry_pos").cast("int").alias("entry_pos"), "entry", playlist_id_of("entry").alias("playlist_id")
    )


def resolve_entries(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Each entry with ``found`` and the item count of its playlist (NULL when unknown)."""
    # Counting one small field of each item has the same length as items and
    # lets the Parquet scan read only that field of the nested array.
    sizes = playlists.select(
        "playlist_id",
        F.lit(True).alias("_found"),
        F.when(F.col("items").isNotNull(), F.size(F.col("items.added_at"))).cast("int").alias("items"),
    )
    return entries.join(sizes, "playlist_id", "left").select(
        "path", "entry_pos", "playlist_id", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "items"
    )


def explode_credits(df: DataFrame, keep: list[str]) -> DataFrame:
    """Flatten ``items`` into credits: ``keep`` columns plus item_pos, artist_pos, track_id, artist_id.

    Positions count every item, NULL ones included; items without a track and
    artists without an id give no row.  Only the track ids and track artists
    are taken from ``items`` (zipped by position), so the Parquet scan skips
    the other item and track fields.
    """
    zipped = F.arrays_zip(F.col("items.track.id").alias("track_id"), F.col("items.track.artists").alias("artists"))
    items = df.select(*keep, F.posexplode(zipped).alias("item_pos", "_item"))
    # A missing track has no artists array, so it gives no credit row.
    artists = items.select(
        *keep,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("_item.track_id").alias("track_id"),
        F.posexplode("_item.artists").alias("artist_pos", "_artist"),
    )
    return artists.where(F.col("_artist.id").isNotNull()).select(
        *keep, "item_pos", F.col("artist_pos").cast("int").alias("artist_pos"), "track_id",
        F.col("_artist.id").alias("artist_id"),
    )


def harvest_credits(manifests: DataFrame, playlists: DataFrame) -> DataFrame:
    """The ordered bag of credits of every manifest entry that names a known playlist."""
    entries = manifest_entries(manifests)
    joined = join_hot_keys(entries, playlists.select("playlist_id", "items"), "playlist_id", ENTRIES_PER_PART)
    credits = explode_credits(joined, ["path", "entry_pos", "playlist_id"])
    return credits.select("path", "entry_pos", "playlist_id", "item_pos", "artist_pos", "artist_id")
