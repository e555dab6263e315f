"""Artists related by the playlists they share, without writing out pairs of artists.

A playlist goes once to every task that looks after some of its artists, with all
of its artists as one array. The task counts whom each of its artists meets and
hands on only the ten most similar ones. Artists on very many playlists are
looked after by several tasks, each for a part of the playlists; those hand on
their counts whole, which are then added up.

Artists are numbered by how many playlists they are on and then by id. So a
number tells that count too, and of artists with equal counts the lower number has
the lower id, which is all that ties need: with one artist, equal similarity and
equally many shared playlists mean equal counts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.config import checkpoint_root, ship_package
from tunegraph.operators.relational import number_in_order

# Meetings of artists that one task counts, about.
TASK_MEETINGS = 1_000_000


def _most_related(b: np.ndarray, shared: np.ndarray, both: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` most similar, then most shared, then lowest."""
    similarity = shared / (both - shared)
    if len(b) <= top:
        return np.arange(len(b))
    near = np.flatnonzero(similarity >= np.partition(similarity, len(b) - top)[len(b) - top])
    return near[np.lexsort((b[near], -shared[near], -similarity[near]))][:top]


def _counter(top: int, counts: np.ndarray, starts_at: np.ndarray):
    """Counts meetings; artists from number ``starts_at[i]`` on are on ``counts[i]`` playlists."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        members, own, whole = rows["members"].to_numpy(), rows["own"].to_numpy(), bool(rows["whole"].iloc[0])
        everyone, place = np.unique(np.concatenate(members), return_inverse=True)
        lists = counts[np.searchsorted(starts_at, everyone, side="right") - 1]
        places = np.split(place, np.cumsum([len(m) for m in members])[:-1])
        artist, playlist = np.searchsorted(everyone, np.concatenate(own)), np.repeat(np.arange(len(own)), [len(x) for x in own])
        order = np.argsort(artist, kind="stable")
        artist, playlist = artist[order], playlist[order]
        starts = np.flatnonzero(np.diff(artist, prepend=-1))
        found = []
        for a, on in zip(artist[starts], np.split(playlist, starts[1:]), strict=True):
            b, shared = np.unique(np.concatenate([places[p] for p in on]), return_counts=True)
            b, shared = b[b != a], shared[b != a]
            both = lists[a] + lists[b]
            kept = _most_related(b, shared, both, top) if whole else slice(None)
            found.append((np.full(len(b[kept]), a), b[kept], shared[kept], both[kept]))
        a, b, shared, both = map(np.concatenate, zip(*found, strict=True))
        return pd.DataFrame({"a": everyone[a], "b": everyone[b], "shared": shared, "both": both})

    return count


def _closest(credits: DataFrame, top: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whom each playlist credits, the artists with their number ``n``, and the ``top`` most related numbers ``b`` of each number ``a``."""
    ship_package(credits.sparkSession)
    checkpoint_root(credits.sparkSession)
    listed = credits.select("playlist_id", "artist_id").dropna().distinct().checkpoint(eager=True)
    sizes = listed.groupBy("playlist_id").agg(F.count("artist_id").alias("size"))
    artists = listed.join(sizes, "playlist_id").groupBy("artist_id").agg(F.count("size").alias("lists"), F.sum("size").alias("meetings"))
    artists = number_in_order(artists.withColumn("all", F.lit(0)), ["all"], ["lists", "artist_id"]).select("artist_id", "lists", "meetings", F.col("n").cast("int").alias("n")).checkpoint(eager=True)
    # Few rows: as many different counts need the square of that many credits.
    steps = artists.groupBy("lists").agg(F.min("n").alias("n")).orderBy("n").toPandas()
    tasks = math.ceil((artists.agg(F.sum("meetings")).first()[0] or 1) / TASK_MEETINGS)

    parts = F.ceil(F.col("meetings") / TASK_MEETINGS)
    task = F.when(parts == 1, F.struct(F.lit(-1).alias("of"), F.pmod(F.xxhash64("n"), F.lit(tasks)).alias("part"))).otherwise(
        F.struct(F.col("n").alias("of"), F.pmod(F.xxhash64("playlist_id"), parts).alias("part")))
    playlists = listed.join(artists, "artist_id").groupBy("playlist_id").agg(F.array_sort(F.collect_list(F.struct("n", task.alias("task")))).alias("m"))
    sent = playlists.select("m", F.explode(F.array_distinct("m.task")).alias("task")).select(
        "task.*", (F.col("task.of") == -1).alias("whole"), F.col("m.n").alias("members"),
        F.expr("transform(filter(m, x -> x.task = task), x -> x.n)").alias("own"))
    counted = sent.groupBy("of", "part").applyInPandas(_counter(top, steps["lists"].to_numpy(), steps["n"].to_numpy()), "a int, b int, shared long, both long")

    merged = counted.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.first("both").alias("both"))
    merged = merged.withColumn("similarity", F.col("shared") / (F.col("both") - F.col("shared")))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("shared"), "b"))
    return listed, artists, merged.withColumn("rank", rank).where(F.col("rank") <= top)


def related_artists(credits: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most related artists of every artist of ``credits`` (playlist_id, artist_id).

    Two artists are related if they share a playlist; their similarity is the
    share that those have among all playlists with either. Equal similarities go
    to the larger count, then to the lower id. Returns ``artist_id``, ``rank``
    (from 1), ``related_id``, ``shared`` and ``similarity``. Repeated credits
    count once; rows with a null are left out.
    """
    _, artists, best = _closest(credits, top)
    name = lambda number, column: artists.select(F.col("n").alias(number), F.col("artist_id").alias(column))
    return best.join(name("a", "artist_id"), "a").join(name("b", "related_id"), "b").select("artist_id", "rank", "related_id", "shared", "similarity")


def recommended_artists(credits: DataFrame, top: int = 10, related: int = 10) -> DataFrame:
    """Up to ``top`` artists that each playlist lacks, those to whom most of its own are closely related.

    An artist is closely related to the first ``related`` that ``related_artists``
    gives for it. They go to a playlist as one row of numbers per credited artist
    and are counted there. Returns ``playlist_id``, ``rank``, ``artist_id``,
    ``support`` (own artists that lead to it) and ``shared`` (their playlists
    shared with it, summed).
    """
    listed, artists, best = _closest(credits, related)
    # Numbered by id alone, so that the lower place decides between equals.
    places = number_in_order(artists.select("artist_id", "n", F.lit(0).alias("all")), ["all"], ["artist_id"], out="place").select("artist_id", "n", F.col("place").cast("int").alias("place")).checkpoint(eager=True)
    led = best.join(places.select(F.col("n").alias("b"), "place"), "b").groupBy(F.col("a").alias("n")).agg(F.collect_list(F.struct("place", "shared")).alias("led"))
    leads = places.join(led, "n", "left").select("artist_id", F.col("place").alias("own"), F.col("led.place").alias("places"), F.col("led.shared").alias("shares"))
    sent = listed.join(leads, "artist_id").select("playlist_id", "own", "places", "shares").repartition("playlist_id")
    # A playlist's own artists come without a count, which rules them out.
    none = F.array(F.lit(None).cast("long"))
    found = F.arrays_zip(F.concat(F.array("own"), F.coalesce("places", F.array().cast("array<int>"))).alias("place"), F.concat(none, F.coalesce("shares", F.array().cast("array<long>"))).alias("shared"))
    counted = sent.select("playlist_id", F.explode(found).alias("found")).groupBy("playlist_id", "found.place").agg(
        F.count("found.shared").alias("support"), F.sum("found.shared").alias("shared"), F.bool_or(F.col("found.shared").isNull()).alias("own"))
    order = Window.partitionBy("playlist_id").orderBy(F.desc("support"), F.desc("shared"), "place")
    kept = counted.where(~F.col("own")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return kept.join(places, "place").select("playlist_id", "rank", "artist_id", "support", "shared")
