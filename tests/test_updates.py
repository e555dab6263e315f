"""Jobs that bring stored results up to date give what a fresh run over everything gives."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from compare import spark_rows
from pyspark.sql import functions as F
from tunegraph.operators import graph as gq
from tunegraph.operators import related
from tunegraph.operators.related import related_artists
from tunegraph.plans import graph, harvest
from tunegraph.plans.common import finish_run
from tunegraph.schemas import ARTIST_DOC, MANIFEST, PLAYLIST, TOPIC_RECORD, TRIPLE

START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def put(spark, folder, table, schema, rows):
    """Add a file of made-up rows to a table that is a folder of files."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def message(offset, hour, value):
    return ("t", offset % 2, offset, START + dt.timedelta(hours=hour), None, value.encode())


def document(artist, popularity):
    return json.dumps({"id": artist, "name": artist.upper(), "popularity": popularity, "followers": {"href": None, "total": popularity * 10}, "genres": ["b", "a"][:popularity % 3]})


def statements(people):
    fixed = [("Q483501", "rdfs:label", "artist", "en"), ("Q10", "P279", "Q483501", None), ("Q11", "P279", "Q10", None), ("G1", "rdfs:label", "jazz", "en"), ("G2", "rdfs:label", "rock", "en")]
    for i in range(people):
        fixed += [(f"H{i}", "P31", "Q5", None), (f"H{i}", "P1902", f"id{i}", None), (f"H{i}", "P27", "Q1", None), (f"H{i}", "P106", ["Q10", "Q11", "Q12"][i % 3], None), (f"H{i}", "P136", f"G{1 + i % 2}", None)]
    return fixed


def test_stored_facts_follow_the_graph(spark):
    folder, base = tempfile.mkdtemp(prefix="graph-"), os.path.join(tempfile.mkdtemp(prefix="facts-"), "facts")
    old = statements(30)
    spark.createDataFrame(old[:5], TRIPLE).write.parquet(os.path.join(folder, "ontology.parquet"))
    put(spark, folder, "triples", TRIPLE, old[5:])
    assert graph.current_facts(spark, folder, base).count() == 20
    # A new subclass edge, a second label and a birth date touch people in three ways.
    put(spark, folder, "triples", TRIPLE, [("Q12", "P279", "Q11", None), ("G2", "rdfs:label", "rock music", "en"), ("H1", "P569", "1980-01-01T00:00:00Z", None)])
    facts = graph.current_facts(spark, folder, base)
    assert spark_rows(facts) == spark_rows(graph.graph_artist_facts(spark, folder)) and facts.count() == 45
    assert graph.current_facts(spark, folder, base).inputFiles() == facts.inputFiles()


def test_only_people_touched_are_worked_out_again(spark):
    old = statements(30)
    new = [s for s in old if s[0] != "H4" or s[1] != "P27"] + [("H6", "P742", "Six", None)]
    before, after = (spark.createDataFrame(s, TRIPLE) for s in (old, new))
    closures = [gq.subclass_closure(g) for g in (before, after)]
    assert {r.human for r in gq.touched_people(before, after, *closures).collect()} == {"H4", "H6"}
    facts, changes = gq.facts_after_change(gq.graph_facts(before, 2026), before, after, 2026)
    assert spark_rows(facts) == spark_rows(gq.graph_facts(after, 2026))
    assert sorted((r.change, r.human, r.pseudonym) for r in changes.collect()) == [("added", "H6", "Six"), ("removed", "H4", None), ("removed", "H6", None)]


def test_each_manifest_is_harvested_once(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="harvest-"), "credits")
    track = lambda *artists: (None, ("t", "t", [(a, a) for a in artists]))
    playlists = spark.createDataFrame([("p1", "one", None, [track("a", "b")]), ("p2", "two", None, [track("c")])], PLAYLIST)
    of = lambda *texts: spark.createDataFrame([(f"m{i}", t, None) for i, t in enumerate(texts)], MANIFEST)
    names = lambda rows: sorted((r.path, r.artist_id) for r in rows.collect())
    assert names(harvest.harvest_new_manifests(spark, of("p1"), playlists, base)) == [("m0", "a"), ("m0", "b")]
    # A run that breaks while it writes leaves no trace, and its manifests come again.
    broken = playlists.withColumn("playlist_id", F.when(F.col("playlist_id") == "p2", F.raise_error(F.lit("made to fail")).cast("string")).otherwise(F.col("playlist_id")))
    with pytest.raises(Exception, match="made to fail"):
        finish_run(spark, base, manifests=of("p1", "p2").select("path"), credits=broken)
    for _ in range(2):
        assert names(harvest.harvest_new_manifests(spark, of("x", "p2", "p1"), playlists, base)) == [("m0", "a"), ("m0", "b"), ("m1", "c"), ("m2", "a"), ("m2", "b")]


@pytest.mark.parametrize("meetings", [1_000_000, 50])
def test_related_artists_match_brute_force_with_a_list_of_nearly_all(spark, meetings, monkeypatch):
    monkeypatch.setattr("tunegraph.operators.related.TASK_MEETINGS", meetings)
    rng = random.Random(8)
    lists = {"all": {f"a{i}" for i in range(38)}} | {f"p{n}": {"a0", *(f"a{rng.randrange(45)}" for _ in range(rng.randrange(6)))} for n in range(25)} | {"alone": {"lonely"}}
    on = {a: {p for p, artists in lists.items() if a in artists} for a in set().union(*lists.values())}
    want = set()
    for a in on:
        met = sorted((-len(on[a] & on[b]) / len(on[a] | on[b]), -len(on[a] & on[b]), b) for b in on if b != a and on[a] & on[b])[:10]
        want |= {(a, rank, b, -shared, -similarity) for rank, (similarity, shared, b) in enumerate(met, 1)}
    rows = [(p, a) for p, artists in lists.items() for a in artists for _ in range(1 + len(a) % 2)] + [("p1", None), (None, "a1")]
    assert {tuple(r) for r in related_artists(spark.createDataFrame(rows, "playlist_id string, artist_id string")).collect()} == want


def test_meetings_are_counted_from_artist_numbers_alone():
    # Numbers 0 and 1 are on one playlist each, 2 and 3 on two.
    rows = pd.DataFrame({"members": [np.array([0, 2, 3]), np.array([1, 2, 3])], "own": [np.array([2]), np.array([2])], "whole": [True, True]})
    got = related._counter(2, np.array([1, 2]), np.array([0, 2]))(rows)
    assert got.values.tolist() == [[2, 3, 2, 4], [2, 0, 1, 3]]


def test_documents_have_the_declared_fields():
    assert set(json.loads(document("a", 1))) <= set(ARTIST_DOC.fieldNames())


def test_closely_related_artists_reach_a_playlist_as_one_row_per_credit(spark):
    # Made-up playlists; b and c are equally good for p3, and p4 has nobody to follow.
    lists = {"p1": "abc", "p2": "abcd", "p3": "ad", "p4": "x"}
    found = related.recommended_artists(spark.createDataFrame([(p, a) for p, artists in lists.items() for a in artists], "playlist_id string, artist_id string"))
    assert [tuple(r) for r in found.orderBy("playlist_id", "rank").collect()] == [("p1", 1, "d", 3, 4), ("p3", 1, "b", 2, 3), ("p3", 2, "c", 2, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("RepartitionByExpression [playlist_id")
