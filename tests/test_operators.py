"""Operators checked on small hand-built rows against brute-force answers."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tunegraph.operators import graph as gq
from tunegraph.operators import identities
from tunegraph.operators.records import count_windows, number_records, pending_records
from tunegraph.operators.relational import chunk_keys, index_rows, join_hot_keys
from tunegraph.schemas import  TRIPLE


def triples(spark, rows):
    return spark.createDataFrame([(s, p, o, lang) for s, p, o, *rest in rows for lang in [rest[0] if rest else None]], TRIPLE)


def test_closure_cycle_diamond_and_dead_chain(spark):
    g = triples(spark, [
        ("A", "P279", "Q483501"), ("B", "P279", "A"), ("C", "P279", "A"), ("D", "P279", "B"), ("D", "P279", "C"),
        ("A", "P279", "D"),  # cycle A -> D -> B -> A
        ("X", "P279", "Y"),  # never reaches the root
    ])
    got = {r["class"]: r["steps"] for r in gq.subclass_closure(g).collect()}
    assert got == {"Q483501": 0, "A": 1, "B": 2, "C": 2, "D": 3}


def test_closure_matches_plain_search_over_many_steps(spark):
    edges = [(f"N{i}", f"N{i // 3 if i % 2 else i - 1}") for i in range(1, 60)] + [("N0", "Q483501"), ("N5", "N50")]
    steps, frontier = {"Q483501": 0}, ["Q483501"]
    while frontier:
        found = {sub for sub, sup in edges if sup in frontier} - set(steps)
        steps |= {c: steps[frontier[0]] + 1 for c in found}
        frontier = sorted(found)
    got = {r["class"]: r["steps"] for r in gq.subclass_closure(triples(spark, [(a, "P279", b) for a, b in edges])).collect()}
    assert got == steps and max(steps.values()) > 5


def test_index_rows_matches_sorting(spark):
    random.seed(7)
    rows = [(random.randint(0, 3), o) for o in random.sample(range(10_000), 2_000)]
    df = spark.createDataFrame(rows, "partition int, offset long").withColumn("id", F.lit("x"))
    got = {(r["partition"], r["offset"]): r["n"] for r in number_records(df, block=97).collect()}
    want = {}
    for part in range(4):
        for n, off in enumerate(sorted(o for p, o in rows if p == part)):
            want[(part, off)] = n
    assert got == want


def test_chunk_keys_full_chunks_except_one(spark):
    df = spark.createDataFrame([(f"k{i % 500}",) for i in range(1_300)] + [(None,)], "id string")
    chunks = chunk_keys(df, "id", 49).collect()
    assert len(chunks) == 500 and len({r["id"] for r in chunks}) == 500
    sizes = sorted(Counter(r["chunk"] for r in chunks).values())
    assert sorted(Counter(r["chunk"] for r in chunks)) == list(range(11))
    assert sizes[1:] == [49] * 10 and sizes[0] == 500 - 490


def test_windows_and_pending_reassemble_the_partition(spark):
    rows = [(0, 10 + i, f"id{i % 7}" if i % 11 else None) for i in range(375)]
    df = spark.createDataFrame(rows, "partition int, offset long, id string")
    numbered = number_records(df)
    windows = count_windows(numbered, 60, full_only=True).orderBy("window").collect()
    held = pending_records(numbered, 60).first()
    assert len(windows) == 6 and held["held"] == 15
    ids = [i for w in windows for i in w["ids"]] + list(held["ids"])
    assert ids == [r[2] for r in rows]


def test_hot_keys_are_joined_in_several_tasks(spark):
    # Made-up rows: one key holds nine tenths of them, one is in neither table's match, one is NULL.
    large = spark.range(10_000).selectExpr("case when id % 10 > 0 then 'hot' when id % 20 = 0 then 'b' when id = 10 then null else 'none' end as k", "id as n")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("b", 3), ("c", 4), (None, 5)], "k string, v int").repartition(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = join_hot_keys(large, small, "k", 500)
        tasks = got.where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
        rows = Counter(tuple(r) for r in got.select("k", "n", "v").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks >= 6
    assert rows == Counter(tuple(r) for r in large.join(small, "k").select("k", "n", "v").collect())


def test_fact_rows_product_and_labels(spark):
    g = triples(spark, [
        ("H", "P31", "Q5"), ("H", "P1902", "id"), ("H", "P27", "C1"), ("H", "P27", "C2"), ("H", "P106", "Q483501"),
        ("H", "P136", "G1"), ("H", "P136", "G2"), ("H", "P136", "G3"),
        ("G1", "rdfs:label", "rock", "en"), ("G2", "rdfs:label", "jazz", "en"), ("G3", "rdfs:label", "Pop", "de"),
        ("H", "P1303", "I1"), ("H", "P1303", "I2"), ("I1", "rdfs:label", "harp", "en"), ("I2", "rdfs:label", "drum", "en"),
        ("H", "P742", "aka"), ("H", "P742", '"DJ", H'),
        ("H", "rdfs:label", "Name ", "en"), ("H", "rdfs:label", "Name", "en-gb"),
        ("B", "P31", "Q215380"), ("B", "P1902", "band"), ("B", "P27", "C1"), ("B", "P106", "Q483501"),
        ("N", "P31", "Q5"), ("N", "P1902", "nocit"), ("N", "P106", "Q483501"),
    ])
    facts = gq.graph_facts(g, 2026).collect()
    assert {r["id"] for r in facts} == {"id"}
    assert len(facts) == 2 * 2 * 2  # genres with an English label x instruments x pseudonyms
    assert {r["genre"] for r in facts} == {"rock", "jazz"} and {r["knownAs"] for r in facts} == {"Name "}


@pytest.mark.parametrize("task", [3, 1_000_000])
def test_identities_match_a_plain_search(spark, task, monkeypatch):
    """A long chain, a hub, a cycle, an entity spelled like an id, and repeated and null links."""
    monkeypatch.setattr(identities, "TASK_EDGES", task)
    chain = [(f"Q{i}", f"c{j:02}") for i in range(30) for j in (i, i + 1)]
    hub = [("hub", f"h{i}") for i in range(40)] + [("c05", "h7"), ("other", "h7")]
    links = [*chain, *hub, ("x", "r1"), ("y", "r1"), ("x", "r2"), ("y", "r2"), ("alone", "Z"), ("alone", "Z"), ("lower", "z"), (None, "n"), ("n", None)]
    known = {link for link in links if None not in link}
    want = set()
    for start in {i for _, i in known}:
        ids, entities, more = set(), set(), {start}
        while more:
            ids |= more
            entities |= {e for e, i in known if i in more}
            more = {i for e, i in known if e in entities} - ids
        want.add((start, min(ids), len(ids), len(entities)))
    table = spark.createDataFrame(links, "entity string, id string")
    assert sorted(map(tuple, identities.artist_identities(table).collect())) == sorted(want)
    assert identities.artist_identities(table.limit(0)).count() == 0
