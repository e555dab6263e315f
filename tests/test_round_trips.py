"""Jobs without reference SQL, checked by round trips and brute-force Python versions."""

from __future__ import annotations

import csv
import gzip
import io
import json
import os
import tempfile
import urllib.parse
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from compare import normalize, spark_rows
from tunegraph.plans import catalog, graph, harvest, records
from tunegraph.schemas import ARTIST_FIELDS, FACT_COLUMNS
from tunegraph.sources.tables import read_table


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def test_merged_document_holds_every_chunk_row(spark, sf001):
    lines = sorted(records.merged_result_document(spark, sf001).collect(), key=lambda r: r["line_no"])
    doc = json.loads("".join(r["text"] for r in lines))
    assert doc["head"]["vars"] == FACT_COLUMNS
    got = Counter(
        tuple(b.get(c, {}).get("value") for c in FACT_COLUMNS) for b in doc["results"]["bindings"]
    )
    want = Counter(
        tuple(None if r[c] is None else str(r[c]) for c in FACT_COLUMNS)
        for r in records.batch_id_enrichment(spark, sf001).collect()
    )
    assert got == want


def test_merged_document_and_chunk_results_are_stored_compressed(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp()
    monkeypatch.setattr(records, "work_dir", lambda spark, name: f"{root}/{name}")
    lines = sorted(records.merged_result_document(spark, sf001).collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in lines] == list(range(len(lines)))
    document = b"".join(p.read_bytes() for p in sorted(Path(root, "merged_result_document", "document").glob("part-*.txt.gz")))
    assert gzip.decompress(document).decode().split("\n")[:-1] == [r["text"] for r in lines]
    results = list(Path(root, "batch_id_enrichment").glob("part-*"))
    assert results and all(p.name.endswith(".json.gz") for p in results)


def test_request_urls_carry_each_chunk_of_ids(spark, sf001):
    urls = {r["chunk"]: r for r in records.graph_request_urls(spark, sf001).collect()}
    chunks = defaultdict(list)
    for r in sorted(records.ordered_id_chunks(spark, sf001).collect(), key=lambda r: r["pos"]):
        chunks[r["chunk"]].append(r["id"])
    assert set(urls) == set(chunks)
    for chunk, ids in chunks.items():
        query = urllib.parse.parse_qs(urllib.parse.urlparse(urls[chunk]["url"]).query)["query"][0]
        values = query.split("VALUES ?id {", 1)[1].split("}", 1)[0].split()
        assert values == [f'"{i}"' for i in ids] and urls[chunk]["ids"] == len(ids) <= 60


def test_encoded_json_parses_back_to_the_documents(spark, sf001):
    encoded = catalog.encode_artist_json(spark, sf001).collect()
    docs = spark_rows(catalog.distinct_catalog_documents(spark, sf001))
    back = Counter(
        tuple(normalize(json.loads(r["json"])[f]) for f in ARTIST_FIELDS) for r in encoded
    )
    assert back == docs and all(json.loads(r["json"])["id"] == r["id"] for r in encoded)


def test_fan_out_sends_every_credit_and_each_found_document(spark, sf001):
    messages = harvest.harvest_fan_out(spark, sf001).collect()
    ids = Counter(m["value"] for m in messages if m["topic"] == "spotify_ids")
    assert ids == Counter(r["artist_id"] for r in harvest.harvest_credits(spark, sf001).collect())
    docs = [json.loads(m["value"]) for m in messages if m["topic"] == "spotify"]
    found = {r["id"] for r in harvest.harvest_documents(spark, sf001).collect()}
    assert sorted(d["id"] for d in docs) == sorted(found)
    assert all(set(d) == set(ARTIST_FIELDS) for d in docs)


def test_harvest_documents_are_catalog_rows_of_harvested_ids(spark, sf001):
    catalog_rows = defaultdict(set)
    for r in table(sf001, "artists_raw"):
        catalog_rows[r["id"]].add(normalize(tuple(r[f] for f in ARTIST_FIELDS)))
    harvested = {r["artist_id"] for r in harvest.harvest_credits(spark, sf001).collect()}
    docs = harvest.harvest_documents(spark, sf001).collect()
    assert {d["id"] for d in docs} == harvested & set(catalog_rows)
    for d in docs:
        assert normalize(tuple(d[f] for f in ARTIST_FIELDS)) in catalog_rows[d["id"]]


def test_lookup_chunks_cover_harvested_ids(spark, sf001):
    rows = harvest.catalog_lookup_chunks(spark, sf001).collect()
    harvested = {r["artist_id"] for r in harvest.harvest_credits(spark, sf001).collect()}
    assert sorted(r["id"] for r in rows) == sorted(harvested)
    sizes = Counter(r["chunk"] for r in rows)
    assert sorted(sizes) == list(range(len(sizes)))
    assert sum(1 for s in sizes.values() if s != 49) <= 1


def _valid_document(raw):
    """Brute-force validity: one JSON object whose id is a non-empty string and typed fields."""
    if raw is None:
        return None
    try:
        doc = json.loads(raw.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("id"), str) or doc["id"] == "":
        return None
    for f in ("href", "name", "type", "uri"):
        if doc.get(f) is not None and not isinstance(doc[f], str):
            return None
    if doc.get("popularity") is not None and not isinstance(doc["popularity"], int):
        return None
    return doc
