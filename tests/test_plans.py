"""Plan-shape guards: no cartesian products, no Python stages in batch jobs, filters reach the scans."""

from __future__ import annotations

import pytest

from tunegraph.plans import catalog, graph, harvest, records

NO_PYTHON_JOBS = {
    "artist_view": catalog.artist_view,
    "clean_catalog": catalog.clean_catalog,
    "graph_artist_facts": graph.graph_artist_facts,
    "requested_artist_facts": graph.requested_artist_facts,
    "harvest_credits": harvest.harvest_credits,
    "credits_by_manifest": harvest.credits_by_manifest,
    "playlist_genre_sets": harvest.playlist_genre_sets,
    "artist_reach": harvest.artist_reach,
    "id_chunks_of_60": records.id_chunks_of_60,
    "out_of_order_records": records.out_of_order_records,
    "pending_window_ids": records.pending_window_ids,
}

FORBIDDEN = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NO_PYTHON_JOBS))
def test_batch_jobs_stay_in_the_jvm_without_cartesian_joins(spark, sf001, name):
    plan = executed_plan(NO_PYTHON_JOBS[name](spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_graph_scans_push_the_property_filter(spark, sf001):
    g = graph.load_graph(spark, sf001, store=False)
    plan = executed_plan(g)
    assert "PushedFilters: [In(p," in plan
    assert "ReadSchema: struct<s:string,p:string,o:string,lang:string>" in plan


def test_catalog_scan_prunes_dropped_fields(spark, sf001):
    plan = executed_plan(catalog.clean_catalog(spark, sf001))
    assert "ReadSchema: struct<id:string,followers:struct<href:string,total:bigint>,genres:array<string>" in plan
    for dropped in ("external_urls", "images", "uri:string", "type:string"):
        assert dropped not in plan
