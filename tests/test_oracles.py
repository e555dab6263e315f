"""Each job with reference SQL must return exactly the rows DuckDB returns for that SQL.

Run over the smallest scale and over the small copy of the tables that holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_rows, spark_rows
from tunegraph.plans import catalog, graph, harvest, records, related, reports

ORACLES = {
    "artist_view": (catalog.artist_view, catalog.ARTIST_VIEW_SQL),
    "clean_catalog": (catalog.clean_catalog, catalog.CLEAN_CATALOG_SQL),
    "distinct_catalog_documents": (catalog.distinct_catalog_documents, catalog.DISTINCT_CATALOG_DOCUMENTS_SQL),
    "catalog_snapshot_variants": (catalog.catalog_snapshot_variants, catalog.CATALOG_SNAPSHOT_VARIANTS_SQL),
    "artist_genre_instrument_sets": (catalog.artist_genre_instrument_sets, catalog.ARTIST_GENRE_INSTRUMENT_SETS_SQL),
    "catalog_document_checks": (catalog.catalog_document_checks, catalog.CATALOG_DOCUMENT_CHECKS_SQL),
    "distinct_artist_facts": (catalog.distinct_artist_facts, catalog.DISTINCT_ARTIST_FACTS_SQL),
    "view_rows_per_id": (catalog.view_rows_per_id, catalog.VIEW_ROWS_PER_ID_SQL),
    "subclass_closure": (graph.subclass_closure, graph.SUBCLASS_CLOSURE_SQL),
    "qualifying_artists": (graph.qualifying_artists, graph.QUALIFYING_ARTISTS_SQL),
    "english_labels": (graph.english_labels, graph.ENGLISH_LABELS_SQL),
    "artist_attributes_long": (graph.artist_attributes_long, graph.ARTIST_ATTRIBUTES_LONG_SQL),
    "artist_ages": (graph.artist_ages, graph.ARTIST_AGES_SQL),
    "unqualified_graph_entities": (graph.unqualified_graph_entities, graph.UNQUALIFIED_GRAPH_ENTITIES_SQL),
    "entities_missing_english_label": (graph.entities_missing_english_label, graph.ENTITIES_MISSING_ENGLISH_LABEL_SQL),
    "artist_pseudonym_sets": (graph.artist_pseudonym_sets, graph.ARTIST_PSEUDONYM_SETS_SQL),
    "graph_artist_facts": (graph.graph_artist_facts, graph.GRAPH_ARTIST_FACTS_SQL),
    "requested_artist_facts": (graph.requested_artist_facts, graph.REQUESTED_ARTIST_FACTS_SQL),
    "graph_ids_missing_from_catalog": (graph.graph_ids_missing_from_catalog, graph.GRAPH_IDS_MISSING_FROM_CATALOG_SQL),
    "fact_rows_per_person": (graph.fact_rows_per_person, graph.FACT_ROWS_PER_PERSON_SQL),
    "graph_vs_landed_facts": (graph.graph_vs_landed_facts, graph.GRAPH_VS_LANDED_FACTS_SQL),
    "graph_date_checks": (graph.graph_date_checks, graph.GRAPH_DATE_CHECKS_SQL),
    "requested_ids_without_facts": (graph.requested_ids_without_facts, graph.REQUESTED_IDS_WITHOUT_FACTS_SQL),
    "artist_identities": (graph.artist_identities, graph.ARTIST_IDENTITIES_SQL),
    "split_manifest_entries": (harvest.split_manifest_entries, harvest.SPLIT_MANIFEST_ENTRIES_SQL),
    "resolve_manifest_entries": (harvest.resolve_manifest_entries, harvest.RESOLVE_MANIFEST_ENTRIES_SQL),
    "explode_playlist_credits": (harvest.explode_playlist_credits, harvest.EXPLODE_PLAYLIST_CREDITS_SQL),
    "artist_playlists": (harvest.artist_playlists, harvest.ARTIST_PLAYLISTS_SQL),
    "playlist_genre_sets": (harvest.playlist_genre_sets, harvest.PLAYLIST_GENRE_SETS_SQL),
    "credits_by_manifest": (harvest.credits_by_manifest, harvest.CREDITS_BY_MANIFEST_SQL),
    "harvest_credits": (harvest.harvest_credits, harvest.HARVEST_CREDITS_SQL),
    "uncatalogued_credit_ids": (harvest.uncatalogued_credit_ids, harvest.UNCATALOGUED_CREDIT_IDS_SQL),
    "artist_reach": (harvest.artist_reach, harvest.ARTIST_REACH_SQL),
    "manifest_enrichment_coverage": (harvest.manifest_enrichment_coverage, harvest.MANIFEST_ENRICHMENT_COVERAGE_SQL),
    "distinct_streamed_ids": (records.distinct_streamed_ids, records.DISTINCT_STREAMED_IDS_SQL),
    "id_chunks_of_60": (records.id_chunks_of_60, records.ID_CHUNKS_OF_60_SQL),
    "quoted_id_lists": (records.quoted_id_lists, records.QUOTED_ID_LISTS_SQL),
    "id_manifest_text": (records.id_manifest_text, records.ID_MANIFEST_TEXT_SQL),
    "pending_window_ids": (records.pending_window_ids, records.PENDING_WINDOW_IDS_SQL),
    "heavy_hitter_artists": (records.heavy_hitter_artists, records.HEAVY_HITTER_ARTISTS_SQL),
    "topic_offset_audit": (records.topic_offset_audit, records.TOPIC_OFFSET_AUDIT_SQL),
    "out_of_order_records": (records.out_of_order_records, records.OUT_OF_ORDER_RECORDS_SQL),
    "batch_id_enrichment": (records.batch_id_enrichment, records.BATCH_ID_ENRICHMENT_SQL),
    "related_artists": (related.related_artists, related.RELATED_ARTISTS_SQL),
    "playlist_recommendations": (related.playlist_recommendations, related.PLAYLIST_RECOMMENDATIONS_SQL),
    "genre_vocabulary_drift": (reports.genre_vocabulary_drift, reports.GENRE_VOCABULARY_DRIFT_SQL),
    "playlist_demographics": (reports.playlist_demographics, reports.PLAYLIST_DEMOGRAPHICS_SQL),
    "graph_link_candidates": (reports.graph_link_candidates, reports.GRAPH_LINK_CANDIDATES_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize(
    "name",
    [
        "artist_view", "clean_catalog", "graph_artist_facts", "harvest_credits", "credits_by_manifest",
        "id_chunks_of_60", "pending_window_ids", "topic_offset_audit", "out_of_order_records",
        "view_rows_per_id", "requested_ids_without_facts",
        "artist_reach", "manifest_enrichment_coverage", "catalog_document_checks",
        "distinct_catalog_documents", "artist_genre_instrument_sets", "graph_vs_landed_facts",
        "resolve_manifest_entries", "genre_vocabulary_drift",
        "playlist_demographics", "graph_link_candidates", "artist_identities",
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = ORACLES[name]
    assert_same(job(spark, odd), sql, odd)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in spark_rows(records.approx_distinct_ids_per_partition(spark, sf001))}
    want = {r[0]: r[1] for r in duckdb_rows(records.EXACT_DISTINCT_IDS_PER_PARTITION_SQL, sf001)}
    assert set(got) == set(want)
    for part, exact in want.items():
        assert abs(got[part] - exact) <= 0.05 * exact
