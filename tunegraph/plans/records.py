"""Batch jobs over topic dumps: id records, chunks and windows, audits, sketches, batch enrichment.

A record is a distinct ``(partition, offset)``; its id is the value decoded
as UTF-8 with surrounding whitespace and one pair of enclosing double quotes
removed (empty gives no id).  Positions within a partition come from the
blocked numbering in ``operators.records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.config import DEFAULT_AS_OF_YEAR, join_path, work_dir
from tunegraph.functions.requests import graph_request_url
from tunegraph.functions.text import join_non_blank, quote_and_join, split_id_line
from tunegraph.operators import graph as gq
from tunegraph.operators import records as rec
from tunegraph.operators.relational import chunk_of, index_rows, join_hot_keys
from tunegraph.operators.sketches import approx_distinct_per_group, heavy_hitters
from tunegraph.plans.common import written
from tunegraph.plans.graph import load_graph
from tunegraph.plans.shared_sql import GRAPH_FACTS_CTES, ID_RECORDS_CTE
from tunegraph.schemas import FACT_COLUMNS
from tunegraph.sources.tables import read_table

WINDOW = 60
HEAVY_SHARE = 0.01
# Chunks or windows with one artist's id that one task joins with the artist's fact rows.
USES_PER_PART = 20_000

NUMBERED_CTE = ID_RECORDS_CTE + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS n FROM id_records)
"""

DISTINCT_STREAMED_IDS_SQL = "WITH " + ID_RECORDS_CTE + "SELECT DISTINCT id FROM id_records WHERE id IS NOT NULL"

ID_CHUNKS_OF_60_SQL = "WITH " + NUMBERED_CTE + """
SELECT "partition", (n // 60)::INTEGER AS chunk, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::INTEGER AS size, list(id ORDER BY "offset") AS ids
FROM numbered GROUP BY "partition", n // 60
"""

QUOTED_ID_LISTS_SQL = "WITH " + NUMBERED_CTE + """
SELECT "partition", (n // 60)::INTEGER AS window,
       coalesce(array_to_string(list('"' || id || '"' ORDER BY "offset") FILTER (WHERE regexp_matches(id, '\\S')), ' '), '') AS ids_text
FROM numbered GROUP BY "partition", n // 60 HAVING count(*) = 60
"""

ID_MANIFEST_TEXT_SQL = "WITH " + NUMBERED_CTE + """
SELECT "partition", (n // 60)::INTEGER AS chunk,
       coalesce(array_to_string(list(id ORDER BY "offset") FILTER (WHERE id IS NOT NULL), ', '), '') AS text
FROM numbered GROUP BY "partition", n // 60
"""

PENDING_WINDOW_IDS_SQL = "WITH " + NUMBERED_CTE + """,
tot AS (SELECT "partition", count(*) AS total FROM id_records GROUP BY "partition"),
held AS (SELECT numbered.* FROM numbered JOIN tot USING ("partition") WHERE n >= total - total % 60)
SELECT t."partition", (t.total % 60)::INTEGER AS held, min(h."offset") AS first_offset, max(h."offset") AS last_offset,
       coalesce(list(h.id ORDER BY h."offset") FILTER (WHERE h."offset" IS NOT NULL), []::VARCHAR[]) AS ids
FROM tot t LEFT JOIN held h ON h."partition" = t."partition" GROUP BY t."partition", t.total
"""

EXACT_DISTINCT_IDS_PER_PARTITION_SQL = "WITH " + ID_RECORDS_CTE + """
SELECT "partition", count(DISTINCT id)::DOUBLE AS estimate FROM id_records GROUP BY "partition"
"""

TOPIC_ROWS_CTE = """
topic_rows AS (
  SELECT topic, "partition", "offset", timestamp FROM artist_messages
  UNION ALL SELECT topic, "partition", "offset", timestamp FROM id_messages
  UNION ALL SELECT topic, "partition", "offset", timestamp FROM fact_messages)
"""

TOPIC_OFFSET_AUDIT_SQL = "WITH " + TOPIC_ROWS_CTE + """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS redelivered, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_rows GROUP BY topic, "partition"
"""

OUT_OF_ORDER_RECORDS_SQL = "WITH " + TOPIC_ROWS_CTE + """,
recs AS (SELECT topic, "partition", "offset", min(timestamp) AS timestamp FROM topic_rows GROUP BY ALL),
prior AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM recs)
SELECT topic, "partition", "offset", timestamp, epoch_us(prev) - epoch_us(timestamp) AS behind_us
FROM prior WHERE prev > timestamp
"""


def _id_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.id_records(read_table(spark, data_dir, "id_messages"))


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.number_records(_id_records(spark, data_dir))


def distinct_streamed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of distinct artist ids on the id topic."""
    return rec.distinct_ids(read_table(spark, data_dir, "id_messages"))


def id_chunks_of_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partition's records in consecutive chunks of 60, the short last chunk kept."""
    chunks = rec.count_windows(_numbered(spark, data_dir), WINDOW, full_only=False)
    return chunks.select(
        "partition", F.col("window").alias("chunk"), "first_offset", "last_offset", "size", "ids"
    )


def id_stream_windows_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full count windows of 60 per partition, computed in batch."""
    return rec.count_windows(_numbered(spark, data_dir), WINDOW, full_only=True).drop("size")


def quoted_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full window's ids, double-quoted and space-joined as in the graph request."""
    return rec.window_ids_text(id_stream_windows_batch(spark, data_dir))


def id_manifest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-file lines, one per chunk, written as text; returns (partition, chunk, text)."""
    chunks = id_chunks_of_60(spark, data_dir)
    lines = chunks.select("partition", "chunk", join_non_blank("ids", ", ").alias("text")).checkpoint(eager=True)
    ordered = lines.repartitionByRange("partition", "chunk").sortWithinPartitions("partition", "chunk")
    ordered.select("text").write.mode("overwrite").text(work_dir(spark, "id_manifest_text"))
    return lines


def pending_window_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each partition still holds after its last full window of 60."""
    return rec.pending_records(_numbered(spark, data_dir), WINDOW)


def heavy_hitter_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids holding at least 1% of the id records, with their share."""
    return heavy_hitters(_id_records(spark, data_dir), HEAVY_SHARE)


def approx_distinct_ids_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids per id-topic partition (HyperLogLog++, 1% std. error)."""
    return approx_distinct_per_group(_id_records(spark, data_dir), "partition", "id")


def _topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "timestamp"]
    tables = [read_table(spark, data_dir, t).select(*cols) for t in ("artist_messages", "id_messages", "fact_messages")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: redelivered records and offset gaps."""
    return rec.offset_audit(_topic_rows(spark, data_dir))


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose producer timestamp is earlier than that of a lower offset."""
    return rec.late_records(rec.distinct_records(_topic_rows(spark, data_dir)))


def ordered_id_chunks(spark: SparkSession, data_dir: str, size: int = WINDOW) -> DataFrame:
    """Non-NULL ids ordered by partition then offset, cut into chunks of ``size``: (chunk, pos, id)."""
    ids = _id_records(spark, data_dir).where(F.col("id").isNotNull())
    block = F.struct(F.col("partition"), F.floor(F.col("offset") / F.lit(rec.OFFSET_BLOCK)))
    numbered = index_rows(ids, [], block, ["partition", "offset"], out="pos")
    return numbered.select(chunk_of("pos", size).alias("chunk"), "pos", "partition", "offset", "id")


def chunk_facts(chunks: DataFrame, facts: DataFrame) -> DataFrame:
    """Per chunk, the distinct fact rows of its ids; an id in several chunks repeats its rows."""
    chunk_ids = chunks.select("chunk", "id").distinct()
    return join_hot_keys(chunk_ids, facts, "id", USES_PER_PART).select("chunk", *FACT_COLUMNS)


def batch_id_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch enricher: graph facts per chunk of 60 ids, written as JSON files."""
    chunks = ordered_id_chunks(spark, data_dir).checkpoint(eager=True)
    graph = load_graph(spark, data_dir)
    facts = gq.graph_facts(graph, DEFAULT_AS_OF_YEAR, ids=chunks.select("id").distinct())
    return written(spark, chunk_facts(chunks, facts), work_dir(spark, "batch_id_enrichment"), fmt="json")


def graph_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk of 60 ids, the URL-encoded graph query request for a remote endpoint."""
    chunks = ordered_id_chunks(spark, data_dir)
    per_chunk = chunks.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_r"))
    ids = F.transform("_r", lambda r: r["id"])
    return per_chunk.select(
        "chunk",
        F.size("_r").alias("ids"),
        graph_request_url(quote_and_join(ids, " ")).alias("url"),
    )


def _binding_json() -> F.Column:
    """One result binding in the SPARQL JSON results layout; unbound variables are omitted."""
    entries = [
        F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("k"), F.struct(
            F.lit("literal").alias("type"), F.col(c).cast("string").alias("value")
        ).alias("v")))
        for c in FACT_COLUMNS
    ]
    bound = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return F.to_json(F.map_from_entries(bound))


def merged_result_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chunks' results merged into one JSON results document under one header.

    The document is returned as ordered lines ``(line_no, text)`` and written
    as text with one line per row, so no single task or value holds it whole:
    a header, one binding per fact row (comma-separated), and a footer. Its
    files are compressed; joined in the order of their names they are one gzip file.
    """
    enriched = batch_id_enrichment(spark, data_dir)
    keyed = enriched.select(
        "chunk",
        F.xxhash64(*FACT_COLUMNS).alias("_h"),
        _binding_json().alias("binding"),
    )
    # Sorted and stored once. The id that Spark gives a row holds the task that wrote it
    # and its place there, so only the tasks' row counts are left to add up.
    ordered = keyed.repartitionByRange("chunk").sortWithinPartitions("chunk", "_h", "binding")
    placed = ordered.select(F.monotonically_increasing_id().alias("_id"), "binding")
    stored = work_dir(spark, "merged_result_bindings")
    placed.write.option("compression", "zstd").parquet(stored)
    bindings = spark.read.schema("_id long, binding string").parquet(stored).withColumn("_task", F.shiftright("_id", 33))
    counts = bindings.groupBy("_task").agg(F.count("_id").alias("_rows"), F.min("_id").alias("_first")).checkpoint(eager=True)
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")
    numbered = bindings.join(F.broadcast(counts.select("_task", (before - F.col("_first")).alias("_shift"))), "_task").select(
        (F.col("_id") + F.col("_shift")).alias("row_no"), "binding")
    header = '{"head": {"vars": [' + ", ".join(f'"{c}"' for c in FACT_COLUMNS) + ']}, "results": {"bindings": ['
    body = numbered.select(
        (F.col("row_no") + 1).alias("line_no"),
        F.concat(F.when(F.col("row_no") > 0, F.lit(",")).otherwise(F.lit("")), F.col("binding")).alias("text"),
    )
    total = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    edges = spark.createDataFrame([(0, header), (total + 1, "]}}")], "line_no long, text string")
    lines = edges.unionByName(body)
    path = join_path(work_dir(spark, "merged_result_document"), "document")
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("text").write.mode("overwrite").option("compression", "gzip").text(path)
    return lines


HEAVY_HITTER_ARTISTS_SQL = "WITH " + ID_RECORDS_CTE + """,
present AS (SELECT id FROM id_records WHERE id IS NOT NULL)
SELECT id, count(*) / (SELECT count(*) FROM present) AS share FROM present
GROUP BY id HAVING count(*) >= 0.01 * (SELECT count(*) FROM present)
"""


BATCH_ID_ENRICHMENT_SQL = "WITH RECURSIVE " + GRAPH_FACTS_CTES + "," + ID_RECORDS_CTE + """,
ordered AS (SELECT id, ((row_number() OVER (ORDER BY "partition", "offset") - 1) // 60)::INTEGER AS chunk
            FROM id_records WHERE id IS NOT NULL)
SELECT o.chunk, f.* FROM (SELECT DISTINCT chunk, id FROM ordered) o JOIN facts f ON f.id = o.id
"""


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """Parse id-file lines ``(partition, chunk, text)`` into ``(partition, chunk, pos, id)``.

    Enclosing double quotes are removed only when both ends carry one; the rest
    is split at comma-space with empty tokens dropped, order and repeats kept.
    """
    return lines.select(
        "partition", "chunk", F.posexplode(split_id_line("text")).alias("pos", "id")
    ).select("partition", "chunk", F.col("pos").cast("int").alias("pos"), "id")
