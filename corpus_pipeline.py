"""From raw documents to token files: the corpus operators as one pipeline.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with all their columns; the last returns what its token files hold. ``run``
writes each stage's result as Parquet and gives it to the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.config import work_dir
from tunegraph.llm.decontaminate import without_leaks
from tunegraph.llm.jaccard_join import similar_documents
from tunegraph.llm.mixing import in_mixed_order
from tunegraph.llm.quality import learn_quality, score_quality
from tunegraph.llm.queries import WORD_TOKENIZER, WORD_TOKENIZER_END, tokenizer_file
from tunegraph.llm.spark_tools import all_columns, free_name, join_sized, row_hash, saved
from tunegraph.llm.token_store import read_documents, write_tokens
from tunegraph.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier learned from ``labels`` scores below one half."""
    machine = learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    score = free_name(docs, "score")
    return score_quality(docs, machine, out=score).where(F.col(score) >= 0.5).select(*all_columns(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles: that with the smallest id.

    Rows are told apart by their values, as ids may be null or repeated. Of rows
    that are equal throughout one stays, and a null id counts as the largest.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, row_hash(docs))
    repeated = saved(rows.groupBy(row).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(row))
    if not repeated.isEmpty():
        # A second hash tells equal rows from others that happen to have the same first one.
        doubtful = join_sized(rows, repeated, [row], "left_semi").withColumn(row, row_hash(docs, salt=1)).dropDuplicates([row])
        rows = join_sized(rows, repeated, [row], "left_anti").unionByName(doubtful)
    groups = saved(similar_documents(rows, id_col=row).select(row, "component_id"))
    linked = saved(groups.where(F.col("component_id") != F.col(row)).select("component_id").distinct())
    members = saved(join_sized(groups, linked, ["component_id"]).join(rows.select(row, "doc_id"), row))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")).select(f"first.{row}")
    others = saved(members.select(row).join(first, row, "left_anti"))
    return join_sized(rows, others, [row], "left_anti").select(*all_columns(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select(*all_columns(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in an order that interleaves the sources by their target weights."""
    return in_mixed_order(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids in the order of the mixture and return what the files hold per document.

    That order is the order of the files that ``docs`` was read from; documents
    that weren't read from files follow in the order of their ids.
    """
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:
        place = None
    path = work_dir(spark, "pipeline-tokens")
    write_tokens(docs, tokenizer_file(WORD_TOKENIZER), path, WORD_TOKENIZER_END, order_by=place)
    return read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_by_source),
    ("token-ID output", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_dir(spark, f"pipeline-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
