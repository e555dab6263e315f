"""The corpus operators applied to the corpus tables of a data folder.

Each job takes (spark, data_dir) and reads ``documents``, ``labels``,
``benchmark`` or ``embeddings``.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.config import work_dir
from tunegraph.llm.decontaminate import find_leaks
from tunegraph.llm.embedding_dedup import near_duplicate_vectors
from tunegraph.llm.jaccard_join import similar_documents
from tunegraph.llm.language import learn_languages, predict_languages
from tunegraph.llm.lattice_lm import score_texts, sentencepiece_vocabulary
from tunegraph.llm.mixing import mix_sources
from tunegraph.llm.quality import learn_quality, score_quality
from tunegraph.llm.sharding import hilbert_shards
from tunegraph.llm.spark_tools import crc_fold
from tunegraph.llm.token_store import read_documents, write_tokens
from tunegraph.llm.top_matches import top_matches
from tunegraph.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_TOKENIZER_END = 1
PIECE_VOCABULARY = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_words(file: str, letters: int = 3) -> list[str]:
    """The whole lower-case words among a word tokenizer's pieces, as a dictionary of common words."""
    with open(file, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    words = (piece.removesuffix("</w>") for piece in pieces if piece.endswith("</w>"))
    return sorted(w for w in words if len(w) >= letters and w.isascii() and w.isalpha())


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in a mixture that brings small sources forward."""
    return mix_sources(_table(spark, data_dir, "documents"))


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 40 shards of equal row counts along a Hilbert curve."""
    return hilbert_shards(_table(spark, data_dir, "documents"), 40).select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read the files back."""
    path = work_dir(spark, "tokens")
    write_tokens(_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), path, WORD_TOKENIZER_END)
    return read_documents(spark, path)


def shingle_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents that share nine tenths of their three-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"), words=3, share=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from two of three folds of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = crc_fold("doc_id", 3) == 1
    machine = learn_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, machine).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model learned from four of five folds."""
    docs = _table(spark, data_dir, "documents")
    held_out = crc_fold("doc_id", 5) == 1
    scores = score_texts(docs, docs.where(~held_out), sentencepiece_vocabulary(tokenizer_file(PIECE_VOCABULARY)))
    return scores.withColumn("held_out", held_out)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal labels with a cosine of at least 0.93."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others of highest inner product."""
    return top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from four of five folds."""
    docs = _table(spark, data_dir, "documents")
    held_out = crc_fold("doc_id", 5) == 0
    return predict_languages(docs, learn_languages(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
