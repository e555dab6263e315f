"""Batched enrichment through an outside service.

Keys are deduplicated, cut into chunks of a fixed size, and each chunk is one
call to a caller-supplied ``fetch`` inside a Spark task, after a pause.  The
total request rate is the number of concurrent tasks times the per-task rate,
so ``max_parallel`` caps it.  ``fetch`` must be safe to repeat: a lost executor
or a retried task calls it again for the same chunk.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.config import checkpoint_root, ship_package
from tunegraph.operators.relational import chunk_keys

Fetch = Callable[[Sequence[str]], pd.DataFrame]


def batched_lookup(
    keys: DataFrame,
    key: str,
    fetch: Fetch,
    schema: T.StructType,
    chunk_size: int,
    pause_seconds: float = 0.0,
    max_parallel: int | None = None,
) -> DataFrame:
    """Enrich the distinct non-NULL values of ``keys[key]`` chunk by chunk.

    ``fetch(list_of_keys)`` returns a pandas DataFrame matching ``schema``
    (which need not contain a ``chunk`` column; one is added), or None for no answer.  Each chunk holds
    at most ``chunk_size`` keys, so no group handed to Python grows with the data.
    """
    ship_package(keys.sparkSession)
    full_schema = T.StructType([T.StructField("chunk", T.IntegerType())] + list(schema.fields))
    names = [f.name for f in schema.fields]
    chunks = chunk_keys(keys, key, chunk_size).withColumnRenamed(key, "_key")
    if max_parallel:
        chunks = chunks.repartition(max_parallel, "chunk")

    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        if pause_seconds:
            time.sleep(pause_seconds)
        chunk_no = int(pdf["chunk"].iloc[0])
        result = fetch(sorted(pdf["_key"].tolist()))
        if result is None:  # the service knew none of the chunk's keys
            result = pd.DataFrame(columns=names)
        result = result.reindex(columns=names)
        result.insert(0, "chunk", chunk_no)
        return result

    return chunks.groupBy("chunk").applyInPandas(call, schema=full_schema)


def unpack_answers(answers: DataFrame, document: T.StructType, name: str = "artists") -> DataFrame:
    """The answers of a lookup service, JSON text per ``chunk``, as (chunk, answered, documents).

    An answer whose list is missing or null counts as none, and unknown keys
    (null elements of the list) give no document.
    """
    parsed = F.from_json("answer", T.StructType([T.StructField(name, T.ArrayType(document))]))[name]
    return answers.select("chunk", parsed.isNotNull().alias("answered"), F.filter(parsed, lambda d: d.isNotNull()).alias("documents"))


def lookup_outcomes(chunks: DataFrame, answers: DataFrame, document: T.StructType, path: str) -> DataFrame:
    """Write the documents that the answers hold to the new folder ``path`` and tell what each key's lookup gave.

    Returns the key (``id``), its ``chunk`` and ``outcome``: found, unknown, or
    no_answer where the whole chunk got none.
    """
    checkpoint_root(chunks.sparkSession)
    unpacked = unpack_answers(answers, document).checkpoint(eager=True)
    unpacked.select(F.explode("documents").alias("d")).select("d.*").dropDuplicates(["id"]).write.parquet(path)
    found = chunks.sparkSession.read.parquet(path).select("id", F.lit(True).alias("found"))
    told = chunks.join(unpacked.select("chunk", "answered"), "chunk", "left").join(found, "id", "left")
    outcome = F.when(~F.coalesce("answered", F.lit(False)), "no_answer").when(F.col("found"), "found").otherwise("unknown")
    return told.select("id", "chunk", outcome.alias("outcome"))
