"""Helpers shared by the jobs: output folders and written results."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.config import checkpoint_root, join_path


JSON_FILE_ROWS = 50_000


def output_dir(spark: SparkSession, name: str) -> str:
    """Fixed folder of a job under the shared checkpoint root.

    Streaming jobs keep their sinks and checkpoints below it, so a later run
    of the same job resumes where the previous one stopped.
    """
    return join_path(checkpoint_root(spark), "outputs", name)


def run_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Output and checkpoint folder of one job over one data folder; reruns resume there."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return join_path(output_dir(spark, name), digest)


def _versions(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """The tables under ``base`` whose writing was completed, oldest first."""
    try:
        rows = spark.read.schema("version int, path string").parquet(join_path(base, "complete")).collect()
    except AnalysisException:  # nothing was completed there yet
        return []
    return sorted((r.version, r.path) for r in rows)


def replace_table(spark: SparkSession, base: str, df: DataFrame) -> DataFrame:
    """Make ``df`` the current table under ``base`` and return it as written.

    The rows go to a folder of their own, which is listed as the newest version
    only once it is complete: until then, and if the run fails, readers of
    ``current_table`` get the previous one.
    """
    versions, path = _versions(spark, base), join_path(base, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    number = versions[-1][0] + 1 if versions else 0
    spark.createDataFrame([(number, path)], "version int, path string").write.mode("append").parquet(join_path(base, "complete"))
    return spark.read.parquet(path)


def current_table(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest complete table under ``base``, or None."""
    versions = _versions(spark, base)
    return spark.read.parquet(versions[-1][1]) if versions else None


def finished_runs(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows called ``name`` of all runs that ``finish_run`` recorded under ``base``."""
    try:
        runs = [r.run for r in spark.read.schema("run string").parquet(join_path(base, "finished")).collect()]
    except AnalysisException:  # no run has finished yet
        runs = []
    return spark.read.schema(schema).parquet(*[join_path(run, name) for run in runs]) if runs else spark.createDataFrame([], schema)


def finish_run(spark: SparkSession, base: str, **tables: DataFrame) -> None:
    """Write the tables of one run and then record it, so that they count together or not at all."""
    run = join_path(base, f"run-{uuid.uuid4().hex}")
    for name, rows in tables.items():
        rows.write.parquet(join_path(run, name))
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(join_path(base, "finished"))


PART_LIST = "number int, part int, path string"


def _part_list(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(PART_LIST).parquet(join_path(base, "parts"))


def stored_parts(spark: SparkSession, base: str, schema: T.StructType, parts: DataFrame | None = None) -> DataFrame:
    """The rows of a table that is stored in parts, or only those of the given ``part`` numbers."""
    try:
        known = _part_list(spark, base).groupBy("part").agg(F.max_by("path", "number").alias("path"))
        paths = [r.path for r in (known if parts is None else known.join(parts, "part", "left_semi")).collect()]
    except AnalysisException:  # nothing is stored yet
        paths = []
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_parts(spark: SparkSession, base: str, rows: DataFrame) -> None:
    """Replace the parts of which ``rows`` has any, given whole with their ``part``; the others keep their files.

    New files are listed only once all are written, so a run that fails leaves the table as it was.
    """
    path = join_path(base, f"rows-{uuid.uuid4().hex}")
    rows.repartition("part").write.partitionBy("part").parquet(path)
    try:
        number = (_part_list(spark, base).agg(F.max("number")).first()[0] or 0) + 1
    except AnalysisException:
        number = 1
    changed = spark.read.parquet(path).select("part").distinct()
    listed = changed.select(F.lit(number).alias("number"), "part", F.concat(F.lit(f"{path}/part="), F.col("part").cast("string")).alias("path"))
    listed.coalesce(1).write.mode("append").parquet(join_path(base, "parts"))


def merge_parts(spark: SparkSession, base: str, rows: DataFrame, key: str, parts: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``rows`` into a table stored in ``parts`` parts by a hash of ``key``.

    ``combine`` makes one state of the stored rows and the new ones of some
    parts. It must give the same result when rows come again.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    if not rows.isEmpty():
        stored = stored_parts(spark, base, rows.schema, rows.select(part).distinct())
        replace_parts(spark, base, combine(stored.unionByName(rows)).withColumn("part", part))


def written(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table read back."""
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    if fmt == "json":
        # A compressed file is read by one task, so none gets long.
        df.write.mode("overwrite").options(ignoreNullFields="false", compression="gzip", maxRecordsPerFile=JSON_FILE_ROWS).json(path)
        return spark.read.schema(df.schema).json(path)
    raise ValueError(fmt)
