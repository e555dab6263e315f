"""Readers for the project's tables, each stored as ``<data_dir>/<name>.parquet``.

Every table is read with its declared schema (no inference pass), so the
Parquet scan only reads the columns a job actually selects and pushes its
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph import schemas
from tunegraph.config import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def topic_path(data_dir: str, name: str) -> str:
    """A topic dump may arrive as one file, as numbered files or as a folder of files."""
    return join_path(data_dir, f"{name}*.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet((topic_path if schema is schemas.TOPIC_RECORD else table_path)(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A mark that changes whenever the files of a table do; only their names, sizes and times are read."""
    files = read_table(spark, data_dir, name).select("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, mark = files.agg(F.count("file_name"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{count}-{(mark or 0) & (2**64 - 1):016x}"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream, whether it is a file, several files or a folder of them.

    The file source watches everything in ``data_dir`` called ``<name>*.parquet``
    (such as ``id_messages.parquet``, ``id_messages-0001.parquet`` or the files in
    a folder ``id_messages.parquet``); files landing there later are read once each.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_path(data_dir, name))
