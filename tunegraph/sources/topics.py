"""Message-topic sources and sinks.

Two transports share one record layout (``topic, partition, offset, timestamp,
key, value``):

* ``kafka`` -- Spark's Kafka connector (needs the connector on the class path);
  producer settings are passed through as ``kafka.*`` options, with
  ``kafka.acks=all`` by default so every replica acknowledges a write.
* ``files`` -- a folder of Parquet topic dumps, read as a file stream.  This is
  how topic dumps are replayed and how the jobs are tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph import schemas
from tunegraph.sources.tables import stream_table
from tunegraph.streaming.runner import write_batch

KAFKA_DEFAULTS = {"kafka.acks": "all"}


def kafka_stream(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; values stay binary until decoded by the job."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in schemas.TOPIC_RECORD.fields])


def topic_stream(
    spark: SparkSession,
    source: str,
    name: str,
    transport: str = "files",
    topic: str | None = None,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open a topic as a stream: a folder of ``<name>.parquet`` dumps, or Kafka servers."""
    if transport == "kafka":
        return kafka_stream(spark, source, topic or name, options)
    if transport == "files":
        return stream_table(spark, source, name, max_files_per_trigger)
    raise ValueError(f"unknown transport {transport!r}")


def to_topic_records(df: DataFrame, topic: str, value: str, key: str | None = None) -> DataFrame:
    """Shape rows as producer records: ``topic``, binary ``key`` (NULL if none) and ``value``."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(
        F.lit(topic).alias("topic"), key_col.alias("key"), F.col(value).cast("binary").alias("value")
    )


def write_topic(records: DataFrame, target: str, transport: str = "files", options: dict | None = None, batch_id: int | None = None) -> None:
    """Publish producer records (``topic, key, value``) in batch.

    ``kafka``: ``target`` is the bootstrap server list; a replayed batch adds
    copies, never loses.  ``files``: ``target`` is a folder of Parquet files, where
    a micro-batch given with its ``batch_id`` replaces its earlier attempt.
    """
    if transport == "kafka":
        writer = records.write.format("kafka").option("kafka.bootstrap.servers", target)
        for k, v in {**KAFKA_DEFAULTS, **(options or {})}.items():
            writer = writer.option(k, v)
        writer.save()
    elif transport == "files":
        if batch_id is None:
            records.write.mode("append").parquet(target)
        else:
            write_batch(records, target, batch_id)
    else:
        raise ValueError(f"unknown transport {transport!r}")
