"""Streaming jobs resumed from their checkpoints give the same answer as one batch pass."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

TOPIC = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def write_records(folder, name, records):
    base = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "topic": ["spotify_ids"] * len(records),
            "partition": [p for p, _, _ in records],
            "offset": [o for _, o, _ in records],
            "timestamp": [base + dt.timedelta(seconds=o) for _, o, _ in records],
            "key": [None] * len(records),
            "value": [None if v is None else v.encode() for _, _, v in records],
        },
        schema=TOPIC,
    )
    pq.write_table(table, os.path.join(folder, name))


def topic_table(root, name):
    """A data folder whose topic table ``name`` is itself a folder of files."""
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    return folder


def test_replaced_table_stays_readable_when_a_run_fails(spark):
    import pytest
    from pyspark.sql import functions as F

    from tunegraph.plans.common import current_table, replace_table

    base = os.path.join(tempfile.mkdtemp(prefix="view-"), "view")
    assert current_table(spark, base) is None
    replace_table(spark, base, spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark, base, spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    assert current_table(spark, base).count() == 3
    assert replace_table(spark, base, spark.range(5)).count() == 5
    assert current_table(spark, base).count() == 5
