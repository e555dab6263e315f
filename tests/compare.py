"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = [
    "manifests", "playlists", "artists_raw", "artist_messages", "id_messages",
    "fact_messages", "triples", "ontology", "artist_facts",
]


def normalize(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if hasattr(v, "asDict") and hasattr(v, "__fields__"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return normalize(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    return Counter(tuple(normalize(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(normalize(x) for x in r) for r in rows)


def assert_same(df, sql: str, data_dir: str):
    got = spark_rows(df)
    want = duckdb_rows(sql, data_dir)
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"spark has {sum(extra.values())} extra rows, e.g. {list(extra)[:3]}; "
        f"missing {sum(missing.values())}, e.g. {list(missing)[:3]}"
    )
    return sum(got.values())
