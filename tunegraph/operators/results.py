"""Reading the graph service's JSON result documents as fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.schemas import FACT

_DOCUMENT = "results struct<bindings: array<map<string, struct<value: string>>>>"


def result_rows(documents: DataFrame, text: str = "text") -> DataFrame:
    """One fact row per binding of each document, its columns read by name.

    A name that a binding lacks gives NULL, and ``age`` becomes an integer.
    Documents without bindings and texts that are no such document give no row.
    """
    bindings = F.from_json(F.col(text), _DOCUMENT)["results"]["bindings"]
    rows = documents.select(F.explode(bindings).alias("b"))
    return rows.select(*[F.col("b")[f.name]["value"].try_cast(f.dataType).alias(f.name) for f in FACT.fields])
