"""The graph query as a SPARQL request, for enrichment through a remote endpoint.

The text is generated from the property tables of ``tunegraph.operators.graph``,
which the local evaluation uses too, so both always ask for the same things.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunegraph.operators import graph as g
from tunegraph.schemas import FACT_COLUMNS

DEFAULT_ENDPOINT = "https://query.wikidata.org/sparql"


def _english(entity: str, name: str) -> str:
    return f'?{entity} {g.LABEL} ?{name} FILTER(LANG(?{name}) = "{g.ENGLISH}")'


def _optional_value(attribute: str) -> str:
    """The pattern that binds one optional attribute of a person."""
    if attribute in g.DIRECT_PROPERTIES:
        return f"?human wdt:{g.DIRECT_PROPERTIES[attribute]} ?{attribute}"
    if attribute in g.LABELLED_PROPERTIES:
        return f"?human wdt:{g.LABELLED_PROPERTIES[attribute]} ?{attribute}_of . " + _english(f"{attribute}_of", attribute)
    return _english("human", attribute)


def graph_query_text(quoted_ids: Column) -> Column:
    """The graph query with ``quoted_ids`` (double-quoted, space-separated) as the ids it asks for."""
    required = [
        f"?human wdt:{g.CATALOG_ID} ?id",
        f"?human wdt:{g.INSTANCE_OF} wd:{g.HUMAN}",
        f"?human wdt:{g.CITIZENSHIP} []",
        f"?human wdt:{g.OCCUPATION}/wdt:{g.SUBCLASS_OF}* wd:{g.ARTIST_CLASS}",
    ]
    patterns = [f"{p} ." for p in required] + [f"OPTIONAL {{ {_optional_value(a)} }}" for a in g.ATTRIBUTES]
    patterns.append("BIND(YEAR(COALESCE(?death, NOW())) - YEAR(?birth) AS ?age)")
    asked = "SELECT DISTINCT " + " ".join(f"?{c}" for c in FACT_COLUMNS)
    return F.concat(F.lit(f"{asked} WHERE {{ VALUES ?id {{ "), quoted_ids, F.lit(" } " + " ".join(patterns) + " }"))


def graph_request_url(quoted_ids: Column, endpoint: str = DEFAULT_ENDPOINT, fmt: str = "json") -> Column:
    """GET URL carrying the URL-encoded graph query for one chunk of ids."""
    return F.concat(F.lit(f"{endpoint}?format={fmt}&query="), F.url_encode(graph_query_text(quoted_ids)))
