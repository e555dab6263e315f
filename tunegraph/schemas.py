"""Declared schemas of every table the jobs read or write.

Reading with a declared schema avoids a schema-inference pass over the input
and fixes nested field order, which matters because row dedup compares structs
field by field.
"""

from __future__ import annotations

from pyspark.sql import types as T



def row_of(**fields: T.DataType) -> T.StructType:
    """A struct type of nullable fields."""
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


FOLLOWERS = T.StructType(
    [T.StructField("href", T.StringType()), T.StructField("total", T.LongType())]
)
EXTERNAL_URLS = T.StructType([T.StructField("spotify", T.StringType())])
IMAGE = T.StructType(
    [
        T.StructField("height", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("width", T.LongType()),
    ]
)

# A catalog document of one artist, in the catalog table's column order.
ARTIST_DOC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("followers", FOLLOWERS),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("external_urls", EXTERNAL_URLS),
        T.StructField("href", T.StringType()),
        T.StructField("images", T.ArrayType(IMAGE)),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("uri", T.StringType()),
    ]
)
ARTIST_FIELDS = [f.name for f in ARTIST_DOC.fields]

# Catalog fields the view drops before its second dedup.
LINK_FIELDS = ["external_urls", "href", "images", "type", "uri"]

# One message of a topic dump (Kafka record columns).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Knowledge-graph statements; lang is set only on language-tagged literals.
TRIPLE = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("p", T.StringType()),
        T.StructField("o", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

# Result rows of the graph query, in the query's variable order.
FACT_COLUMNS = [
    "human", "id", "knownAs", "age", "gender", "genre",
    "instrument", "pseudonym", "birth", "death", "birthplace",
]
FACT = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c == "age" else T.StringType())
        for c in FACT_COLUMNS
    ]
)

MANIFEST = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

ARTIST_REF = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
TRACK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.ArrayType(ARTIST_REF)),
    ]
)
PLAYLIST_ITEM = T.StructType(
    [T.StructField("added_at", T.TimestampType()), T.StructField("track", TRACK)]
)
PLAYLIST = T.StructType(
    [
        T.StructField("playlist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(PLAYLIST_ITEM)),
    ]
)

# The artist view written by the view builder.
VIEW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("wikidata_genres", T.ArrayType(T.StringType())),
        T.StructField("age", T.IntegerType()),
        T.StructField("birth", T.StringType()),
        T.StructField("birthplace", T.StringType()),
        T.StructField("death", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("human", T.StringType()),
        T.StructField("knownAs", T.StringType()),
        T.StructField("instruments", T.ArrayType(T.StringType())),
        T.StructField("followers", T.LongType()),
        T.StructField("spotify_genres", T.ArrayType(T.StringType())),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.LongType()),
    ]
)
VIEW_COLUMNS = [f.name for f in VIEW.fields]

TABLE_SCHEMAS = {
    "manifests": MANIFEST,
    "playlists": PLAYLIST,
    "artists_raw": ARTIST_DOC,
    "artist_messages": TOPIC_RECORD,
    "id_messages": TOPIC_RECORD,
    "fact_messages": TOPIC_RECORD,
    "triples": TRIPLE,
    "ontology": TRIPLE,
    "artist_facts": FACT,
}
