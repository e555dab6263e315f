"""Column expressions checked on small hand-built rows, odd rows included."""

from __future__ import annotations

import csv
import io
import json

from pyspark.sql import functions as F

from tunegraph.functions import (
    join_non_blank,
    manifest_tokens,
    message_id,
    playlist_id_of,
    quote_and_join,
    split_id_line,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_manifest_tokens_strip_space_and_line_breaks(spark):
    text = "spotify:playlist:A,  spotify:playlist:B , \nspotify:playlist:A,,\n"
    assert one(spark, manifest_tokens("v"), text) == ["spotify:playlist:A", "spotify:playlist:B", "spotify:playlist:A"]
    assert one(spark, manifest_tokens("v"), None) is None
    assert one(spark, manifest_tokens("v"), " \n ") == []


def test_playlist_id_after_last_colon(spark):
    assert one(spark, playlist_id_of("v"), "spotify:playlist:Abc") == "Abc"
    assert one(spark, playlist_id_of("v"), "Abc") == "Abc"


def test_message_id_cleaning(spark):
    cases = {b'"AbC"': "AbC", b"AbC \n": "AbC", b"": None, b"  ": None, None: None, b'"': '"', b'""': None}
    for raw, want in cases.items():
        assert one(spark, message_id("v"), raw, "v binary") == want, raw


def test_quote_and_join_skips_null_and_blank(spark):
    assert one(spark, quote_and_join("v"), ["a", None, " ", "b"], "v array<string>") == '"a" "b"'
    assert one(spark, quote_and_join("v"), [None, ""], "v array<string>") == ""
    assert one(spark, join_non_blank("v", ", "), ["a", " b", None], "v array<string>") == "a,  b"


def test_split_id_line_quotes_only_when_both_ends(spark):
    assert one(spark, split_id_line("v"), '"a, b, a"') == ["a", "b", "a"]
    assert one(spark, split_id_line("v"), "a, b") == ["a", "b"]
    assert one(spark, split_id_line("v"), '"a, b') == ['"a', "b"]
    assert one(spark, split_id_line("v"), "") == []
