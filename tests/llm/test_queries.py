"""The corpus jobs over whole tables, and the rules of their methods against plain versions."""

from __future__ import annotations

import math
import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunegraph.llm import language, queries
from tunegraph.llm.mixing import block_schedule
from tunegraph.llm.quality import FactorisationMachine


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def documents(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()
    return {r.doc_id: r for r in rows}


def test_every_block_lies_between_its_release_and_its_deadline(spark):
    parts = [11, 7, 1, 1]
    sources = spark.createDataFrame([(i, 100, float(p)) for i, p in enumerate(parts)], "source_no int, rows long, w double")
    got = block_schedule(sources, F.col("w"), slots=20).collect()
    assert sorted(r.slot for r in got) == list(range(20))
    assert sorted((r.source_no, r.block) for r in got) == [(i, k) for i, p in enumerate(parts) for k in range(p)]
    for r in got:
        share = parts[r.source_no] / 20
        assert math.floor(r.block / share + 1e-9) <= r.slot < math.ceil((r.block + 1) / share - 1e-9)


def test_machine_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    machine = FactorisationMachine(0.3, rng.normal(size=40), rng.normal(size=(40, 4)))
    rows = [(rng.permutation(40)[:n], rng.normal(size=n)) for n in (1, 2, 9, 30)]
    want = [
        machine.bias + sum(machine.weights[f] * v for f, v in zip(features, values, strict=True))
        + sum(machine.factors[features[i]] @ machine.factors[features[j]] * values[i] * values[j] for i, j in combinations(range(len(features)), 2))
        for features, values in rows
    ]
    features, values = (np.concatenate([r[k] for r in rows]) for k in (0, 1))
    assert np.allclose(machine.margins(np.cumsum([len(r[0]) for r in rows]), features, values), want)


def test_languages_are_voted_for_inside_the_winning_family(monkeypatch):
    monkeypatch.setattr(language, "FAMILIES", {"north": ("da", "no", "sv"), "south": ("es", "pt")})
    langs = np.array(["da", "no", "sv", "es", "pt"] * 8, dtype=object)
    model = language.LanguageModel(np.random.default_rng(0).random((40, language.BUCKETS), np.float32), langs)
    rng = np.random.default_rng(1)
    for margins in rng.normal(size=(200, len(model.machines))):
        family = max(("north", "south"), key=lambda f: margins[model.family_rows[f]])
        votes = dict.fromkeys(language.FAMILIES[family], 0)
        for a, b in combinations(sorted(votes), 2):
            votes[a if margins[model.pair_rows[a, b]] >= 0 else b] += 1
        lang, score = model.predict(margins)
        assert votes[lang] == max(votes.values()) and 0 <= score <= 1
    assert [x[0] for x in model.classify(pa.array([None, "", "12"], pa.string()))] == [language.UNKNOWN] * 3


def test_mixture_and_shards_hold_every_document(spark, sf001, documents):
    mixed = queries.mixed_sources(spark, sf001).collect()
    assert sorted(r.position for r in mixed) == list(range(len(documents)))
    assert {r.doc_id: r.source for r in mixed} == {i: r.source for i, r in documents.items()}
    shards = queries.metadata_shards(spark, sf001).collect()
    assert {r.doc_id for r in shards} == set(documents) and {(r.law, r.grown_shard) for r in shards} == {("rows", None)}
    ordered = sorted(shards, key=lambda r: (r.shard, r.slot))
    assert {r.shard for r in shards} == set(range(40))
    assert all(a.curve <= b.curve for a, b in zip(ordered, ordered[1:], strict=False))


def test_classifiers_hold_out_their_folds_and_are_right_there(spark, sf001, data_root, documents):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "labels.parquet")).collect()}
    quality = queries.document_quality(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in quality} == {i: fold(i, 3) == 1 for i in documents}
    assert all(r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for r in quality)
    unseen = [r.predicted == labels[r.doc_id] for r in quality if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean(unseen) >= 0.85
    found = queries.document_languages(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: fold(i, 5) == 0 for i in documents}
    unseen = [r.lang_pred == documents[r.doc_id].lang for r in found if r.held_out and documents[r.doc_id].lang and documents[r.doc_id].text]
    assert np.mean(unseen) >= 0.85


def test_likelihood_holds_out_its_fold(spark, sf001, documents):
    got = queries.text_likelihood(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: fold(i, 5) == 1 for i in documents}
    assert all(r.score < 0 and r.base_score < 0 and 0 < r.n_tokens and r.n_known <= r.n_tokens for r in got)


def test_pipeline_writes_the_tokens_of_clean_documents(spark, sf001, documents):
    from tokenizers import Tokenizer

    got = sorted(corpus_pipeline.run(spark, sf001).collect(), key=lambda r: r.start)
    assert len({r.doc_id for r in got}) == len(got) > len(documents) / 4
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert {r.doc_id for r in got} <= set(documents) - leaks
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER)), 0
    for r in got:
        ids = [*tokenizer.encode(documents[r.doc_id].text or "", add_special_tokens=False).ids, queries.WORD_TOKENIZER_END]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
