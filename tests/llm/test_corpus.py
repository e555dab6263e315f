"""The corpus operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from tunegraph.config import work_dir
from tunegraph.llm import embedding_dedup, jaccard_join, lattice_lm
from tunegraph.llm.decontaminate import find_leaks, without_leaks
from tunegraph.llm.embedding_dedup import near_duplicate_vectors
from tunegraph.llm.jaccard_join import similar_documents
from tunegraph.llm.language import learn_languages, predict_languages
from tunegraph.llm.mixing import in_mixed_order, mix_sources
from tunegraph.llm.quality import learn_quality, score_quality
from tunegraph.llm.sharding import hilbert_shards, with_hilbert_index
from tunegraph.llm.token_store import decode_levels, encode_levels, id_at, read_documents, read_segments, write_tokens

DOCUMENT = "doc_id long, text string, lang string, source string, position int, id string, `a.b` int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def invented(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alo bre cin dov eru fal gim hus iko jat kel mun nor pik".split()) + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, short, empty, null and very long ones."""
    out = [None, None, "", " \n\t ", "One", "one", "one two", "ONE two", "Été déjà vu — naïve 你好", "x" * 5000]
    for seed in range(12):
        base = invented(seed, 40 + 30 * seed)
        out += [base, base.upper() if seed % 3 else base + "\n"]
        for edits in range(1, 5):
            rng = random.Random(seed * 10 + edits)
            changed = base.split()
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = f"edit{rng.random()}"
            out.append(" ".join(changed))
    return [*out, invented(99, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 - 20, t, "en", None if i % 7 == 0 else f"s{min(i % 5, 2)}", i, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.mark.parametrize(("size", "share", "block"), [(3, 90, 1_500_000), (5, 80, 1_500_000), (5, 80, 300)])
def test_similar_documents_match_brute_force(docs, size, share, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = {r.doc_id: words(r.text) for r in docs.collect()}
    sets = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for i, w in rows.items()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size, share).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root) - 20


@pytest.mark.parametrize("block", [2000, 7])
def test_near_duplicate_vectors_match_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    vectors = [(b + rng.normal(size=16) * 0.12).tolist() for b in base for _ in range(8)] + [base[0].tolist()] * 9
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, v, None if i == 3 else i % 2, "x") for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, first string")).collect()}
    assert len(got) == len(rows)
    total = 0
    for i, v, label, _ in rows:
        ok = lambda x: x is not None and len(x) == 16 and None not in x and np.isfinite(x).all() and any(x)
        links = 0
        if ok(v) and label is not None:
            v = np.float32(v).astype(float)
            for j, u, other, _ in rows:
                if j != i and other == label and ok(u):
                    u = np.float32(u).astype(float)
                    links += u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93
        assert got[i].n_links == links and got[i].kept == (got[i].component_id == i)
        total += links
    assert total > 100


def test_vectors_are_linked_across_a_cell_border(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "spherical_kmeans", lambda vectors, k: np.eye(2))
    at = lambda degrees: [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]
    rows = [(1, at(34.5), 0), (2, at(55.5), 0), (3, at(0), 0), (4, at(90), 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)}


def test_more_vectors_do_not_visit_ever_more_cells(spark, monkeypatch):
    asked, fit = [], embedding_dedup.spherical_kmeans
    monkeypatch.setattr(embedding_dedup, "spherical_kmeans", lambda vectors, k: (asked.append(k), fit(vectors, k))[1])
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=10).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert asked == [32] and linked.sum() > 50 and {r.vec_id: r.n_links for r in got} == dict(enumerate(linked))


def test_vectors_with_text_labels_are_compared_by_label(spark):
    rows = [(i, [1.0, 0.0], label) for i, label in enumerate(["topic-23588", "topic-173767", "topic-23588", None])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {(r.vec_id, r.component_id) for r in got} == {(0, 0), (1, 1), (2, 0), (3, 3)}


def test_short_unrelated_texts_meet_in_no_cluster(spark, monkeypatch):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(69))) for i in range(600)]
    met = []
    monkeypatch.setattr(jaccard_join, "connected_components", lambda edges, find=jaccard_join.connected_components: (met.append(edges.count()), find(edges))[1])
    got = similar_documents(spark.createDataFrame([*texts, (600, texts[0][1] + " end")], "doc_id long, text string")).collect()
    assert met[0] <= 60 and {r.doc_id for r in got if r.component_id != r.doc_id} == {600}


def test_mixture_stays_within_a_block_of_its_targets(spark):
    sizes = {"a": 1500, "b": 700, "c": 300, None: 120}
    weights = {"a": 0.2, "b": 0.5, "c": 0.2, None: 0.1}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    share = F.when(F.col("source").isNull(), 0.1).otherwise(F.create_map(*[F.lit(x) for s, w in weights.items() if s for x in (s, w)])[F.col("source")])
    got = sorted(mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), share, block_rows=10).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(len(rows)))
    assert {r.doc_id: r.source for r in got} == dict(rows)
    seen = Counter()
    for n, r in enumerate(got[:1000], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - weights[s] * n) <= 10 for s in weights)


def test_mixed_order_keeps_rows_and_columns(docs, none):
    mixed = in_mixed_order(docs)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect(), key=str) == sorted(docs.collect(), key=str)
    assert in_mixed_order(none).count() == 0


def test_stages_keep_rows_with_null_and_repeated_ids(spark):
    one, two, three, four, leak = (invented(500 + i, 60) for i in range(5))
    rows = [(1, one), (1, one), (1, one), (1, two), (None, three), (None, four), (None, two), (7, three), (None, None), (8, None), (None, leak), (9, leak + " end"), (9, four + " " + one)]
    table = spark.createDataFrame([(i, t, "en", "s", 0, "x", 0) for i, t in rows], DOCUMENT)
    of = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    assert of(in_mixed_order(table)) == Counter(rows)
    kept = keep_one_of_similar(spark, table, "")
    assert kept.columns == table.columns
    assert of(kept) == Counter([(1, one), (1, two), (None, four), (7, three), (None, None), (8, None), (9, leak + " end"), (9, four + " " + one)])
    apart = spark.createDataFrame([(5, None, "x", None), (5, None, None, "x")], "doc_id long, text string, lang string, source string")
    assert keep_one_of_similar(spark, apart, "").count() == 2
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert of(without_leaks(table, items)) == Counter(r for r in rows if leak not in (r[1] or ""))


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3)])
def test_hilbert_neighbours_touch(spark, axes, bits):
    names = [f"x{i}" for i in range(axes)]
    grid = spark.range(2 ** (axes * bits)).select(*[F.shiftright("id", bits * i).bitwiseAND(2**bits - 1).alias(n) for i, n in enumerate(names)])
    got = with_hilbert_index(grid, names, bits, "at").orderBy("at").toPandas()
    assert got["at"].tolist() == list(range(len(got)))
    assert (np.abs(np.diff(got[names].to_numpy(), axis=0)).sum(1) == 1).all()


def test_shards_have_equal_rows_and_gapless_slots(docs, none, texts):
    got = hilbert_shards(docs, 7).collect()
    shards = Counter(r.shard for r in got)
    assert max(shards.values()) - min(shards.values()) <= 1 and set(shards) == set(range(7))
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(7) for k in range(shards[s])]
    by_id = {i * 3 - 20: (t or "").encode() for i, t in enumerate(texts)}
    assert all((r.size, r.text_crc32) == (16 + len(by_id[r.doc_id]), zlib.crc32(by_id[r.doc_id])) for r in got)
    assert hilbert_shards(none, 7).count() == 0


def test_levels_round_trip_and_give_single_ids():
    ids = np.random.default_rng(0).choice([0, 1, 255, 256, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    levels, bitmaps, ranks = encode_levels(ids)
    assert (decode_levels(levels, bitmaps) == ids).all()
    assert [id_at(i, levels, bitmaps, ranks) for i in range(0, 3000, 7)] == ids[::7].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, none):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    marked = [" ".join("".join(rng.choice("JHTWYaeoEAs\u030c\u0331\u0308\u030a\u0323\u0301ßÉ") for _ in range(6)) for _ in range(30)) for _ in range(40)]
    odd = ["J\u030c H\u0331 T\u0308 W\u030a Y\u030a", *marked, "don't stop, it's 3.5% off!!", "<|ENDOFTEXT|> and <|endoftext|>, x", "café—naïve… «été» ÉTÉ!", "'S 'Re ª,º! ÷, ×. é'"]
    both = docs.select("doc_id", "text").union(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), work_dir(spark, "tokens")
    write_tokens(both, file, path, 1)
    got = sorted(read_documents(spark, path).collect(), key=lambda r: r.doc_id)
    rows = sorted(both.collect(), key=lambda r: r.doc_id)
    ids = [[*e.ids, 1] for e in Tokenizer.from_file(file).encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    start = 0
    for r, row, want in zip(got, rows, ids, strict=True):
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (row.doc_id, start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    first = read_segments(spark, path).orderBy("start").first()
    assert id_at(0, first.levels, first.bitmaps, first.ranks) == ids[0][0]
    empty = work_dir(spark, "tokens")
    write_tokens(none, file, empty, 1)
    assert read_documents(spark, empty).count() == 0


def test_leaks_match_brute_force(spark, docs, none, texts):
    cut = lambda t, a, b: " ".join(t.split()[a:b])
    items = [cut(texts[10], 5, 25), cut(texts[-1], 20_000, 20_040).upper(), cut(texts[10], 5, 20) + " other words not in it", invented(7777, 30), "one two", "Two", "one déjà", "", None, "你好", "好你"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    parts = lambda t: re.findall(r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+", (t or "").lower())
    runs = lambda w, n: {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
    held = {r.doc_id: parts(r.text) for r in docs.collect()}
    want = set()
    for i, t in enumerate(items):
        n = min(5, len(parts(t)))
        sought = runs(parts(t), n)
        want |= {(d, i, len(sought), len(sought & runs(w, n))) for d, w in held.items() if sought and 100 * len(sought & runs(w, n)) >= 80 * len(sought)}
    assert {w[1] for w in want} >= {4, 5, 9} and not {6, 10} & {w[1] for w in want}
    assert {tuple(r) for r in find_leaks(docs, table).collect()} == want and len({w[1] for w in want}) >= 2
    clean = without_leaks(docs, table)
    assert {r.doc_id for r in clean.collect()} == set(held) - {w[0] for w in want}
    assert find_leaks(none, table).count() == 0 and without_leaks(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == docs.count()


def test_leaks_are_found_in_scripts_without_spaces(spark):
    rows = [(1, "他说今天天气很好我们去公园吧然后回家"), (2, "今天天气不好"), (3, "วันนี้อากาศดีมากเราไปสวนกันเถอะ")]
    items = spark.createDataFrame([(1, "今天天气很好我们去公园"), (2, "อากาศดีมากเราไป")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2)}


def test_quality_is_learned_and_applied_to_every_row(spark, docs, none):
    good = [(i, invented(i, 60)) for i in range(150)]
    bad = [(i, invented(i, 60).upper().replace(" ", "!! ")) for i in range(150, 300)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(1000, None), (1001, 5)], "doc_id long, quality int")
    machine = learn_quality(table, labels.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in score_quality(table, machine).collect()}
    assert sum((scores[i] >= 0.5) == (i < 150) for i in range(0, 300, 3)) >= 97
    assert all(0 <= r.score <= 1 for r in score_quality(docs, machine).collect())
    assert score_quality(docs, learn_quality(docs, labels.limit(0))).count() == docs.count()
    assert score_quality(none, machine).count() == 0


def test_languages_are_learned_in_families(spark, docs, none):
    ends = {"en": "ing", "de": "ung", "fr": "eau", "es": "ción"}
    rows = [(i, " ".join(w + ends[lang] for w in invented(i, 30).split()), lang) for i, lang in enumerate([*ends] * 60)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34!", None), (902, "", "fr")], "doc_id long, text string, lang string")
    model = learn_languages(table.where("doc_id % 5 > 0"))
    assert set(model.pair_rows) == {("de", "en"), ("es", "fr")}
    got = {r.doc_id: r.language for r in predict_languages(table, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert predict_languages(docs, learn_languages(none)).select("language.lang_pred").distinct().collect()[0][0] == "und"


def test_lattice_sums_over_all_segmentations():
    pieces = lattice_lm.Pieces([b" ab", b"c", b" a", b"bc", b" abc"])
    chance = dict(zip(pieces.keys.tolist(), np.exp(pieces.logs), strict=True))
    of = lambda text: sum(chance.get(pieces._key(text[:i]), 0) * of(text[i:]) for i in range(1, len(text) + 1)) if text else 1
    got, used = pieces.marginals(pa.array([b"abc", b"", b"abcabc"], pa.binary()), np.array([1.0, 1.0, 1.0]))
    assert np.allclose(np.exp(got), [of(b" abc"), of(b" "), of(b" abcabc")])
    assert used.sum() > 3


@pytest.mark.parametrize("stretch", [20_000, 70])
def test_lattice_scores_long_words_whole(stretch, monkeypatch):
    monkeypatch.setattr(lattice_lm, "STRETCH_BYTES", stretch)
    pieces = lattice_lm.Pieces([b" ab", b"c", b" a", b"bc", b"abc", b"ca", "天气".encode(), b"abcabcabc" * 6])
    chance = dict(zip(pieces.keys.tolist(), pieces.logs, strict=True))
    longs = [b"abc" * 150, b"ab", ("今天天气很好" * 20).encode(), b"c" * 49]

    def plain(word):
        text, ahead = b" " + word, [0.0]
        for end in range(1, len(text) + 1):
            ahead.append(np.logaddexp.reduce([ahead[i] + chance.get(pieces._key(text[i:end]), -np.inf) for i in range(max(0, end - 60), end)]))
        return ahead[-1]

    got, used = pieces.marginals(pa.array(longs, pa.binary()), np.ones(4))
    assert np.allclose(got, [plain(w) for w in longs], rtol=1e-9)
    assert np.allclose(pieces.marginals(pa.array(longs, pa.binary()))[0], got)
    lengths = np.zeros(len(used))
    for p in [b" ab", b"c", b" a", b"bc", b"abc", b"ca", "天气".encode(), b"abcabcabc" * 6, *(bytes([b]) for b in range(256))]:
        lengths[np.searchsorted(pieces.keys, np.uint64(pieces._key(p)))] = len(p)
    assert used @ lengths == pytest.approx(sum(len(w) + 1 for w in longs))


@pytest.mark.parametrize("frequent", [200_000, 20])
def test_text_scores_match_plain_counts_and_segmentations(spark, docs, none, frequent, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent)
    fitted = []
    monkeypatch.setattr(lattice_lm.Pieces, "fitted", lambda self, counts, fit=lattice_lm.Pieces.fitted: (fit(self, counts), fitted.append(self)))
    training = docs.where("doc_id % 5 <> 1")
    counts = Counter()
    for r in training.collect():
        counts.update([*words(r.text), None])
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    got = lattice_lm.score_texts(docs, training, [b" a", b"lo"]).collect()
    assert len(got) == len(rows)
    chance = dict(zip(fitted[-1].keys.tolist(), np.exp(fitted[-1].logs), strict=True))

    @lru_cache(None)
    def cut(text):
        """Plain sum over all ways to cut a word into pieces of at most two bytes."""
        return sum(chance.get(fitted[-1]._key(text[:i]), 0) * cut(text[i:]) for i in range(1, min(2, len(text)) + 1)) if text else 1

    ending = (counts[None] + 0.5) / (total + 1)
    for r in got:
        if all(w is None or len(w) < 30 for w in rows[r.doc_id]):
            want = sum(np.log10((1 - ending) * cut(b" " + w.encode())) if w else np.log10(ending) for w in rows[r.doc_id])
            assert r.score == pytest.approx(want)
    for r in got:
        tokens = rows[r.doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and -np.inf < r.score < 0
    assert lattice_lm.score_texts(docs, none, [b" a"]).where("n_known = 0 and score < 0").count() == len(rows)
    assert lattice_lm.score_texts(none, docs, [b" a"]).count() == 0
