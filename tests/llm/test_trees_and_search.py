"""The conversation trie, the manifest and the top-k search against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunegraph.llm import conversation_trie as trie
from tunegraph.llm.manifest import dataset_manifest, folded_root, leaf_digest, siblings_digest
from tunegraph.llm.top_matches import top_matches

TURN = "conv_id long, turn long, role string, text string, id string, depth int"


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, spared = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            spared[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return Counter(
        (min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], spared[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, inside in members.items())


@pytest.mark.parametrize(("task", "piece"), [(4_000, 256), (15, 2)])
def test_trie_matches_a_plain_one(spark, task, piece, monkeypatch):
    monkeypatch.setattr(trie, "TASK_NODES", task)
    monkeypatch.setattr(trie, "PIECE_IDS", piece)
    rng, rows = random.Random(3), []
    said = ["hello", "", None, "what is this?", "天气 很好", "x" * 300]  # made-up chat turns
    for c in range(-5, 60):
        length = 90 if c == 7 else rng.randrange(7)
        rows += [(c, None if n == 0 and c % 4 == 0 else n, ["user", "assistant", None][n % 3], rng.choice(said[:2 + n % 5])) for n in range(length)]
    rows += [(c, n, "user", "same") for c in range(100, 130) for n in (2, 5, 9)] + [(None, 0, "user", "of no conversation")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], TURN).repartition(5)
    talks = {c: [] for c in [*range(-5, 60), *range(100, 130), 500]}
    for c, n, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks[c].append((role or "", text or ""))
    got = trie.conversation_trie(table, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert Counter(map(tuple, got.collect())) == plain_trie(talks)


def test_trie_takes_ties_repeats_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (2, 0, "user", "a", "", 0), (2, 0, "user", "b", "", 0), (3, 1, "u", "r", "", 0), (3, 1, "u", "r", "", 0)], TURN)
    got = {(r.conv_id, r.depth): r for r in trie.conversation_trie(table).collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (3, 1), (3, 2)} and got[1, 2].n_convs == 2
    assert trie.conversation_trie(table.limit(0)).count() == 0


def test_centroid_sums_equal_plain_sums():
    rng = random.Random(1)
    for shape in (lambda i: i - 1, lambda i: 0 if i else -1, lambda i: rng.randrange(-1, i)):
        parents, values = [shape(i) for i in range(300)], [(rng.randrange(9), 1) for _ in range(300)]
        want = [list(v) for v in values]
        for i in reversed(range(300)):
            if parents[i] >= 0:
                want[parents[i]] = [a + b for a, b in zip(want[parents[i]], want[i], strict=True)]
        assert trie.centroid_sums(parents, values) == want


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The top of a tree and, for each leaf, what stands before and after its path."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for place, path in zip(places, paths, strict=True):
            run = nodes[place // fanout * fanout:][:fanout]
            path.append(("".join(run[:place % fanout]), "".join(run[place % fanout + 1:])))
        nodes, places = [hashed(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)], [p // fanout for p in places]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_matches_a_plain_one(spark, fanout):
    sizes = {None: 1, "": 17, "a": 16, "é": 33, "b": 1, "hot": 300}
    rows = [(i * 7 % 1009 if i else None, s, None if i % 5 == 0 else f"text {i} 天", i) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[40], rows[40], (rows[41][0], "hot", "another text", 1)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, root int").repartition(4)
    leaves = table.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text"))).drop("text")
    found = dataset_manifest(leaves, "leaf", "source", "doc_id", fanout)
    got = Counter(map(tuple, found.select("doc_id", "source", "leaf", "subroot", "root", siblings_digest(F.col("beside")), folded_root(F.col("leaf"), F.col("beside")), folded_root(F.lit("other"), F.col("beside"))).collect()))

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, s, text, _ in rows:
        groups[s].append((i is not None, i or 0, hashed(written(i), written(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([g[2] for g in sorted(groups[s])], fanout) for s in order}
    root, higher = plain_tree([trees[s][0] for s in order], fanout)
    want = Counter()
    for s, above in zip(order, higher, strict=True):
        for (known, i, leaf), path in zip(sorted(groups[s]), trees[s][1], strict=True):
            other = "other"
            for before, after in path + above:
                other = hashed(before, other, after)
            want[(i if known else None, s, leaf, trees[s][0], root, hashed(*[x for pair in path + above for x in pair]), root, other)] += 1
    assert got == want
    assert dataset_manifest(leaves.limit(0), "leaf", "source", "doc_id").count() == 0


@pytest.mark.parametrize("block", [5_000, 40])
def test_top_matches_equal_brute_force(spark, block):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(90, 6)).tolist(), *[[0.5, -0.25, 0.0, 1.0, 2.0, 0.1]] * 60]
    vectors += [None, [None, *[1.0] * 5], [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [1.0, 2.0], [3.0, -1.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    asked = [i for i, _, _ in rows if i % 10 == 0 or i > 150]
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all()}
    want = set()
    for q in set(asked) & set(whole):
        others = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(others, 1)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = top_matches(table, F.col("vec_id").isin(asked), block_rows=block).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert top_matches(table.limit(0), F.lit(True)).count() == 0
