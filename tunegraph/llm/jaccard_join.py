"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are hashed into groups, and a document becomes the point of its group
counts. The sum over the groups of the smaller of two counts is an upper bound
of the shingles that two documents share, and the same holds for the corners of
boxes around many points, so boxes and then pairs that cannot reach the wanted
similarity are passed over; the others are compared exactly.

Boxes around points of many dimensions overlap too much to guide a search of a
whole corpus, so the documents that meet in one tree are found first: each
document is cut into so many pieces, by shingle hash, that two similar ones have
at least one equal piece. Only documents joined by equal pieces share a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.spark_tools import connected_components, join_sized, saved
from tunegraph.llm.words import find_words, mix, shingles, text_slices

COUNT_GROUPS = 64
LEAF_ROWS = 256
LEAF_SHINGLES = 500_000
# Shingles of one side of a comparison in one task; larger clusters are cut into blocks of about this size.
BLOCK_SHINGLES = 3_000_000

# Pairs of sets with up to so many differences are found whatever their hashes.
CERTAIN = 60

_SIZE_STEP = 1.5


def _shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column."""
    for first, last, text, offsets in text_slices(column):
        found = find_words(text, offsets)
        hashes = found.hashes()
        for i in range(last - first):
            yield np.unique(shingles(hashes[found.rows[i]:found.rows[i + 1]], words))


def _surely_equal(pieces: float, size: float, share: int, least: int) -> float:
    """How many pieces with ``least`` or more shingles stay equal, on average, in a pair that is only just linked.

    ``size`` is that of the smaller set. Hashes deal its shingles and the
    differences out at random, so both are Poisson-distributed over the pieces.
    """
    apart, common = size * (100 - share) / share / pieces, size * 2 * share / (100 + share) / pieces
    fewer = sum(math.exp(i * math.log(common) - common - math.lgamma(i + 1)) for i in range(least))
    return pieces * math.exp(-apart) * max(0.0, 1 - fewer)


class _Pieces:
    """How documents are cut into pieces, by size class, for a similarity of ``share`` percent.

    Two linked sets of which the smaller has n shingles differ in at most
    k = n * (100 - share) / share shingles, so k + 1 pieces leave one without a
    difference. That finds all pairs with up to ``CERTAIN`` differences. Larger
    sets are better cut so that 21 pieces of several shingles stay equal on
    average, which leaves a chance of one in a billion that there is none, for
    pairs at the very limit. Small pieces are then left out, as they would join
    texts that share no more than a phrase.
    """

    def __init__(self, share: int):
        self.share = share
        self.bounds, self.pieces, self.least = [1], [], []
        while self.bounds[-1] < 2**40:
            low = self.bounds[-1]
            self.bounds.append(int(low * _SIZE_STEP) + 1)
            k = (self.bounds[-1] - 1) * (100 - share) // share
            pieces, least = k + 1, 0
            for wanted in range(8, 1, -1) if k > CERTAIN else []:
                tries = sorted({int(k * 1.1**i / 20) for i in range(42)} - {0})
                fits = [m for m in tries if min(_surely_equal(m, n, share, wanted) for n in (low, self.bounds[-1])) >= 21]
                if fits:
                    pieces, least = fits[0], wanted
                    break
            self.pieces.append(pieces)
            self.least.append(least)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """A hash of each piece of a set, in its size class and, near the lower end, the class below."""
        n = len(hashes)
        if not n or n * (100 - self.share) // self.share == 0:
            return np.zeros(0, dtype=np.int64)  # only equal sets can be linked with it
        size = int(np.searchsorted(self.bounds, n, side="right")) - 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(mix(hashes + np.uint64(1)), out=sums[1:])
        out = []
        for c in ([size, size - 1] if size and n * self.share < self.bounds[size] * 100 else [size]):
            m = self.pieces[c]
            cuts = np.searchsorted(((hashes >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32), np.arange(m + 1, dtype=np.uint64))
            filled = np.diff(cuts) >= max(1, self.least[c])
            number = np.arange(m, dtype=np.uint64) + np.uint64(c << 48)
            out.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(number))[filled])
            if not self.least[c] and not filled.all():
                # The only equal pieces may be empty in both sets. Then the sets are found by single shingles:
                # linked sets share one of their n - ceil(share * n) + 1 lowest.
                out.append(mix(hashes[:n + (-n * self.share) // 100 + 1] + mix(np.array([c << 56], dtype=np.uint64))))
        return np.concatenate(out).view(np.int64)


@lru_cache
def _pieces(share: int) -> _Pieces:
    return _Pieces(share)


def _signer(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, nodes = [], []
            for s in _shingle_sets(batch.column(1), words):
                sets.append(len(s))
                nodes.append(_node(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sets, pa.int64())], names=["id", "node", "n_shingles"])

    return sign


def _node(shingle_set: np.ndarray) -> int:
    """One number for all documents with the same set."""
    return mix(np.array([mix(shingle_set).sum(dtype=np.uint64) + np.uint64(len(shingle_set))])).view(np.int64)[0]


def _meeter(words: int, share: int):
    """Lets the sets of each batch meet by equal pieces, so that few rows are left of a piece that many sets have.

    A row without a hub is a piece and the lowest node of the batch that has it.
    The others link further nodes with that one; their piece is a hash of the link.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = _pieces(share)
        for batch in batches:
            found = {_node(s): cut.of(s) for s in _shingle_sets(batch.column(0), words) if len(s)}
            if not found:
                continue
            nodes, pieces = np.repeat(np.array([*found], np.int64), [*map(len, found.values())]), np.concatenate([*found.values()])
            order = np.lexsort((nodes, pieces))
            nodes, pieces = nodes[order], pieces[order]
            first = np.append(True, pieces[1:] != pieces[:-1])[:len(pieces)]
            links = np.unique(np.stack([nodes, nodes[first][np.cumsum(first) - 1]])[:, ~first], axis=1)
            names = mix(links[0].view(np.uint64) + mix(links[1].view(np.uint64))).view(np.int64)
            hubs = pa.concat_arrays([pa.nulls(int(first.sum()), pa.int64()), pa.array(links[1])])
            yield pa.RecordBatch.from_arrays([pa.array(np.append(pieces[first], names)), pa.array(np.append(nodes[first], links[0])), hubs], names=["piece", "node", "hub"])

    return meet


def _set_maker(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in _shingle_sets(batch.column(0), words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], names=["node", "cluster", "blocks", "shingles"])

    return make


class _Boxes:
    """One level of a count-vector tree: leaves of points near each other, and the upper corner of each."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s & np.uint64(COUNT_GROUPS - 1)).astype(np.int64), minlength=COUNT_GROUPS) for s in sets]).astype(np.int32)
        halves = self.points[:, :COUNT_GROUPS // 2].sum(1)
        order = np.lexsort((halves, self.sizes // 16))
        self.leaves, start, held = [], 0, 0
        for at, i in enumerate(order):
            held += self.sizes[i]
            if at + 1 == len(order) or at + 1 - start >= LEAF_ROWS or held >= LEAF_SHINGLES:
                self.leaves.append(order[start:at + 1])
                start, held = at + 1, 0
        self.corners = np.stack([self.points[leaf].max(0) for leaf in self.leaves])
        self.least = np.array([self.sizes[leaf].min() for leaf in self.leaves])


def _shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each of ``b``, as products of 0/1 rows."""
    known = np.intersect1d(np.concatenate(a), np.concatenate(b))
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for first in range(0, len(known), 8192):
        part = known[first:first + 8192]
        rows = []
        for side in (a, b):
            m = np.zeros((len(side), len(part)), dtype=np.float32)
            for i, s in enumerate(side):
                s = s[np.searchsorted(s, part[0]):np.searchsorted(s, part[-1], side="right")]
                at = np.searchsorted(part, s)
                m[i, at[part[at] == s]] = 1
            rows.append(m)
        out += rows[0] @ rows[1].T
    return out


def linked_roots(left: list[np.ndarray], right: list[np.ndarray] | None, share: int) -> np.ndarray:
    """Join two lists of shingle sets (or one with itself) and give the links' components.

    Sets are numbered through both lists; the result has, for each, the lowest
    number that it reaches over links. Pairs already joined aren't compared again.
    """
    a = _Boxes(left)
    b = _Boxes(right) if right is not None else a
    shift = len(left) if right is not None else 0
    root = np.arange(len(left) + (len(right) if right is not None else 0))
    for i, p in enumerate(a.leaves):
        bound = np.minimum(a.corners[i], b.corners).sum(1)
        for j in np.flatnonzero(bound * (100 + share) >= share * (a.least[i] + b.least)):
            if right is None and j < i:
                continue
            q = b.leaves[j]
            most = np.zeros((len(p), len(q)), dtype=np.int32)
            for g in range(COUNT_GROUPS):
                most += np.minimum.outer(a.points[p, g], b.points[q, g])
            total = np.add.outer(a.sizes[p], b.sizes[q])
            near = (most * (100 + share) >= share * total) & (root[p][:, None] != root[q + shift][None, :])
            rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(rows):
                continue
            shared = np.rint(_shared_counts([a.sets[x] for x in p[rows]], [b.sets[x] for x in q[columns]])).astype(np.int64)
            found = shared * 100 >= share * (total[np.ix_(rows, columns)] - shared)
            for x, y in zip(*np.nonzero(found & near[np.ix_(rows, columns)]), strict=True):
                u, v = sorted((root[p[rows[x]]], root[q[columns[y]] + shift]))
                if u != v:
                    root[root == v] = u
    return root


def _linker(share: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        nodes, block = rows["node"].to_numpy(), rows["block"].to_numpy()
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if low == high:
            order, root = first, linked_roots([sets[i] for i in first], None, share)
        elif len(first) and len(second):
            order = np.concatenate([first, second])
            root = linked_roots([sets[i] for i in first], [sets[i] for i in second], share)
        else:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": nodes[order[linked]], "b": nodes[order[root[linked]]]})

    return link


def similar_documents(docs: DataFrame, words: int = 5, share: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``share`` percent or more.

    Returns one row per document: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id that it reaches over links, itself
    included). Ids must be unique integers. A text with fewer words than a
    shingle has one shingle of all of them; null texts and texts without words
    have none and are linked with nothing. Other columns are not read, and an
    empty table gives an empty result.

    Equal sets count as one document from the start, so copies cost nothing
    further. Clusters too large for one task are compared block by block.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(docs.mapInArrow(_signer(words), "id long, node long, n_shingles long"))
    firsts = saved(signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size")))

    # Pieces are cut from the texts once more, as storing them would take more room than the texts.
    pieces = docs.select("text").mapInArrow(_meeter(words, share), "piece long, node long, hub long")
    hub = F.coalesce("hub", F.min("node").over(Window.partitionBy("piece", "hub")))
    clusters = connected_components(pieces.select(F.col("node").alias("a"), hub.alias("b")).where("a <> b"))

    members = firsts.join(clusters.withColumnRenamed("component", "cluster"), "node")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = saved(members.join(blocks, "cluster").select("id", "node", "cluster", "blocks"))
    sets = join_sized(docs, members, ["id"]).select("text", "node", "cluster", "blocks").mapInArrow(_set_maker(words), "node long, cluster long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (
        sets.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "shingles", "cluster", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = paired.groupBy("cluster", "low", "high").applyInPandas(_linker(share), "a long, b long")
    joined = connected_components(links)

    group = F.coalesce("component", "node")
    grouped = firsts.join(joined, "node", "left").select("node", "id", group.alias("group"))
    ids = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    classes = grouped.join(ids, "group").select("node", "component_id")
    return signed.select("id", "node", "n_shingles").join(classes, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
