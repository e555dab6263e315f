"""A text-quality classifier: a factorisation machine over hashed words and structure statistics.

Every pair of features interacts through the product of two short vectors. The
sum over all pairs equals half of (square of the sum minus sum of the squares),
so a text is scored in time linear in its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.spark_tools import join_sized, saved
from tunegraph.llm.words import find_words, text_slices

WORD_BUCKETS = 1 << 13
BINS = 8


def _mask(chars: bytes) -> np.ndarray:
    m = np.zeros(256, dtype=bool)
    m[list(chars)] = True
    return m


_BYTE_KINDS = {
    "capital": _mask(bytes(range(ord("A"), ord("Z") + 1))),
    "digit": _mask(b"0123456789"),
    "sentence": _mask(b".,;:?"),
    "exclamation": _mask(b"!"),
    "symbol": _mask(b"#$%&*<>=@^_~|/\\+{}[]"),
    "line end": _mask(b"\n"),
    "beyond ascii": _mask(bytes(range(0x80, 0x100))),
}
STATISTICS = (*_BYTE_KINDS, "bytes", "word length", "distinct words", "most frequent word")
FEATURES = WORD_BUCKETS + len(STATISTICS) * BINS


def _in_bins(share: np.ndarray) -> np.ndarray:
    """Bins of a share between 0 and 1, finer towards 0."""
    return np.searchsorted([0.002, 0.01, 0.03, 0.08, 0.2, 0.4, 0.7], share, side="right")


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse features of whole texts: (row ends, feature numbers, values), a slice of rows at a time.

    Word counts are dampened and scaled to unit length; each statistic sets one bin.
    """
    for first, last, text, offsets in text_slices(column):
        n = last - first
        found = find_words(text, offsets)
        words = np.diff(found.rows)
        row = np.repeat(np.arange(n), words)
        keys, counts = np.unique(row * WORD_BUCKETS + (found.hashes() >> np.uint64(50)).astype(np.int64) % WORD_BUCKETS, return_counts=True)
        row, bucket = keys // WORD_BUCKETS, keys % WORD_BUCKETS
        values = np.log1p(counts)
        values /= np.sqrt(np.bincount(row, values**2, n))[row]

        size = np.maximum(np.diff(offsets), 1)
        shares = [np.diff(np.concatenate([[0], np.cumsum(kind[text], dtype=np.int64)])[offsets]) / size for kind in _BYTE_KINDS.values()]
        top = np.zeros(n)
        np.maximum.at(top, row, counts)
        some = np.maximum(words, 1)
        bins = [*map(_in_bins, shares), np.clip(np.log2(size) / 2, 0, BINS - 1).astype(np.int64)]
        bins += [np.clip(size / some / 2, 0, BINS - 1).astype(np.int64), np.clip(np.bincount(row, minlength=n) / some * BINS, 0, BINS - 1).astype(np.int64), _in_bins(top / some)]
        own = WORD_BUCKETS + np.stack(bins, axis=1) + np.arange(len(STATISTICS)) * BINS

        rows = np.concatenate([row, np.repeat(np.arange(n), len(STATISTICS))])
        order = np.argsort(rows, kind="stable")
        ends = np.cumsum(np.bincount(rows, minlength=n))
        yield ends, np.concatenate([bucket, own.ravel()])[order], np.concatenate([values, np.full(own.size, 0.3)])[order].astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, ends: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        starts = np.concatenate([[0], ends[:-1]])
        terms = self.factors[features] * values[:, None]
        sums = np.add.reduceat(terms, starts)
        squares = np.add.reduceat((terms**2).sum(1), starts)
        return self.bias + np.add.reduceat(self.weights[features] * values, starts) + 0.5 * ((sums**2).sum(1) - squares)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, epochs: int = 12, batch: int = 64, seed: int = 0) -> FactorisationMachine:
    """Fit by Adam on the logistic loss over (feature numbers, values) rows; with one class or no rows, only the bias speaks."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.5
    machine = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), np.zeros((FEATURES, rank), np.float32))
    if len(np.unique(labels)) < 2:
        return machine
    machine.factors = rng.normal(0, 0.05, (FEATURES, rank)).astype(np.float32)
    table = np.concatenate([machine.weights[:, None], machine.factors], axis=1)
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            features, values = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
            ends = np.cumsum([len(rows[i][0]) for i in part])
            machine.weights, machine.factors = table[:, 0], table[:, 1:]
            error = (_sigmoid(machine.margins(ends, features, values)) - labels[part]) / len(part)
            terms = machine.factors[features] * values[:, None]
            sums = np.add.reduceat(terms, np.concatenate([[0], ends[:-1]]))
            row = np.repeat(np.arange(len(part)), np.diff(np.concatenate([[0], ends])))
            slope = np.concatenate([np.ones((len(row), 1), np.float32), sums[row] - terms], axis=1) * (error[row] * values)[:, None]
            used, place = np.unique(features, return_inverse=True)
            grad = np.stack([np.bincount(place, slope[:, k], len(used)) for k in range(rank + 1)], axis=1) + 1e-5 * table[used]
            step += 1
            first[used] = 0.9 * first[used] + 0.1 * grad
            second[used] = 0.99 * second[used] + 0.01 * grad**2
            table[used] -= 0.02 * (first[used] / (1 - 0.9**step)) / (np.sqrt(second[used] / (1 - 0.99**step)) + 1e-8)
            machine.bias -= 0.05 * float(error.sum())
    machine.weights, machine.factors = table[:, 0].copy(), table[:, 1:].copy()
    return machine


def _featuriser(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, values = [], []
        for ends, f, v in text_features(batch.column(0)):
            features += [x.astype(np.int32).tobytes() for x in np.split(f, ends[:-1])]
            values += [x.tobytes() for x in np.split(v, ends[:-1])]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(features, pa.binary()), pa.array(values, pa.binary())], names=["label", "features", "values"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents, those with the lowest hash of their id.

    Labels that are neither 0 nor 1 are left out.
    """
    ship_package(docs.sparkSession)
    chosen = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    chosen = saved(chosen.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    rows = join_sized(docs.select(id_col, F.col(text_col).alias("text")), chosen, [id_col]).select("text", "label")
    got = rows.mapInArrow(_featuriser, "label int, features binary, values binary").toPandas()
    sparse = [(np.frombuffer(f, np.int32), np.frombuffer(v, np.float32)) for f, v in zip(got["features"], got["values"], strict=True)]
    return fit(sparse, got["label"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, machine: FactorisationMachine, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: the chance, 0 to 1, that a text is of good quality. Null texts count as empty."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        parts = [_sigmoid(model.value.margins(*part)) for part in text_features(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return docs.withColumn(out, scores(F.col(text_col)))
