"""Language-model scores that sum over all ways to cut words into the pieces of a known vocabulary.

A word's probability under the pieces is the sum, over every segmentation, of
the product of its pieces' probabilities, computed by a forward recursion in log
space. Piece probabilities start from the vocabulary's own order and are fitted
to the counts of all training words by expectation maximisation. A text goes on
with another word or ends, with the share that ends have among training tokens,
so its probability is the product of these choices and of its words' sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.spark_tools import saved
from tunegraph.llm.words import _BYTE_CODES, _STEP, _STEP_BACK, _powers, find_words, mix, text_slices, word_bytes

# Words up to this long are scored side by side, grouped by length; longer ones position by position.
SHORT_BYTES = 48
# Positions of long words whose pieces are looked up at a time.
STRETCH_BYTES = 20_000
# The most frequent training words, at most this many, are sent to every task; the others are joined.
FREQUENT_WORDS = 200_000

_FORWARD = np.array([pow(_STEP, i, 2**64) for i in range(SHORT_BYTES + 2)], dtype=np.uint64)
_BACK = np.array([pow(_STEP_BACK, i, 2**64) for i in range(SHORT_BYTES + 2)], dtype=np.uint64)


class Pieces:
    """A vocabulary of byte strings with log probabilities; a space opens the first piece of a word."""

    def __init__(self, pieces: list[bytes]):
        pieces = list(dict.fromkeys([*(p for p in pieces if p), *(bytes([b]) for b in range(256))]))
        keys = np.array([self._key(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.longest = keys[order], max(map(len, pieces))
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.keys >> np.uint64(42)] = True
        rank = 1.0 / (np.arange(len(pieces)) + 10.0)  # vocabularies list frequent pieces first
        self.logs = np.log(rank / rank.sum())[order]

    @staticmethod
    def _key(piece: bytes) -> int:
        codes = _BYTE_CODES[np.frombuffer(piece, np.uint8)]
        return int(mix(np.array([(codes * _powers(_STEP, len(codes))).sum(dtype=np.uint64) + np.uint64(len(codes))]))[0])

    def fitted(self, counts: np.ndarray) -> None:
        """Set the probabilities from expected counts; half a count for each piece keeps all of them possible."""
        self.logs = np.log((counts + 0.5) / (counts.sum() + 0.5 * len(counts)))

    def marginals(self, words: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word over all segmentations; with weights, the expected uses of each piece."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8) if words.buffers()[2] is not None else np.zeros(0, np.uint8)
        sizes = np.diff(offsets)
        total, used = np.zeros(len(words)), np.zeros(len(self.logs))
        for size in np.unique(sizes[sizes <= SHORT_BYTES]):
            same = np.flatnonzero(sizes == size)
            for part in np.array_split(same, max(1, len(same) // 20_000)):
                text = np.full((size + 1, len(part)), 0x20, dtype=np.uint8)
                text[1:] = data[offsets[part] + np.arange(size)[:, None]]
                total[part], expected = self._lattice(text, None if weights is None else weights[part])
                if expected is not None:
                    used += expected
        long = np.flatnonzero(sizes > SHORT_BYTES)
        for part in np.split(long, np.flatnonzero(np.diff(np.cumsum(sizes[long]) // 1_000_000)) + 1) if len(long) else []:
            text = np.concatenate([x for i in part for x in (np.array([0x20], np.uint8), data[offsets[i]:offsets[i + 1]])])
            total[part], expected = self._chain(text, np.cumsum([0, *(sizes[part] + 1)]), None if weights is None else weights[part])
            if expected is not None:
                used += expected
        return total, used

    def _arcs(self, text: np.ndarray, word: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of each piece that ends after ``first`` and up to ``last``, inside one word, by end."""
        low = max(0, first + 1 - self.longest)
        size = last - low
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[text[low:last]] * _powers(_STEP, size), out=sums[1:])
        back, found = _powers(_STEP_BACK, size), []
        for length in range(1, min(self.longest, size) + 1):
            start = np.arange(max(0, first + 1 - low - length), size - length + 1)
            start = start[word[low + start] == word[low + start + length - 1]]
            key = mix((sums[start + length] - sums[start]) * back[start] + np.uint64(length))
            at = np.flatnonzero(self.seen[key >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
            good = self.keys[place] == key[at]
            found.append((low + start[at[good]], low + start[at[good]] + length, place[good]))
        start, end, place = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], place[order]

    def _chain(self, text: np.ndarray, bounds: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
        """Score words of any length that stand end to end in ``text``.

        No piece crosses a bound, so the sum up to a bound is the product of the words before it.
        """
        size = len(text)
        word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        ahead = np.zeros(size + 1)
        stretches = [(first, min(size, first + STRETCH_BYTES), max(0, first + 1 - self.longest)) for first in range(0, size, STRETCH_BYTES)]
        for first, last, low in stretches:
            start, end, place = self._arcs(text, word, first, last)
            recent, starts, logs, at = ahead[low:first + 1].tolist(), (start - low).tolist(), self.logs[place].tolist(), 0
            for stop in np.searchsorted(end, np.arange(first + 1, last + 1), side="right").tolist():
                terms = [recent[i] + x for i, x in zip(starts[at:stop], logs[at:stop], strict=True)]
                most, at = max(terms), stop
                recent.append(most + math.log(sum([math.exp(t - most) for t in terms])))
            ahead[first + 1:last + 1] = recent[first + 1 - low:]
        if weights is None:
            return np.diff(ahead[bounds]), None
        back, used = np.full(size + 1, -np.inf), np.zeros(len(self.logs))
        back[size] = 0
        for first, last, low in reversed(stretches):
            start, end, place = self._arcs(text, word, first, last)
            later = back[low:last + 1].tolist()
            for i, j, x in zip((start - low).tolist()[::-1], (end - low).tolist()[::-1], self.logs[place].tolist()[::-1], strict=True):
                less, more = sorted((later[i], later[j] + x))
                later[i] = more + math.log1p(math.exp(less - more)) if more > -math.inf else more
            back[low:last + 1] = later
            used += np.bincount(place, np.exp(ahead[start] + self.logs[place] + back[end] - ahead[size]) * weights[word[start]], len(used))
        return np.diff(ahead[bounds]), used

    def _lattice(self, text: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
        size, n = text.shape
        sums = np.zeros((size + 1, n), dtype=np.uint64)
        np.cumsum(_BYTE_CODES[text] * _FORWARD[:size, None], axis=0, out=sums[1:])
        ahead = np.full((size + 1, n), -np.inf)
        ahead[0] = 0
        arcs = []
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                key = mix((sums[end] - sums[start]) * _BACK[start] + np.uint64(end - start))
                at = np.flatnonzero(self.seen[key >> np.uint64(42)])
                place = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
                good = self.keys[place] == key[at]
                at, place = at[good], place[good]
                ahead[end, at] = np.logaddexp(ahead[end, at], ahead[start, at] + self.logs[place])
                if weights is not None and len(at):
                    arcs.append((start, end, at, place))
        if weights is None:
            return ahead[size], None
        back, used = np.full((size + 1, n), -np.inf), np.zeros(len(self.logs))
        back[size] = 0
        for start, end, at, place in sorted(arcs, key=lambda arc: -arc[1]):
            step = back[end, at] + self.logs[place]
            back[start, at] = np.logaddexp(back[start, at], step)
            used += np.bincount(place, np.exp(ahead[start, at] + step - ahead[size, at]) * weights[at], len(used))
        return ahead[size], used


def sentencepiece_vocabulary(model_file: str) -> list[bytes]:
    """The pieces of a sentencepiece model as bytes, its word mark as a space, in the model's order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: -model.get_score(i))
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in ids]
    return [p.encode() for p in pieces if " " not in p[1:]]


def _distinct(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    for _, _, text, offsets in text_slices(column):
        found = find_words(text, offsets)
        keys, first, counts = np.unique(found.hashes(), return_index=True, return_counts=True)
        yield keys, counts, word_bytes(found, first)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = list(_distinct(batch.column(0)))
        if parts:
            keys, first, place = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
            counts = np.bincount(place, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)
            words = pa.concat_arrays([p[2] for p in parts]).take(pa.array(first))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words, pa.array(counts)], names=["key", "word", "c"])


def _expect(pieces: Pieces):
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(pieces.logs))
        for batch in batches:
            used += pieces.marginals(batch.column(0), batch.column(1).to_numpy().astype(np.float64))[1]
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], names=["piece", "uses"])

    return expect


def score_texts(docs: DataFrame, training: DataFrame, vocabulary: list[bytes], rounds: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from all texts of ``training``.

    Tokens are a text's words (A-Z lower-cased) and one end; a null text has the
    end alone. Returns per row of ``docs``: the id, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (sum of log10 of
    (c + 0.5) / (N + 0.5 * (V + 1)) with V kinds of training tokens) and
    ``score`` (log10 probability under the model). Ids must be unique integers;
    other columns are not read; empty tables are allowed on both sides.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = training.select(F.col(text_col).alias("text"))
    words = saved(texts.mapInArrow(_count_words, "key long, word binary, c long").groupBy("key").agg(F.first("word").alias("word"), F.sum("c").alias("c")))
    ends = training.count()
    kinds, tokens = words.agg(F.count("key"), F.coalesce(F.sum("c"), F.lit(0))).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)

    pieces = Pieces(vocabulary)
    for _ in range(rounds if ends else 0):
        uses = words.select("word", "c").mapInArrow(_expect(pieces), "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        pieces.fitted(np.bincount(uses["piece"], uses["uses"], len(pieces.logs)))

    by_count = words.groupBy("c").count().orderBy(F.desc("c")).toPandas()
    fits = by_count["c"][by_count["count"].cumsum() <= FREQUENT_WORDS]
    least = int(fits.min()) if len(fits) else 2**62
    frequent = words.where(F.col("c") >= least).select("key", "word", "c").toPandas().sort_values("key")
    ending = (ends + 0.5) / (tokens + 1)
    go_on = math.log1p(-ending)
    by_pieces = pieces.marginals(pa.array(frequent["word"], pa.binary()))[0]
    known = frequent["key"].to_numpy(np.int64), frequent["c"].to_numpy(np.float64), (by_pieces + go_on) / math.log(10)
    base_of = tokens + 0.5 * (kinds + 1)
    shared = spark.sparkContext.broadcast((pieces, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text for its end and frequent words, and a row per text and other word."""
        pieces, (keys, counts, by_lattice) = shared.value
        logs = by_lattice, np.log10((counts + 0.5) / base_of)
        for batch in batches:
            ids, rare = batch.column(0).to_numpy(), []
            for first, last, text, offsets in text_slices(batch.column(1)):
                n = last - first
                found = find_words(text, offsets)
                h = found.hashes().view(np.int64)
                row = np.repeat(np.arange(n), np.diff(found.rows))
                place = np.minimum(np.searchsorted(keys, h), max(0, len(keys) - 1))
                hit = keys[place] == h if len(keys) else np.zeros(len(h), dtype=bool)
                sums = [np.bincount(row[hit], values[place[hit]], n).astype(np.float64) for values in logs]
                hits = np.bincount(row[hit], minlength=n).astype(np.int64)
                none = pa.nulls(n, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(ids[first:last]), none, pa.array(hits), pa.array(sums[0]), pa.array(sums[1])], names=["id", "key", "n", "x", "y"])
                other = np.flatnonzero(~hit)
                kinds_here, one, place = np.unique(h[other], return_index=True, return_inverse=True)
                pairs, n_pair = np.unique(row[other] * max(1, len(kinds_here)) + place, return_counts=True)
                rare.append((ids[first:last][pairs // max(1, len(kinds_here))], kinds_here, pairs % max(1, len(kinds_here)), n_pair, word_bytes(found, other[one])))
            if not rare:
                continue
            keys_here, one = np.unique(np.concatenate([r[1] for r in rare]), return_index=True)
            by_pieces = pieces.marginals(pa.concat_arrays([r[4] for r in rare]).take(pa.array(one)))[0]
            for own, kinds_here, place, n_pair, _ in rare:
                logs_here = (by_pieces[np.searchsorted(keys_here, kinds_here)] + go_on) / math.log(10)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(kinds_here[place]), pa.array(n_pair.astype(np.int64)), pa.array(logs_here[place]), pa.array(np.zeros(len(own)))], names=["id", "key", "n", "x", "y"])

    rows = saved(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(score, "id long, key long, n long, x double, y double"))
    frequent_part = rows.where("key is null").selectExpr("id", "n", "n as known", "x as score", "y as base")
    c = F.coalesce("c", F.lit(0))
    rare_part = rows.where("key is not null").join(words.where(F.col("c") < least).select("key", "c"), "key", "left").select(
        "id", "n", F.when(c > 0, F.col("n")).otherwise(0).alias("known"),
        (F.col("n") * F.col("x")).alias("score"),
        (F.col("n") * F.log10((c + 0.5) / base_of)).alias("base"))
    end_score, end_base = math.log10(ending), float(np.log10((ends + 0.5) / base_of))
    return frequent_part.union(rare_part).groupBy("id").agg(*[F.sum(x).alias(x) for x in ("n", "known", "score", "base")]).select(
        F.col("id").alias(id_col), (F.col("n") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + end_base).alias("base_score"), (F.col("score") + end_score).alias("score"))
