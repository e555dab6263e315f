"""Language identification in two steps: the family first, then pairwise linear machines inside it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.words import text_slices

# Families of ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "ne"),
}
BUCKETS = 1 << 12
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Bytes of letters: ASCII letters and all parts of longer characters; others become a space.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _trigrams(text: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that start at each place, lower-cased, with all but letters as spaces."""
    low = _LOWER[text]
    accented = np.flatnonzero((low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E) & (low[1:] != 0x97)) + 1
    low[accented] += 0x20  # Latin capitals with accents
    low[~_LETTER[low]] = 0x20
    wide = np.concatenate([low, [0x20, 0x20]]).astype(np.uint32)
    h = (wide[:-2] << np.uint32(16)) + (wide[1:-1] << np.uint32(8)) + wide[2:]
    return ((h * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)


def _histograms(column: pa.Array) -> Iterator[np.ndarray]:
    for first, last, text, offsets in text_slices(column):
        grams = _trigrams(text)
        for i in range(last - first):
            part = grams[offsets[i]:offsets[i + 1]]
            yield (np.bincount(part, minlength=BUCKETS) / max(1, len(part))).astype(np.float32)


def linear_machine(rows: np.ndarray, positive: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, classes weighted alike); the last weight is the bias."""
    x = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    w, ahead, scale = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 2 * float((weight * (x**2).sum(1)).sum()) + penalty
    for t in range(rounds):  # accelerated gradient steps
        slack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead + ((2 * weight * slack * y) @ x - penalty * ahead) / scale
        ahead, w = after + t / (t + 3) * (after - w), after
    return w


class LanguageModel:
    """Weights of one machine per family against the rest, and one per pair of languages in a family."""

    def __init__(self, rows: np.ndarray, langs: np.ndarray):
        family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
        self.families: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            self.families.setdefault(family_of.get(lang, lang), []).append(lang)
        own = np.array([family_of.get(lang, lang) for lang in langs])
        self.spread = rows.std(0) + 1e-4 if len(rows) else np.ones(BUCKETS, np.float32)
        scaled = rows / self.spread / np.sqrt(BUCKETS)
        self.machines: list[np.ndarray] = []
        self.family_rows = {f: self._add(scaled, own == f) for f in self.families} if len(self.families) > 1 else {}
        self.pair_rows = {}
        for members in self.families.values():
            for a, b in combinations(members, 2):
                both = (langs == a) | (langs == b)
                self.pair_rows[a, b] = self._add(scaled[both], langs[both] == a)
        weights = np.stack(self.machines, axis=1) if self.machines else np.zeros((BUCKETS + 1, 0))
        self.bias, self.table = weights[-1], weights[:-1] / self.spread[:, None] / np.sqrt(BUCKETS)

    def _add(self, rows: np.ndarray, positive: np.ndarray) -> int:
        self.machines.append(linear_machine(rows, positive))
        return len(self.machines) - 1

    def predict(self, margins: np.ndarray) -> tuple[str, float]:
        """The language and a score from 0 to 1: how clearly the closest of its decisions was won."""
        if not self.families:
            return UNKNOWN, 0.0
        family = max(self.families, key=lambda f: margins[self.family_rows[f]]) if self.family_rows else next(iter(self.families))
        least = margins[self.family_rows[family]] if self.family_rows else 1.0
        members = self.families[family]
        wins = {lang: [] for lang in members}
        for (a, b), k in self.pair_rows.items():
            if a in wins:
                wins[a if margins[k] >= 0 else b].append(abs(margins[k]))
        lang = max(members, key=lambda m: (len(wins[m]), sum(wins[m])))
        return lang, float(1 / (1 + np.exp(-2 * min([least, *wins[lang]]))))

    def classify(self, column: pa.Array) -> Iterator[tuple[str, float]]:
        texts = column.fill_null("")
        row = 0
        for first, last, text, offsets in text_slices(column):
            grams, sizes = _trigrams(text), np.maximum(np.diff(offsets), 1)
            margins = np.empty((last - first, len(self.machines)))
            for k in range(len(self.machines)):
                sums = np.concatenate([[0], np.cumsum(self.table[grams, k])])
                margins[:, k] = np.diff(sums[offsets]) / sizes + self.bias[k]
            ascii_letters = np.concatenate([[0], np.cumsum((_LOWER[text] >= ord("a")) & (_LOWER[text] <= ord("z")))])
            plain = np.diff(ascii_letters[offsets]) > 0
            for i in range(last - first):
                letters = plain[i] or any(map(str.isalpha, texts[row].as_py()))
                yield self.predict(margins[i]) if letters else (UNKNOWN, 0.0)
                row += 1


def learn_languages(docs: DataFrame, rows_per_language: int = 700, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``rows_per_language`` documents of each language, picked by a hash of the id.

    Rows without text or language teach nothing.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, BUCKETS), np.float32), np.array([], dtype=object))
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n))])[F.col(lang_col)]
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < rate * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [h.tobytes() for h in _histograms(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(grams, pa.binary())], names=["lang", "grams"])

    got = chosen.select(text_col, lang_col).mapInArrow(count, "lang string, grams binary").toPandas()
    rows = np.stack([np.frombuffer(g, np.float32) for g in got["grams"]]) if len(got) else np.zeros((0, BUCKETS), np.float32)
    return LanguageModel(rows, got["lang"].to_numpy(dtype=object))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``language`` (struct of ``lang_pred`` and ``score`` from 0 to 1) for every whole text.

    A null text or one without a letter gets ``und`` and a score of 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def language(column: pa.Array) -> pa.Array:
        found = list(shared.value.classify(column))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["lang_pred", "score"])

    return docs.withColumn("language", language(F.col(text_col)))
