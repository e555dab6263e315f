"""Token ids as directly addressable codes in Parquet files.

An id is cut into bytes. The lowest bytes of all ids of a segment form level 0; a
bitmap says which ids go on, and their next bytes form level 1, and so on. A rank
directory counts the bitmap's ones before every 512th bit, so the place of an id
in the next level, and with it any single id, is found without decoding others.

A row of the files is a segment of whole documents. Its levels are stored as
they are, without compression, and its ``start`` columns say which ids of the
corpus it holds (Brisaboa, Ladra and Navarro, 2013).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.config import ship_package
from tunegraph.llm.spark_tools import join_sized, saved
from tunegraph.llm.words import find_words, text_slices, word_bytes

SEGMENT_IDS = 500_000
RANK_BITS = 512
# Words whose ids a task remembers; beyond this it starts afresh.
KNOWN_WORDS = 600_000

_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint32)
_SEGMENT = "part int, segment int, start_in_part long, doc_ids array<long>, lengths array<long>, levels array<binary>, bitmaps array<binary>, ranks array<binary>"


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Cut ids into byte levels, with a continuation bitmap and a rank directory for each."""
    levels, bitmaps, ranks, rest = [], [], [], ids.astype(np.uint32)
    while len(rest) or not levels:
        levels.append((rest & np.uint32(255)).astype(np.uint8).tobytes())
        rest = rest >> np.uint32(8)
        bits = np.packbits(rest > 0, bitorder="little")
        bitmaps.append(bits.tobytes())
        ones = np.concatenate([[0], np.cumsum(_ONES[bits], dtype=np.uint32)])
        ranks.append(ones[:-1:RANK_BITS // 8].astype("<u4").tobytes())
        rest = rest[rest > 0]
    return levels, bitmaps, ranks


def decode_levels(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a segment, as little-endian 32-bit integers."""
    ids, places = np.zeros(len(levels[0]), dtype="<u4"), None
    for k, (level, bitmap) in enumerate(zip(levels, bitmaps, strict=True)):
        part = np.frombuffer(level, np.uint8)
        places = np.arange(len(part)) if places is None else places
        ids[places] |= part.astype(np.uint32) << np.uint32(8 * k)
        places = places[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(part), bitorder="little").astype(bool)]
    return ids


def id_at(place: int, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]) -> int:
    """The id at one place of a segment, read through the rank directories alone."""
    value = 0
    for k, level in enumerate(levels):
        value |= level[place] << (8 * k)
        byte, bit = divmod(place, 8)
        if not bitmaps[k][byte] >> bit & 1:
            break
        block = place // RANK_BITS
        before = bitmaps[k][block * RANK_BITS // 8:byte]
        place = int.from_bytes(ranks[k][4 * block:4 * block + 4], "little") + int(_ONES[list(before)].sum()) + (bitmaps[k][byte] & ((1 << bit) - 1)).bit_count()
    return value


# Marks that end a word for any tokenizer that splits letters from punctuation.
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b"!\"#$%&()*+,-./:;<=>?@[]^_{|}~")] = True
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _ends_before_marks(text: np.ndarray) -> np.ndarray:
    """Places where a mark follows an ASCII letter or a Latin letter with an accent."""
    marks = np.flatnonzero(_MARKS[text])
    marks = marks[marks > 1]
    last, lead = text[marks - 1], text[marks - 2]
    return marks[_LETTERS[last] | ((lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))]


def _lowered(text: np.ndarray) -> np.ndarray:
    """A-Z in lower case, so that fewer words have to be encoded.

    A capital before a character beyond ASCII stays: a combining mark may follow,
    and the tokenizer joins it with the letter before it changes the case.
    """
    capital = (text >= ord("A")) & (text <= ord("Z"))
    capital[:-1] &= text[1:] < 0x80
    return text + capital.astype(np.uint8) * np.uint8(32)


class _WordEncoder:
    """Token ids of texts, word by word, with the ids of words met before kept."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the parallel unit
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: list[int], words: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64))])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        for first, last, text, offsets in text_slices(column):
            plain = b"<|" not in text.tobytes()  # else a special token may be there: it keeps its case and marks
            found = find_words(_lowered(text) if plain else text, offsets, lower=False, cuts=_ends_before_marks(text) if plain else None)
            keys, one, place = np.unique(found.hashes(), return_index=True, return_inverse=True)
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            listed = keys.tolist()
            new = [i for i, k in enumerate(listed) if k not in self.known]
            self._learn([listed[i] for i in new], [w.decode() for w in word_bytes(found, one[new]).to_pylist()])
            word = np.fromiter(map(self.known.__getitem__, listed), np.int64, len(listed))[place]
            sizes = self.ends[word + 1] - self.ends[word]
            until = np.concatenate([[0], np.cumsum(sizes)])
            flat = self.ids[np.arange(until[-1]) + np.repeat(self.ends[word] - until[:-1], sizes)]
            for i in range(last - first):
                yield flat[until[found.rows[i]]:until[found.rows[i + 1]]]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return _WordEncoder(tokenizer)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, order_by: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids to a new folder ``path``.

    ``tokenizer_file`` is a tokenizers JSON file, read on the driver, whose
    tokenizer drops white space (words are then encoded apart, each once). Texts
    follow in the order of ``order_by``, by default the integer id; texts with
    equal ones each have a place of their own, in no fixed order. A null or
    empty text has the end alone; an empty table gives files without segments.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment, start = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0, 0
        ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "start_in_part": start, "doc_ids": ids, "lengths": [len(t) for t in texts]}
            row |= dict(zip(("levels", "bitmaps", "ranks"), encode_levels(np.concatenate(texts)), strict=True))
            many = pa.list_(pa.binary())
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start_in_part", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", many), ("bitmaps", many), ("ranks", many)]))

        for batch in batches:
            for doc, tokens in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids.append(doc)
                texts.append(np.append(tokens, np.uint32(end_id)))
                held += len(tokens) + 1
                if held >= SEGMENT_IDS:
                    yield packed()
                    segment, start, held, ids, texts = segment + 1, start + held, 0, [], []
        if texts:
            yield packed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), (F.col(id_col) if order_by is None else order_by).alias("at"))
    rows = rows.repartitionByRange("at").sortWithinPartitions("at").select("id", "text")
    rows.mapInArrow(encode, _SEGMENT).write.option("compression", "none").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token folder with ``start``: how many ids of the corpus come before each."""
    segments = spark.read.schema(_SEGMENT).parquet(path)
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    return join_sized(segments, parts, ["part"]).withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode a token folder: per document its id, ``start``, ``n_tokens`` (with the end) and ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, lengths, levels, bitmaps in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                ends = np.cumsum([0, *lengths])
                data = memoryview(decode_levels(levels, bitmaps).tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + ends[:-1], pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])

    rows = read_segments(spark, path).select("start", "doc_ids", "lengths", "levels", "bitmaps").mapInArrow(decode, "id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumnRenamed("id", id_col)
