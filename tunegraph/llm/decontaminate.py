"""Finding short test items inside documents of any length by MinHash and exact containment.

A text is taken as lower-case words of letters and digits and its runs of five;
in scripts without spaces, such as Chinese and Thai, each letter is a word. An
item of fewer than five words is one run, looked for among runs of its length.
Items are partitioned by size: of an item with n shingles, the lowest
n - ceil(0.8 * n) + 1 hashes are its signature. A document that contains 80
percent of the item misses fewer shingles than that, so it has at least one of
the signature, however long it is; no true pair is lost. The pairs found so are
then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.spark_tools import all_columns, free_name, join_sized, row_hash, saved


# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = r"[\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"


def _words(text: str) -> Column:
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $0 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("words")


def _runs(words: int, of) -> Column:
    """``of`` each run of ``words`` neighbours in the column ``words``; none if there are fewer."""
    w = F.col("words")
    last = F.size(w) - words
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: of(*[w[i + k] for k in range(words)]))).otherwise(F.array())


def find_leaks(
    docs: DataFrame, items: DataFrame, words: int = 5, share: int = 80,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a test item of which it holds ``share`` percent or more of the distinct shingles.

    Returns the document's id, the item's id, ``item_shingles`` and ``shared``.
    An item with fewer words than a shingle has one shingle of all of them. Null
    and empty texts match nothing. Repeated items each give their own pairs if their ids differ.
    Document ids must be unique; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = lambda *w: F.concat_ws(" ", *w)
    size = F.size("words")
    shingles = F.when(size >= words, F.array_distinct(_runs(words, joined))).when(size > 0, F.array(F.concat_ws(" ", "words"))).otherwise(F.array())
    tests = items.select(F.col(item_col).alias("item"), _words(item_text_col)).select("item", F.least(size, F.lit(words)).alias("length"), shingles.alias("shingles"))
    tests = saved(tests.where("size(shingles) > 0").dropDuplicates())
    lengths = sorted(r.length for r in tests.select("length").distinct().collect()) or [words]
    runs = lambda of: F.concat(*[_runs(n, of) for n in lengths])
    hashes = F.transform("shingles", lambda s: F.xxhash64(F.split(s, " ")))
    least = F.expr(f"cast(size(shingles) - ceil(size(shingles) * {share} / 100) + 1 as int)")
    signature = saved(tests.select("item", F.explode(F.slice(F.array_sort(hashes), 1, least)).alias("hash")).distinct())

    seen = texts.select("id", _words("text")).select("id", F.explode(runs(F.xxhash64)).alias("hash"))
    pairs = saved(join_sized(seen, signature, ["hash"]).select("id", "item").distinct())
    held = join_sized(texts, saved(pairs.select("id").distinct()), ["id"]).select("id", _words("text")).select("id", F.array_distinct(runs(joined)).alias("held"))
    both = held.join(pairs, "id").join(tests, "item").select("id", "item", F.size("shingles").alias("item_shingles"), F.size(F.array_intersect("shingles", "held")).alias("shared"))
    return both.where(F.col("shared") * 100 >= F.col("item_shingles") * share).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "item_shingles", "shared")


def without_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that hold no test item; their ids may be null or repeated."""
    row = free_name(docs, "row")
    rows = docs.withColumn(row, row_hash(docs))
    leaked = saved(find_leaks(rows, items, id_col=row, **options).select(row).distinct())
    return join_sized(rows, leaked, [row], "left_anti").select(*all_columns(docs))
