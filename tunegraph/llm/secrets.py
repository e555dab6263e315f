"""Finding secrets in texts: a wide pattern proposes candidates, a random forest removes the false ones.

A candidate is one of these:

* a run of 16 or more letters, digits and the signs ``_ + / -`` (with the closing
  ``=`` of base64) that holds a digit;
* a key that opens with a known issuer's prefix, with or without a digit;
* a token of parts joined by dots, two of them of 16 or more characters;
* any value, however short and of whatever signs, that is assigned to a name
  such as password, secret, key or token.

That catches secrets of any issuer, and checksums, placeholders, plain words and
long numbers too. The
forest tells them apart by the candidate's length and characters, by how much of
it is made of dictionary words, and by the words beside it and in its path. It
learns from findings that people have labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.spark_tools import saved

_RUN = "[A-Za-z0-9_+/-]"
_DOTTED = rf"(?:{_RUN}{{1,15}}+\.){{0,2}}{_RUN}{{16,}}+(?:\.{_RUN}{{0,15}}+(?=\.)){{0,3}}\.{_RUN}{{16,}}+(?:\.{_RUN}++){{0,3}}"
_ISSUED = (
    r"A(?:KIA|SIA|IDA|ROA|GPA|NPA|NVA|PKA|BIA|CCA)[A-Z2-7]{16}(?![A-Za-z0-9_+/-])"
    rf"|(?:gh[oprsu]_|github_pat_|glpat-|xox[a-z]-|xapp-|[prs]k_(?:live|test)_|sk-|AIza|npm_|hf_|pypi-|dop_v1_|shp[a-z]{{2}}_|ya29\.|hv[brs]\.){_RUN}{{16,}}+={{0,2}}"
)
CANDIDATE = rf"(?<!{_RUN})(?:{_DOTTED}|{_ISSUED}|(?=[A-Za-z_+/-]*+[0-9]){_RUN}{{16,}}+={{0,2}})"

# A name such as password, secret, key or token with what follows up to the value that it is given. A line can't
# hold a line break, so one is put there as a mark, and values are looked for behind the marks.
_GIVEN = (
    r"(?<![\w-])(?=[\w-]*?(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|token|key|credential)s?(?:[_A-Z0-9-]|(?![\w-])))[\w-]++"
    r"[\\\"'\])]{0,3}+[ \t]*+(?:=>|:=|[:=>])[ \t]*+(?:\\?[\"'`])?+"
)
_ASSIGNED = (
    r"(?<=[^\\]\"\n)(?!\")[^\"\\]*+(?:\\(?s:.)[^\"\\]*+)*+(?=\")|(?<=[^\\]'\n)(?!')[^'\\]*+(?:\\(?s:.)[^'\\]*+)*+(?=')"
    r"|(?<=\n)(?![=>])(?:(?!</|&\w{1,40}=|\\[\"'`]|[,;.)\]}]{1,3}(?:\s|$))[^\s\"'`])++"
)
_ANY = f"{_ASSIGNED}|{CANDIDATE}"
# Every text with a candidate has a run of 16 signs, or both a name and an assignment; these are quick to look for.
_LONG_RUN = f"{_RUN}{{16}}"
_NAMED = "(?i)passw|passphrase|passcode|pwd|secret|token|key|credential"
CONTEXT_CHARS = 80
NEIGHBOUR_WORDS = 4

_SHAPE = ["length", "runs", "distinct", "repeated", "digits", "capitals", "signs", "hexadecimal", "known"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text, one row each.

    Returns the id, ``path``, ``line`` and ``nth`` (the candidate's number in
    that line; both count from 1), ``before``, ``secret`` and ``after``, where
    the contexts are the up to 80 characters on its line to the next candidate.
    Null and empty texts have none, a null path is empty, and repeated rows give
    repeated findings. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    likely = F.col("text").rlike(_LONG_RUN) | (F.col("text").rlike("[:=>]") & F.col("text").rlike(_NAMED))
    lines = texts.where(likely & F.col("text").rlike(f"{_GIVEN}|{CANDIDATE}")).select("id", "path", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    marked = lines.withColumn("text", F.regexp_replace("text", _GIVEN, "$0\n"))
    around = F.split("text", _ANY)
    found = F.arrays_zip(
        around.alias("before"), F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)).alias("secret"), F.slice(around, F.lit(2), F.size(around)).alias("after"))
    each = marked.where(F.col("text").rlike(_ANY)).select("id", "path", "line", F.posexplode(found).alias("nth", "found")).where("found.secret is not null")
    plain = lambda part: F.translate(f"found.{part}", "\n", "")
    return each.select(
        F.col("id").alias(id_col), "path", (F.col("line") + 1).alias("line"), (F.col("nth") + 1).alias("nth"),
        F.right(plain("before"), F.lit(CONTEXT_CHARS)).alias("before"), plain("secret").alias("secret"), F.left(plain("after"), F.lit(CONTEXT_CHARS)).alias("after"))


def _words(column: str, kind: str) -> Column:
    """The words of a column, marked with where they stand."""
    return F.transform(F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}+"), F.lit(0)), lambda w: F.concat(F.lit(kind + " "), w))


def _letters(words: str) -> Column:
    return F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w))


def _described(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the shape of each candidate and the words around it."""
    size = F.length("secret")
    share = lambda pattern: F.regexp_count("secret", F.lit(pattern)) / size
    before, after = _words("before", "before"), _words("after", "after")
    parts = F.transform(F.regexp_extract_all("secret", F.lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), F.lit(0)), F.lower)
    shaped = candidates.withColumns({
        "length": size.cast("double"),
        "runs": share("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        "distinct": F.size(F.array_distinct(F.split("secret", ""))) / F.least(size, F.lit(64)),
        "repeated": share(r"(.)(?=\1)"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "signs": share("[^A-Za-z0-9]"),
        "hexadecimal": F.col("secret").rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "parts": parts,
        "words": F.concat(F.array(F.lit("candidate")), F.slice(F.reverse(before), 1, NEIGHBOUR_WORDS), F.slice(after, 1, 1), _words("path", "path")),
    })
    other = StopWordsRemover(inputCol="parts", outputCol="unknown", stopWords=[*dictionary, ""], caseSensitive=True).transform(shaped)
    return other.withColumn("known", (_letters("parts") - _letters("unknown")) / size)


@dataclass
class SecretModel:
    """A fitted forest, the words it knows, and the share of true findings among those it learned from."""

    forest: PipelineModel | None
    dictionary: list[str]
    true_share: float


def learn_secrets(findings: DataFrame, dictionary: list[str], sample_rows: int = 10_000, trees: int = 40, depth: int = 10, label_col: str = "label") -> SecretModel:
    """Fit a forest on labelled candidates: the columns of ``find_candidates`` and a label, 1 for a true secret, else 0.

    Fits on about ``sample_rows`` of them, chosen by a hash of the candidate and
    its context. ``dictionary`` holds lower-case words. Other labels are left
    out; unless both labels occur, there is no forest and every candidate scores
    the (smoothed) share of true ones.
    """
    path = F.coalesce("path", F.lit("")).alias("path")
    rows = saved(findings.select(path, "before", "secret", "after", F.col(label_col).cast("double").alias("label")).where("label in (0, 1) and secret <> ''").fillna("", ["before", "after"]))
    total, true = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    true_share = (true + 0.5) / (total + 1)
    if true in (0, total):
        return SecretModel(None, dictionary, true_share)
    chosen = rows.where(F.pmod(F.xxhash64("path", "before", "secret", "after"), F.lit(total)) < sample_rows)
    stages = [
        CountVectorizer(inputCol="words", outputCol="neighbours", vocabSize=200, minDF=0.002, binary=True),
        VectorAssembler(inputCols=[*_SHAPE, "neighbours"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7),
    ]
    return SecretModel(Pipeline(stages=stages).fit(saved(_described(chosen, dictionary).select("words", *_SHAPE, "label"))), dictionary, true_share)


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the chance that a candidate is a true secret, to the rows of ``find_candidates``."""
    if model.forest is None:
        return candidates.withColumn("score", F.lit(model.true_share))
    scored = model.forest.transform(_described(candidates, model.dictionary))
    return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, model: SecretModel, least_score: float = 0.5, **columns: str) -> DataFrame:
    """The candidates of all texts that the forest takes for true secrets, with their ``score``."""
    return score_candidates(find_candidates(docs, **columns), model).where(F.col("score") >= least_score)
