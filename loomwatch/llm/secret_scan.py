"""Find secrets in texts, with a random forest that removes false findings.

Two kinds of text are candidates: unbroken runs of 16 or more letters, digits
and base64 marks that hold a digit or change from small to capital letters, and
whatever of eight or more characters is assigned to a name such as ``password``
or ``api_key``.  Commit hashes, card numbers and generated names look the same,
so a forest trained on labelled findings judges each by its length, its changes
between kinds of characters, how much of it the corpus's own common words
explain, the document's path and the neighbouring words.

Everything runs inside the JVM: candidates and features are SQL expressions,
and the forest is Spark's own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words before a secret, and before harmless codes that resemble one.
SECRET_WORDS = "token|secret|passw|pwd|api.?key|auth|credential|private|bearer|access"
CODE_WORDS = "commit|sha|md5|hash|checksum|digest|revision|uuid|order|invoice|card|account|phone|isbn|etag"

#: Stands where a value begins that is assigned to a name with a secret word.
_MARK = "\u0001"
_ASSIGNED = rf"(?i)((?:{SECRET_WORDS})[A-Za-z0-9_-]{{0,40}}[\"'`]?[=:])"
_VALUE = rf"(?<={_MARK}[\"'`]{{0,1}})[^\x00-\x20\"'`,;&<>(){{}}\[\]]{{8,}}"
_RUN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|[A-Za-z+/_-]*[a-z][A-Z])"
    r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
)
RUN = f"{_VALUE}|{_RUN}"
_SPACES = r"[\x20\x09-\x0D]+"

#: Words that placeholders are made of, beside the common words of the corpus.
PLACEHOLDERS = ["changeme", "default", "demo", "dummy", "example", "fake", "insert", "placeholder", "sample", "test", "your"]
#: How many of the corpus's most frequent words count as its dictionary.
DICTIONARY = 500
#: Parts of paths that hold examples rather than live settings.
EXAMPLE_PATHS = "test|example|sample|mock|fixture|doc"


def dictionary(docs: DataFrame, text_column: str = "text", size: int = DICTIONARY) -> list[str]:
    """The ``size`` most frequent words of four letters or more in all texts, and usual placeholders."""
    words = F.regexp_extract_all(F.lower(F.col(text_column).cast("string")), F.lit(r"\b[a-z]{4,}\b"), F.lit(0))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    common = [r.word for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]
    return sorted({*PLACEHOLDERS, *common}, key=lambda w: (-len(w), w))


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = None) -> DataFrame:
    """One row per candidate: ``doc_id``, ``word`` (its number in the text), ``candidate``,
    ``path``, ``before`` (up to three words) and ``after`` (one word).

    Null texts and empty tables have no candidates; other columns are ignored,
    and repeated rows give theirs each.  A word with several runs has a row for
    each, and what stands between two runs is the text after the one and before
    the other.
    """
    path = F.col(path_column).cast("string") if path_column else F.lit(None).cast("string")
    text = F.translate(F.col(text_column).cast("string"), _MARK, " ")
    docs = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), path.alias("path"))
    # An assignment may have blanks around its sign; the value is then a word of its own.
    spaced = rf"(?i)(?:{SECRET_WORDS})[A-Za-z0-9_-]{{0,40}}[\"'`]?[\x20\x09-\x0D]*[=:]"
    docs = docs.filter(F.col("text").rlike(_RUN) | F.col("text").rlike(spaced))
    docs = docs.select("doc_id", "path", F.split("text", _SPACES).alias("words"))

    def word(i: Column, back: int = 0) -> Column:
        return F.coalesce(F.get("words", i - back), F.lit(""))

    def marked(i: Column) -> Column:
        last = F.right(word(i, 1), F.lit(1))
        follows = last.isin("=", ":") & F.concat(word(i, 2), word(i, 1)).rlike(_ASSIGNED + "$")
        inside = F.regexp_replace(word(i), _ASSIGNED, "$1" + _MARK)
        return F.concat(F.when(follows, _MARK).otherwise(""), inside)

    places = F.sequence(F.lit(0), F.size("words") - 1)
    docs = docs.withColumn("word", F.explode(F.filter(places, lambda i: marked(i).rlike(RUN))))
    ahead = F.concat_ws(" ", *[F.get("words", F.col("word") - k) for k in (3, 2, 1)], F.lit(""))
    ahead = F.when(F.col("word") > 0, ahead).otherwise("")
    docs = docs.select("doc_id", "word", "path", ahead.alias("ahead"), word(F.col("word") + 1).alias("follows"), marked(F.col("word")).alias("text"))
    docs = docs.withColumns({"runs": F.regexp_extract_all("text", F.lit(RUN), F.lit(0)), "between": F.split("text", RUN, -1)})
    n = F.size("runs")
    between = F.transform("between", lambda x: F.replace(x, F.lit(_MARK), F.lit("")))
    around = F.arrays_zip("runs", F.slice(between, 1, n).alias("before"), F.slice(between, 2, n - 1).alias("after"))
    docs = docs.select("doc_id", "word", "path", "ahead", "follows", F.posexplode(around).alias("k", "run"))
    return docs.select(
        "doc_id",
        F.col("word").cast("long"),
        F.col("run.runs").alias("candidate"),
        "path",
        F.when(F.col("k") == 0, F.concat("ahead", "run.before")).otherwise(F.col("run.before")).alias("before"),
        F.coalesce("run.after", "follows").alias("after"),
    )


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def features(found: DataFrame, words: list[str] = PLACEHOLDERS) -> DataFrame:
    """Add the features that the forest sees, all as doubles and never null.

    ``words`` is the dictionary (see :func:`dictionary`).
    """
    text, before = F.coalesce("candidate", F.lit("")), F.lower(F.coalesce("before", F.lit("")))
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    turns = _count(text, "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])")
    left = F.length(F.regexp_replace(F.lower(text), "|".join(words), ""))
    values = {
        "f_length": n,
        "f_turns": turns / n,
        "f_digits": _count(text, "[0-9]") / n,
        "f_hex": _count(text, "[0-9a-f]") / n,
        "f_capitals": _count(text, "[A-Z]") / n,
        "f_marks": _count(text, "[^A-Za-z0-9]") / n,
        "f_dictionary": 1 - left / n,
        "f_longest_word": F.coalesce(F.array_max(F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z]+"), F.lit(0)), F.length)), F.lit(0)) / n,
        "f_path": F.coalesce(F.lower("path").rlike(EXAMPLE_PATHS), F.lit(False)).cast("double"),
        "f_secret_word": before.rlike(SECRET_WORDS).cast("double"),
        "f_code_word": before.rlike(CODE_WORDS).cast("double"),
        "f_assigned": before.rlike("[=:][ \"'`]*$").cast("double"),
        "f_ends": F.coalesce(F.col("after"), F.lit("")).rlike("^[\"';,)}]|^$").cast("double"),
    }
    return found.withColumns(values)


def fit(labelled: DataFrame, words: list[str] = PLACEHOLDERS, trees: int = 30, depth: int = 6) -> PipelineModel:
    """Train on findings in the columns of :func:`candidates` and ``label`` (1.0 secret, 0.0 not)."""
    rows = features(labelled.filter("label is not null"), words)
    names = [c for c in rows.columns if c.startswith("f_")]
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, cacheNodeIds=False)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel, words: list[str] = PLACEHOLDERS, **columns: str) -> DataFrame:
    """Every candidate of ``docs`` with its ``probability`` and whether it is a ``secret``.

    ``words`` must be those that the model was trained with.  The candidate
    itself is masked but for its first four characters.
    """
    judged = model.transform(features(candidates(docs, **columns), words))
    chance = vector_to_array("probability")[1]
    shown = F.rpad(F.substring("candidate", 1, 4), F.length("candidate"), "*")
    return judged.select("doc_id", "word", shown.alias("finding"), chance.alias("probability"), (chance >= 0.5).alias("secret"))
