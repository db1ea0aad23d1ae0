"""Scan of documents for leaked secrets, with a random forest against false alarms.

Candidates are all long runs of letters, digits and ``+/_-`` with at least one
digit, also several in one word, as in compact JSON. A random forest learned from labelled findings keeps those that look
like secrets by their length, the changes between kinds of characters, how much
of them dictionary words cover, the path they were found under, the words
beside them and the name before them in the same word. Dictionary words are those that occur often enough over all texts.

Everything runs as DataFrame expressions and Spark ML. Defined results: null
and empty texts have no candidates; a null path counts as an empty one; without
labels of both classes every candidate stays, with a null probability.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
NAME_BEFORE = r"[a-z_\-]*[^a-z0-9_\-]*$"
LEAST_CHARS = 16
DICTIONARY_COUNT = 20
MAX_LABELS = 20_000
SEED = 5

SHAPE = ["chars", "digits", "capitals", "changes", "distinct_chars", "covered"]
NEAR = ["path", "before", "two_before", "after", "inside"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, place, value`` of each candidate (``place`` counts the words
    before it), with the path, the words around it and, as ``inside``, the name
    and the signs right before it in its own word."""
    words = docs.select(F.col("doc_id"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.split("text", WHITE_SPACE).alias("words"))
    long_words = F.filter(F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("place"))),
                          lambda x: (F.length(x["word"]) >= LEAST_CHARS) & x["word"].rlike(CANDIDATE))
    beside = lambda shift: F.lower(F.coalesce(F.get("words", F.col("c.place") + shift), F.lit("")))
    found = words.select("doc_id", "path", "words", F.explode(long_words).alias("c")).select(
        "doc_id", F.col("c.place").alias("place"), "path", beside(-1).alias("before"), beside(-2).alias("two_before"), beside(1).alias("after"),
        F.regexp_extract_all("c.word", F.lit(CANDIDATE), F.lit(0)).alias("runs"), F.split("c.word", CANDIDATE).alias("between"))
    near = ["doc_id", "place", "path", "before", "two_before", "after"]
    # a long name is a run itself, so the text before a run begins with the run before that
    return found.select(*near, "runs", "between", F.posexplode("runs").alias("i", "value")).filter(F.col("value").rlike("[0-9]")).select(
        "doc_id", "place", "value", *near[2:], F.regexp_extract(F.lower(F.concat(
            F.coalesce(F.get("runs", F.col("i") - 1), F.lit("")), F.get("between", F.col("i")))), NAME_BEFORE, 0).alias("inside"))


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word``: letter runs that occur often over all texts, in lower case."""
    return docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter(
        F.length("word") >= 3).groupBy("word").count().filter(F.col("count") >= DICTIONARY_COUNT).select("word")


def described(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``found`` with the features of each value's shape."""
    values = found.select("value").distinct()
    runs = values.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    covered = runs.join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    kinds = F.translate(F.translate(F.translate(
        "value", "0123456789", "0" * 10), "abcdefghijklmnopqrstuvwxyz", "a" * 26), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A" * 26)
    length = F.length("value").cast("double")
    return found.join(covered, "value", "left").withColumns({
        "chars": length,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / length,
        "capitals": F.regexp_count("value", F.lit("[A-Z]")) / length,
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / length,
        "distinct_chars": F.size(F.array_distinct(F.split("value", ""))) / length,
        "covered": F.coalesce("known", F.lit(0)) / length,
    }).drop("known")


def _features(rows: DataFrame) -> DataFrame:
    hashed = FeatureHasher(inputCols=NEAR, outputCol="near", numFeatures=128).transform(rows)
    return VectorAssembler(inputCols=[*SHAPE, "near"], outputCol="features").transform(hashed)


def learn(findings: DataFrame, dictionary: DataFrame, max_labels: int = MAX_LABELS) -> RandomForestClassificationModel | None:
    """A forest from ``findings``: candidates with a boolean ``is_secret``. At
    most ``max_labels`` of each class are used."""
    known = findings.filter("is_secret is not null")
    order = [F.xxhash64("doc_id", "place", "value"), "value"]
    sample = written(known.filter("is_secret").orderBy(*order).limit(max_labels).union(
        known.filter("not is_secret").orderBy(*order).limit(max_labels)), "labelled-findings")
    if sample.select("is_secret").distinct().count() < 2:
        return None
    rows = _features(described(sample, dictionary)).withColumn("label", F.col("is_secret").cast("double"))
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=SEED).fit(rows.select("features", "label"))


def scan(docs: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """The secrets in ``docs``: ``doc_id``, ``place`` among the words, the value
    masked after four characters, its length and ``probability``."""
    dictionary = written(frequent_words(docs), "dictionary")
    found = written(candidates(docs, path), "secret-candidates")
    model = learn(findings, dictionary)
    if model is None:
        judged = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        judged = model.transform(_features(described(found, dictionary))).withColumn(
            "probability", F.get(vector_to_array("probability"), F.lit(1))).filter("probability >= 0.5")
    return judged.select("doc_id", "place", F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("masked"),
                         F.length("value").alias("n_chars"), "probability")
