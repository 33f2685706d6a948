"""Scan texts for secrets, and let a random forest tell them from look-alikes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common import staged

# Starts only where a run of key characters does, so a very long word is read once.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
# The name and equals sign of an unquoted assignment, not the padding of a value.
ASSIGNED = "^.*=(?=[^=])"
BLANKS = r"[ \t-\r]+"
NEAR = 80
WORD_DOCUMENTS = 5
TRAINING_FINDINGS = 20_000
FEATURES = ["length", "transitions", "letter_share", "coverage", "quoted", "path", "before", "before_that", "after", "lead"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """A row per run of 16 or more key characters, one of them a digit.

    doc_id, path, word_no (from 0), match_no (from 0 in each word), candidate, the words
    before, before_that and after, the ``lead`` in the candidate's own word, and whether
    the word is quoted.  The lead follows the candidate before it and goes up to the value,
    so it ends with a name that is assigned without quotes.

    Neighbours are in lower case, with their ``NEAR`` characters next to the candidate: a
    word may hold many candidates and lie beside another long one.
    """
    word = lambda i: F.coalesce(F.lower(F.get("words", i)), F.lit(""))
    words = docs.filter(F.col("text").rlike(CANDIDATE)).select(
        F.col("doc_id").cast("long"), F.col(path).alias("path"), F.filter(F.split("text", BLANKS), lambda w: w != "").alias("words")
    )
    places = words.withColumn("places", F.filter(F.transform("words", lambda w, i: F.when(w.rlike(CANDIDATE), i)), lambda i: i.isNotNull()))
    found = F.transform(
        "places",
        lambda i: F.struct(
            i.alias("word_no"),
            F.get("words", i).alias("word"),
            F.right(word(i - 1), F.lit(NEAR)).alias("before"),
            F.right(word(i - 2), F.lit(NEAR)).alias("before_that"),
            F.left(word(i + 1), F.lit(NEAR)).alias("after"),
            F.get("words", i).rlike("[\"'`]").cast("double").alias("quoted"),
        ),
    )
    found = places.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.explode(found).alias("found")).select("doc_id", "path", "found.*")
    matches = F.arrays_zip(F.regexp_extract_all("word", F.lit(CANDIDATE), 0).alias("candidate"), F.split("word", CANDIDATE).alias("gap"))
    # The gap after the last candidate has none of its own.
    matches = F.filter(matches, lambda m: m["candidate"].isNotNull())
    each = found.select("*", F.posexplode(matches).alias("match_no", "match")).select("*", "match.*")
    lead = F.lower(F.concat("gap", F.regexp_extract("candidate", ASSIGNED, 0)))
    return each.withColumn("lead", F.right(lead, F.lit(NEAR))).drop("word", "match", "gap")


def dictionary(docs: DataFrame, least_documents: int = WORD_DOCUMENTS) -> DataFrame:
    """``word``: all lower-case words of 3 or more letters found in so many documents."""
    words = F.array_distinct(F.filter(F.split(F.lower("text"), "[^a-z]+"), lambda w: F.length(w) >= 3))
    return docs.select(F.explode(words).alias("word")).groupBy("word").count().filter(F.col("count") >= least_documents).select("word")


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with their length, changes between character classes, and share of dictionary words."""
    distinct = found.select("candidate").distinct()
    parts = distinct.select("candidate", F.explode(F.split(F.lower("candidate"), "[^a-z]+")).alias("word"))
    known = parts.join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("known"))
    length = F.length("candidate").cast("double")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    return (
        found.join(staged(known, "known"), "candidate", "left")
        .withColumn("coverage", F.coalesce(F.col("known") / length, F.lit(0.0)))
        .withColumn("length", length)
        .withColumn("transitions", (F.length(classes) - 1) / length)
        .withColumn("letter_share", F.length(F.regexp_replace("candidate", "[^A-Za-z]", "")) / length)
        .drop("known")
    )


def trained_forest(labelled: DataFrame, most_findings: int = TRAINING_FINDINGS, trees: int = 30, depth: int = 8) -> PipelineModel | None:
    """A forest fitted to findings with features and a ``label`` of 1 (secret) or 0.

    At most ``most_findings`` of them, chosen by hash, are used.  None if they do not
    hold both labels.
    """
    rows = labelled.filter("label in (0, 1)").withColumn("label", F.col("label").cast("double"))
    rows = staged(rows.orderBy(F.xxhash64("candidate", "before", "doc_id", "word_no", "match_no")).limit(most_findings), "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="0.3")
    return Pipeline(stages=[hasher, forest]).fit(rows)


def secrets(docs: DataFrame, labelled: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of the documents with its chance of being a secret.

    ``labelled`` holds reviewed findings: the columns of ``candidates`` and a ``label``.
    Returns doc_id, path, word_no, match_no, candidate, probability and is_secret (0.5 or more).
    Without labels of both kinds nothing can be removed: the probability is null and
    every candidate counts as a secret.

    Null and empty texts have no candidates, null paths are empty, repeated rows are
    reported each.  Only doc_id, text and the path column are read.
    """
    words = staged(dictionary(docs), "dictionary")
    found = with_features(staged(candidates(docs, path), "candidates"), words)
    forest = trained_forest(with_features(labelled, words))
    if forest is None:
        scored = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = forest.transform(found).withColumn("chance", vector_to_array("probability")[1]).drop("probability")
        scored = scored.withColumnRenamed("chance", "probability")
    is_secret = F.coalesce("probability", F.lit(1.0)) >= 0.5
    return scored.select("doc_id", "path", "word_no", "match_no", "candidate", "probability", is_secret.alias("is_secret"))
