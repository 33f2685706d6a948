"""Text quality: fixed word rules, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import staged

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LINE_DOCUMENTS = 20
MOST_REMOVED = 0.5

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text.

    Windows are sorted by hash to find equal ones, so the work grows with the length of
    the text, not with its square.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(F.xxhash64(w, words[i + 1], words[i + 2]).alias("h"), i.alias("i"))
    )
    equal_neighbour = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
    # A one-element array holds the sorted windows, so that they are sorted once.
    again = F.flatten(
        F.transform(
            F.array(F.sort_array(windows)),
            lambda s: F.filter(s, lambda x, i: equal_neighbour(x, F.get(s, i - 1)) | equal_neighbour(x, F.get(s, i + 1))),
        )
    )
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        start,
        lambda s, i: F.struct((s["words"] + F.least(F.lit(3), i - s["last"])).alias("words"), i.alias("last")),
    )
    return covered["words"]


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and blanks at its ends or repeated."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), BLANKS, " "), "[0-9]+", "0")))


def word_rules(docs: DataFrame, host: str) -> DataFrame:
    """Per document: word counts, and its lines as (key, words)."""
    text = F.coalesce("text", F.lit(""))
    plain = docs.select(F.col("doc_id").cast("long"), F.col(host).alias("host"), text.alias("text"))
    split = plain.select(
        "*",
        F.filter(F.split("text", BLANKS), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    return split.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform(
            "lines", lambda line: F.struct(line_key(line).alias("key"), F.size(F.split(F.trim(F.regexp_replace(line, BLANKS, " ")), " ")).alias("words"))
        ).alias("lines"),
    )


def frequent_lines(rules: DataFrame, least_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """host and key of lines in over ``least_documents`` documents of a host, however large it is.

    Exact copies of a text are one document.
    """
    texts = rules.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    keys = F.array_distinct(F.transform("lines", lambda x: x["key"]))
    lines = texts.select("host", F.explode(keys).alias("key")).groupBy("host", "key").agg(F.count("*").alias("found_in"))
    return staged(lines.filter(F.col("found_in") > least_documents).select("host", "key"), "frequent")


def quality(
    docs: DataFrame,
    host: str = "source",
    least_words: int = LEAST_WORDS,
    most_repeated: int = MOST_REPEATED_PERCENT,
    least_documents: int = LINE_DOCUMENTS,
    most_removed: float = MOST_REMOVED,
) -> DataFrame:
    """Word counts, ``removed`` line keys and the verdict ``kept`` for every document.

    A document fails if it has under ``least_words`` words, if over ``most_repeated`` percent
    of them repeat, or if the lines that it shares with too many documents of its ``host``
    column (see ``frequent_lines``) hold over ``most_removed`` of its words.

    A null text has no words and fails.  Null hosts are one host.  Repeated rows get equal
    verdicts, and an empty table gives no rows.  Only doc_id, text and the host are read.
    """
    rules = staged(word_rules(docs, host), "rules")
    frequent = frequent_lines(rules, least_documents)
    lines = rules.select("doc_id", "text_key", "host", F.posexplode("lines").alias("line_no", "line"))
    found = lines.alias("l").join(
        frequent.alias("f"), (F.col("line.key") == F.col("key")) & F.col("l.host").eqNullSafe(F.col("f.host")), "left_semi"
    )
    found = found.select("doc_id", "text_key", "line_no", "line").distinct()
    removed = found.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("of")).agg(
        F.collect_set("line.key").alias("removed"), F.sum("line.words").alias("removed_words")
    )
    judged = rules.drop("lines", "host").join(
        staged(removed, "removed"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("of")), "left"
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    depleted = F.coalesce(F.col("removed_words") > most_removed * F.col("n_words"), F.lit(False))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted).drop("id", "of", "text_key")


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose keys are in ``removed``, which may be null."""
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed, line_key(line)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(left, "\n"))


def run_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of every document, and whether word rules and shared lines let it pass."""
    return quality(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
