"""Find personal data by fixed formats, and more of it by the words around it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import staged

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_CONFIDENCE = 0.9
LEAST_INSTANCES = 5

# The domain from its @ on; the local part is what stands before it.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERED = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\s]+")
_EDGE = "\"'()[]{}<>,;:!?|#*$%&."

# Numbers in groups, such as 030 1234567, are one identifier up to this length.
_GROUPS = re.compile(r"[0-9][0-9()./ -]*")
_LONGEST_NUMBER = 20
_LINE_START = "\n"

# What words of a kind look like that lack its fixed format; dates are no phone numbers.
SHAPES = {
    "email": "^[@A-Za-z]",
    "ip": r"^([0-9]+(\.[0-9]+){3}|[0-9A-Fa-f]*(:[0-9A-Fa-f]*){3,})$",
    "card": "^[0-9]([ -]?[0-9]){11,18}$",
    "phone": r"^(?![0-9]{4}-[0-9]{2}-[0-9]{2}$|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{2,4}$)([0-9][ ()./-]*){5,15}$",
}

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_MENTIONS = "array<struct<start:int,end:int,instance:string,pattern:string,kind:string>>"


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """kind, start and end of all e-mail addresses, IP addresses, card and phone numbers, by kind.

    Matches of a kind are the leftmost that do not overlap; one that fails its check
    (number range, number of digits, checksum) is used up all the same.
    """
    found, after = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > after and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                found.append(("email", start, match.end()))
                after = match.end()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """Everything that may be an identifier, with the two words before it.

    start, end, instance, pattern and kind: each fixed span, and each other word with a
    digit or an @ (then the kind is null).  Where its line has fewer words before it, marks of
    the line's start stand for them.
    """
    if not _NUMBERED.search(text):
        return []
    taken = sorted((start, end, kind) for kind, start, end in spans)
    found, place = [], 0
    for word in _WORD.finditer(text):
        if not _NUMBERED.search(word[0]):
            continue
        start = word.start() + len(word[0]) - len(word[0].lstrip(_EDGE))
        end = word.start() + len(word[0].rstrip(_EDGE))
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        if start < end and (place == len(taken) or taken[place][0] >= end):
            first = found[-1][0] if found and text[found[-1][1] : start] in (" ", ") ", " (") else start
            grouped = first < start and end - first <= _LONGEST_NUMBER and _GROUPS.fullmatch(text, first, end)
            if grouped:
                found.pop()
            found.append((first if grouped else start, end, None))
    rows = []
    for start, end, kind in [*found, *taken]:
        reach = max(0, start - 80)
        line = text.rfind("\n", reach, start) + 1
        mark = _LINE_START if line or not reach else ""
        before = [mark, mark, *text[max(line, reach) : start].lower().split()][-2:]
        rows.append((start, end, text[start:end], " ".join(before), kind))
    return rows


def confident_patterns(
    edges: DataFrame, rounds: int = ROUNDS, least_confidence: float = LEAST_CONFIDENCE, least_instances: int = LEAST_INSTANCES
) -> DataFrame:
    """pattern and kind of the contexts that hold little else than one kind of personal data.

    ``edges`` is the graph of patterns and the instances seen with them.  Instances of
    a fixed format start at confidence 1 for their kind.  A pattern's confidence is the
    share of its kind among the distinct instances that speak for or against it: against
    it are those of other kinds and unknown ones of another shape (see ``SHAPES``).  Other
    unknown instances are what is to be learned and do not count.  An instance's confidence
    is the chance that not all its confident patterns are wrong; only instances of their
    kind's shape teach further patterns.  Both are computed ``rounds`` times.

    A pattern needs ``least_instances`` distinct instances that are known with
    ``least_confidence``, so that copies of a text prove nothing.  These must also be at
    least half of all its distinct instances: a common context in which a few addresses
    occur says nothing of the other words in it.
    """
    unlike = lambda kind: (~F.col("instance").rlike(SHAPES[kind])).cast("long")
    graph = staged(edges.select("pattern", "instance", "kind").distinct(), "graph")
    seeds = graph.filter("kind is not null").groupBy("instance").agg(*[F.max((F.col("kind") == k).cast("double")).alias(k) for k in KINDS])
    seeds = staged(seeds, "seeds")
    links = graph.select("pattern", "instance").distinct()
    sizes = links.groupBy("pattern").agg(F.count("*").alias("instances"), *[F.sum(unlike(k)).alias(f"unlike_{k}") for k in KINDS])
    sizes = staged(sizes.filter(F.col("instances") >= least_instances), "sizes")
    links = staged(links.join(sizes.select("pattern"), "pattern", "left_semi"), "links")
    known = seeds
    found = sizes.select("pattern", F.lit("").alias("kind")).limit(0)
    for _ in range(rounds):
        sums = []
        for k in KINDS:
            sums.append(F.sum(k).alias(f"sure_{k}"))
            sums.append(F.sum((F.col(k) >= least_confidence).cast("long")).alias(f"known_{k}"))
            # Known instances count by their kind, no longer by their shape.
            sums.append(F.sum((F.col(k) == 0).cast("long") - unlike(k)).alias(f"other_{k}"))
        scores = [
            F.struct(
                F.lit(k).alias("kind"),
                F.col(f"known_{k}").alias("known"),
                (F.col(f"sure_{k}") / (F.col(f"sure_{k}") + F.col(f"unlike_{k}") + F.col(f"other_{k}"))).alias("confidence"),
            )
            for k in KINDS
        ]
        scored = links.join(known, "instance").groupBy("pattern").agg(*sums).join(sizes, "pattern")
        scored = scored.select("pattern", "instances", F.explode(F.array(*scores)).alias("score")).select("pattern", "instances", "score.*")
        found = scored.filter((F.col("known") >= least_instances) & (F.col("confidence") >= least_confidence) & (2 * F.col("known") >= F.col("instances")))
        found = staged(found, "patterns")
        doubt = F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))
        taught = lambda k: (F.col("kind") == k) & (unlike(k) == 0)
        learned = links.join(found, "pattern").groupBy("instance").agg(
            *[(1 - F.exp(F.sum(F.when(taught(k), doubt).otherwise(0.0)))).alias(k) for k in KINDS]
        )
        learned = learned.filter(F.greatest(*KINDS) > 0).join(seeds, "instance", "left_anti")
        known = staged(seeds.unionByName(learned), "known")
    return found.select("pattern", "kind")


def personal_data(docs: DataFrame, rounds: int = ROUNDS, least_confidence: float = LEAST_CONFIDENCE, least_instances: int = LEAST_INSTANCES) -> DataFrame:
    """doc_id, text_key, fixed and learned: the personal data of every whole text, as spans.

    ``fixed`` holds what has one of the fixed formats, by kind and start.  ``learned`` holds
    further words with a digit or an @ that stand in a confident context (see
    ``confident_patterns``), by start.  Spans count code points; ends are exclusive.

    Null and empty texts have no spans.  ``text_key`` is the text's hash: with the doc_id,
    which may be null or repeated, it tells which text the spans belong to.  Repeated rows
    have the same spans.  An empty table gives no rows.  Only doc_id and text are read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        mention = [("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()), ("pattern", pa.string()), ("kind", pa.string())]
        names = [name for name, _ in mention]
        for batch in batches:
            fixed, seen = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                spans = fixed_spans(text)
                fixed.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                seen.append([dict(zip(names, row)) for row in mentions(text, spans)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(fixed, span), pa.array(seen, pa.list_(pa.struct(mention)))], ["doc_id", "text_key", "fixed", "mentions"]
            )

    plain = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    scanned = staged(plain.mapInArrow(scan, f"doc_id long, text_key long, fixed {_SPANS}, mentions {_MENTIONS}"), "mentions")
    edges = scanned.filter(F.size("mentions") > 0).select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    patterns = confident_patterns(edges, rounds, least_confidence, least_instances)
    fresh = edges.filter("kind is null").drop("kind").join(patterns, "pattern")
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "kind")))
    learned = staged(fresh.groupBy("doc_id", "text_key").agg(spans.alias("learned")), "learned")
    spans = F.transform("learned", lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(_SPANS)
    learned = learned.select(F.col("doc_id").alias("for_id"), F.col("text_key").alias("for_key"), spans.alias("learned"))
    joined = scanned.join(learned, F.col("doc_id").eqNullSafe(F.col("for_id")) & (F.col("text_key") == F.col("for_key")), "left")
    return joined.select("doc_id", "text_key", "fixed", F.coalesce("learned", F.array().cast(_SPANS)).alias("learned"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, such as ``<EMAIL>``.

    Columns are those of ``docs``; null texts stay null.
    """
    found = personal_data(docs).drop("fixed").filter(F.size("learned") > 0).dropDuplicates(["doc_id", "text_key"])

    @F.pandas_udf("string")
    def redact(texts, learned):
        import pandas as pd

        def one(text, more):
            if text is None:
                return None
            spans = fixed_spans(text) + [(s["kind"], s["start"], s["end"]) for s in (more if more is not None else [])]
            out, at = [], 0
            for start, end, kind in sorted((a, b, k) for k, a, b in spans):
                if end > at:
                    out += [text[at : max(at, start)], f"<{kind.upper()}>" if start >= at else ""]
                    at = end
            return "".join([*out, text[at:]])

        return pd.Series([one(t, m) for t, m in zip(texts, learned)], dtype=object)

    learned = staged(found.toDF("__for_id", "__for_key", "__learned"), "learned")
    same_text = F.col("doc_id").eqNullSafe(F.col("__for_id")) & (F.xxhash64("text") == F.col("__for_key"))
    joined = docs.join(learned, same_text, "left")
    return joined.withColumn("text", redact("text", "__learned")).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data per document: counts of each fixed format, a checksum of those spans, and all spans."""
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    both = F.concat("fixed", "learned")
    by_kind = F.flatten(F.array(*[F.array_sort(of_kind(both, kind)) for kind in KINDS]))
    return found.select(
        "doc_id",
        *[F.size(of_kind("fixed", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(F.col("fixed")), 256).alias("base_sha256"),
        joined(by_kind).alias("spans"),
    )
