"""Score texts for toxicity with a classifier trained on the votes of many weak voters."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import staged

LABELLED_DOCUMENTS = 40_000
TRAINING_DOCUMENTS = 20_000
MOST_TERMS = 4_000
MOST_FEATURES = 20_000
VOTERS_PER_KIND = 8
LEAST_EVIDENCE = 20.0
FOLDS = 5

_LETTERS = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings with a dash if it goes on after them."""
    return [word, *(word[:n] + "-" for n in _BEGINNINGS if len(word) > n)]


def text_features(text: str | None) -> list[str]:
    """The features of all different words of a text, in lower case."""
    return [f for word in set(_LETTERS.findall((text or "").lower())) for f in word_features(word)]


class _WordValues(dict):
    """What a word adds, worked out once per word; emptied when full."""

    def __init__(self, value, entries: int = 200_000):
        super().__init__()
        self._value, self._entries = value, entries

    def __missing__(self, word: str):
        if len(self) >= self._entries:
            self.clear()
        self[word] = value = self._value(word)
        return value


@dataclass
class Voters:
    """Voters by term: each votes "toxic" on a text that has one of its terms, else not."""

    terms: dict[str, int]
    count: int

    def votes(self, texts: Iterator[str | None]) -> np.ndarray:
        known = _WordValues(lambda word: tuple(self.terms[f] for f in word_features(word) if f in self.terms))
        out = np.zeros((len(texts), self.count))
        for row, text in zip(out, texts):
            for word in set(_LETTERS.findall((text or "").lower())):
                for voter in known[word]:
                    row[voter] = 1
        return out


@dataclass
class LabelModel:
    """How far to trust each voter, estimated without labels from how often voters agree.

    If voters err on their own, the covariance of two is the product of what each says
    about the truth.  Pairs that agree far more than that are correlated: they are left
    out of the fit, and share their weight.
    """

    prior: float
    weight_if: np.ndarray = field(default_factory=lambda: np.empty(0))
    weight_else: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def fitted(cls, agreements: np.ndarray, texts: int, prior: float) -> LabelModel:
        """From the number of texts on which each two voters voted "toxic"."""
        joint = agreements / texts
        mean = np.diag(joint).copy()
        covariance = joint - np.outer(mean, mean)
        spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
        usable = ~np.eye(len(mean), dtype=bool)
        signal = np.sqrt(np.maximum(covariance, 0).mean(axis=1) + 1e-12)
        for _ in range(3):
            for _ in range(100):
                signal = np.maximum((covariance * usable) @ signal / np.maximum(usable @ signal**2, 1e-12), 0)
            excess = (covariance - np.outer(signal, signal)) / np.outer(spread, spread)
            usable = (excess < 0.15) & ~np.eye(len(mean), dtype=bool)
            usable |= (usable.sum(axis=1) < 3)[:, None] & ~np.eye(len(mean), dtype=bool)
        together = 1 + np.clip(np.where(np.eye(len(mean), dtype=bool), 0, excess), 0, 1).sum(axis=1)
        gap = signal / math.sqrt(prior * (1 - prior))
        if_toxic = np.clip(mean + (1 - prior) * gap, 1e-3, 1 - 1e-3)
        if_clean = np.clip(mean - prior * gap, 1e-4, 1 - 1e-3)
        informed = if_toxic > if_clean
        weight_if = np.where(informed, np.log(if_toxic / if_clean), 0) / together
        weight_else = np.where(informed, np.log((1 - if_toxic) / (1 - if_clean)), 0) / together
        return cls(prior, weight_if, weight_else)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic, given its votes."""
        odds = math.log(self.prior / (1 - self.prior)) + votes @ self.weight_if + (1 - votes) @ self.weight_else
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@dataclass
class ToxicityModel:
    """A linear classifier over the different words of a text and their beginnings."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None, known: dict) -> float:
        total = self.intercept + sum(map(known.__getitem__, set(_LETTERS.findall((text or "").lower()))))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))

    def known_words(self) -> dict:
        return _WordValues(lambda word: sum(self.weights.get(f, 0.0) for f in word_features(word)))


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document's label is kept for testing: one in ``folds`` by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def telling_terms(labelled: DataFrame, prior: float, most_terms: int, least_evidence: float) -> list[str]:
    """Words and beginnings far more frequent in toxic texts than chance, best first.

    ``labelled`` has ``text`` and ``toxic``.  Evidence is twice the log-likelihood ratio of a
    term's toxic share against the overall one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                terms = list(set(text_features(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic] * len(terms), pa.int32())], ["term", "toxic"])

    counts = labelled.mapInArrow(count, "term string, toxic int").groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
    share = F.col("k") / F.col("n")
    clean = F.when(share < 1, (F.col("n") - F.col("k")) * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    evidence = 2 * (F.col("k") * F.log(share / prior) + clean)
    told = counts.filter((F.col("k") >= 3) & (share >= 0.7)).withColumn("evidence", evidence).filter(F.col("evidence") >= least_evidence)
    return [row.term for row in told.orderBy(F.desc("evidence"), "term").limit(most_terms).select("term").collect()]


def trained(
    docs: DataFrame,
    labels: DataFrame,
    labelled_documents: int = LABELLED_DOCUMENTS,
    training_documents: int = TRAINING_DOCUMENTS,
    most_terms: int = MOST_TERMS,
    most_features: int = MOST_FEATURES,
    least_evidence: float = LEAST_EVIDENCE,
) -> ToxicityModel:
    """A classifier for ``docs`` (doc_id, text), with ``labels`` (doc_id, toxic) as its only lesson.

    Labels of held-out documents are not used.  Terms that tell toxic texts come from up to
    ``labelled_documents`` labelled texts, and are dealt to lexicon voters (words) and
    pattern voters (beginnings of words).  The label model is fitted to the votes on all
    documents.  Its posterior on about ``training_documents`` texts, chosen by hash, trains
    the classifier, whose at most ``most_features`` features tell the posteriors apart.

    Without labels of both kinds, or without telling terms, every text scores near zero.
    """
    plain = docs.select(F.col("doc_id").cast("long"), "text").filter(~held_out(F.col("doc_id")))
    truth = labels.filter("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    truth = truth.filter(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id")).limit(labelled_documents)
    lessons = staged(plain.join(truth, "doc_id").dropDuplicates(["text"]).select("text", "toxic"), "lessons")
    total, toxic = lessons.agg(F.count("*"), F.sum("toxic")).first()
    unsure = ToxicityModel({}, -10.0)
    if not toxic or toxic == total:
        return unsure
    prior = toxic / total
    terms = telling_terms(lessons, prior, most_terms, least_evidence)
    if not terms:
        return unsure
    kinds = [[t for t in terms if not t.endswith("-")], [t for t in terms if t.endswith("-")]]
    dealt = {t: VOTERS_PER_KIND * kind + i % VOTERS_PER_KIND for kind, own in enumerate(kinds) for i, t in enumerate(own)}
    used = {v: i for i, v in enumerate(sorted(set(dealt.values())))}
    voters = Voters({t: used[v] for t, v in dealt.items()}, len(used))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, texts = np.zeros((voters.count, voters.count)), 0
        for batch in batches:
            votes = voters.votes(batch.column(0).to_pylist())
            sums += votes.T @ votes
            texts += len(votes)
        pair = np.arange(voters.count**2 + 1)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(np.append(sums.ravel(), texts))], ["pair", "texts"])

    counted = docs.select("text").mapInArrow(agree, "pair long, texts double").groupBy("pair").agg(F.sum("texts").alias("texts"))
    counts = np.array([row.texts for row in counted.orderBy("pair").collect()])
    model = LabelModel.fitted(counts[:-1].reshape(voters.count, -1), counts[-1], prior)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.posterior(voters.votes(batch.column(0).to_pylist()))
            columns = [batch.column(0), pa.array((chance >= 0.5).astype(np.int32)), pa.array(np.abs(2 * chance - 1))]
            yield pa.RecordBatch.from_arrays(columns, ["text", "toxic", "sure"])

    share = min(1.0, training_documents / counts[-1])
    chosen = plain.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    judged = staged(chosen.dropDuplicates(["text"]).mapInArrow(judge, "text string, toxic int, sure double"), "judged")
    total, toxic = judged.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return unsure
    vocabulary = telling_terms(judged.select("text", "toxic"), toxic / total, most_features, least_evidence / 2)
    places = {term: i for i, term in enumerate(vocabulary)}

    def lesson(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [[places[f] for f in text_features(t.as_py()) if f in places] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.list_(pa.int32())), *batch.columns[1:]], ["known", "toxic", "sure"])

    rows = judged.mapInArrow(lesson, "known array<int>, toxic int, sure double").collect()
    weights, intercept = logistic([r.known for r in rows], np.array([r.toxic for r in rows]), np.array([r.sure for r in rows]), len(places))
    return ToxicityModel(dict(zip(vocabulary, weights.tolist())), intercept)


def logistic(known: list[list[int]], label: np.ndarray, weight: np.ndarray, size: int, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a penalised logistic regression; ``known`` lists each row's features."""
    row = np.repeat(np.arange(len(known)), [len(k) for k in known])
    column = np.array([f for k in known for f in k], dtype=np.int64)
    values, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 801):
        total = values[-1] + np.bincount(row, values[column], len(known))
        miss = weight * (1 / (1 + np.exp(-np.clip(total, -50, 50))) - label) / weight.sum()
        slope = np.append(np.bincount(column, miss[row], size) + penalty * values[:-1], miss.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:-1], float(values[-1])


def toxicity(model: ToxicityModel, text: str | Column) -> Column:
    """The score, from 0 to 1, of a text column; null and empty texts score like a text without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = model.known_words()
        for texts in batches:
            yield pd.Series([model.score(text, known) for text in texts], dtype="float64")

    return score(text)


def without_toxic(docs: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents that score under ``least_score``, in their own columns."""
    return docs.filter(toxicity(trained(docs, labels), "text") < least_score)


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` marks those whose labels were not used."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = trained(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
