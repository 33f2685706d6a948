"""Fixed formats, fingerprints, word counts and repetitions against plain models on random texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from kerfline.llm import line_quality, mixing, personal_data, simhash

WORD = re.compile("[^\x20\x09-\x0d]+")


def random_texts(letters: str, seed: int, count: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(count)]


def test_fixed_formats():
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda text: re.sub("[^0-9]", "", text)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    # Made up: strings dense in the formats' own characters.
    texts = random_texts("a@.-1+ ", 1, 3000, 40) + random_texts("0123456789. -", 2, 3000, 60) + random_texts("+0 5().-", 3, 2000, 30)
    for text in texts:
        plain = [(kind, *m.span()) for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text) if holds(m[0])]
        assert personal_data.fixed_spans(text) == plain


def test_fingerprints():
    for text in random_texts("aB \n\u3000é\x1c", 4, 300, 60):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == bits


def test_quality_counts(spark):
    texts = random_texts("ab \n#|\t", 5, 400, 80)
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for row in line_quality.quality(docs).collect():
        text = texts[row.doc_id]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        plain = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain


def test_repetitions_are_poisson_draws(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") < 4500, "a").otherwise("b").alias("source"))
    mix = mixing.mixed(docs, spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double"))
    copies = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    for ids in (range(4500), range(4500, 6000)):
        counts = [copies.get(i, 0) for i in ids]
        mean = sum(counts) / len(counts)
        variance = sum((c - mean) ** 2 for c in counts) / len(counts)
        assert 0.85 < variance / mean < 1.15
