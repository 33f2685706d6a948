"""The training-data operators on small tables made for the tests, against plain models."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kerfline.llm import chat, components, encoding, line_quality, mixing, packing, personal_data, pivots, secrets, simhash, toxicity, web_archives

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up: texts with odd blanks, control strings, no words, repeats and nulls.
ODD_TEXTS = [None, "", " \n\t ", "one", "a\u3000b\x1cc", "it's  1234 ünïcode 日本\n\n x", "<|endoftext|>", "same words " * 300, "same words " * 300]
DOCS = "doc_id long, text string, source string, fingerprint string, copy int, label string"


def documents(spark, texts, source="s"):
    """Documents with columns whose names clash with those that the operators add."""
    return spark.createDataFrame([(i, t, source, "x", 1, "y") for i, t in enumerate(texts)], DOCS)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_encoder_equals_the_tokenizer():
    plain = Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    words = encoding.encoder(VOCABULARY)
    for text in [*filter(None, ODD_TEXTS), "a.b, c\n d \n", "x'll y'", "é,é.é  \n\n\nz"]:
        packed = words.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert words.decode(packed) == text


def test_special_tokens_get_their_ids_where_asked():
    plain, words = Tokenizer.from_file(VOCABULARY), encoding.encoder(VOCABULARY)
    for text in [*filter(None, ODD_TEXTS), "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext"]:
        assert np.frombuffer(words.encode_special(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_whole(spark):
    texts = [*ODD_TEXTS, *(prose(i, 5 + 7 * i) for i in range(60))]
    rows = packing.pack_documents(documents(spark, texts).repartition(4), VOCABULARY, capacity=128, repacked=10).collect()
    words = encoding.encoder(VOCABULARY)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(r.tokens for r in pieces) == words.encode_special(text or "") + bytes(4)
        assert all(r.length == 128 for r in pieces[1:])
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(by_sequence) <= 1.1 * sum(r.length for r in rows) / 128 + 1
    assert packing.pack_documents(documents(spark, []), VOCABULARY).count() == 0


@pytest.mark.parametrize("group", [3, 4096])
def test_simhash_links_equal_brute_force(spark, group):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40)
    near = [int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, n % 5)) for n, c in enumerate(np.repeat(centres, 8))]
    values = np.unique(np.array(near, dtype=np.uint64))
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, fingerprint long")
    found = {r.node: r.component for r in components.connected_components(simhash.near_fingerprints(rows, group=group)).collect()}
    left, right = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert [found.get(i, i) for i in range(len(values))] == components.local_roots(len(values), left, right).tolist()


def test_one_document_per_group_stays(spark):
    text = prose(1, 400)
    docs = documents(spark, [*ODD_TEXTS, text, text, text + " end", prose(2, 400)])
    kept = simhash.one_per_group(docs.unionByName(docs.filter("doc_id = 9")))
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids.count(9) == 1 and 10 not in ids and 12 in ids and 0 in ids and 1 not in ids
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_unlike_texts_under_one_id_all_stay(spark):
    texts = [prose(i, 300) for i in range(4)]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (7, texts[1] + " end"), (None, texts[2]), (None, texts[3]), (8, texts[3])]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(5, texts[0]), (5, texts[1]), (None, texts[2]), (8, texts[3])], key=repr)


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 32))
    vectors = np.concatenate([base, base[:200] + 0.15 * rng.normal(size=(200, 32)), np.repeat(base[:1], 30, 0)])
    unlinked = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [], [1.0, 1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(unlinked)]
    found = {r.vec_id: r for r in pivots.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), list_vectors=50).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    true = near.sum(axis=1) - 1
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= true).all() and links.sum() >= 0.98 * true.sum()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].component_id == 1000 + i for i in range(len(unlinked)))


def test_archives_of_other_writers_are_read_in_parallel(spark, monkeypatch, tmp_path):
    """A ZIP64 package with a gzipped index, bare file names, and records without lengths or digests."""
    body = lambda i: b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + b"x" * i
    head = lambda i: f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <r:{i}>\r\nContent-Length: {len(body(i))}\r\n\r\n".encode()
    records = [gzip.compress(head(i) + body(i) + b"\r\n\r\n") for i in range(200)]
    starts = np.cumsum([0, *map(len, records)])
    lines = [f'com,a)/ 2026 {{"filename": "d.warc.gz", "offset": "{s}", "length": "{len(r)}"}}' for s, r in zip(starts, records)]
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    path = f"{tmp_path}/other.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/d.warc.gz", b"".join(records))
        package.writestr("indexes/index.idx", "!meta 1")
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
    with open(path, "rb") as file:
        assert b"PK\x06\x06" in file.read()  # the directory's ZIP64 end record
    found = web_archives.read_archives(spark.createDataFrame([(path,)], "path string"), span_bytes=2000)
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert {(r.record_id, r.payload_bytes, r.payload_digest) for r in rows} == {(f"r:{i}", i, web_archives.digest(b"x" * i)) for i in range(200)}
    assert len({r.task for r in rows}) > 4


def test_archives_round_trip(spark):
    pages = [(1, "http://a\r\nWARC-Type: x\n\n", "<p>é</p>"), (2, None, None), (3, "http://c", "<p>é</p>"), (4, "http://d", ""), (5, "http://e", "x" * 100_000)]
    packages = web_archives.write_archives(web_archives.as_records(spark.createDataFrame(pages, "page_id long, url string, html string")))
    rows = {r.page_id: r for r in web_archives.archived_pages(web_archives.read_archives(packages, span_bytes=50)).collect()}
    assert [(rows[i].record_type, rows[i].refers_to) for i in range(1, 6)] == [
        ("response", None), ("response", None), ("revisit", 1), ("revisit", 2), ("response", None)
    ]
    assert rows[3].payload_bytes == 9 and rows[5].payload_bytes == 100_000
    assert rows[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    empty = web_archives.as_records(spark.createDataFrame([], "page_id long, url string, html string"))
    assert web_archives.read_archives(web_archives.write_archives(empty)).count() == 0


def test_personal_data_is_found_by_format_and_by_context(spark):
    # Made up: account numbers that stand where e-mail addresses usually do.
    known = [f"{prose(i, 3)} please write to user{i}@mail{i}.example.com today" for i in range(80)]
    texts = [*ODD_TEXTS, *known, "please write to account77 today", "call +1 (201) 555-0100 or 10.0.0.999 or 10.0.0.9, card 4111 1111 1111 1111"]
    rows = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert [(s.kind, texts[-2][s.start : s.end]) for s in rows[len(texts) - 2].learned] == [("email", "account77")]
    assert [s.kind for s in rows[len(texts) - 1].fixed] == ["ip", "card", "phone"]
    assert not rows[0].fixed and not rows[0].learned
    clean = {r.doc_id: r.text for r in personal_data.redacted(documents(spark, texts)).collect()}
    assert clean[0] is None and clean[len(texts) - 2] == "please write to <EMAIL> today"


def test_unseen_identifiers_are_learned_and_open_new_contexts(spark):
    # Made up: national numbers among international ones, then beside a context of their own.
    national = [f"0{30 + i} {5550100 + 37 * i}" for i in range(40)]
    texts = [f"{prose(i, 3)} call me on +1 201 555 {1000 + i} today" for i in range(40)]
    texts += [f"{prose(i, 3)} call me on {number} today" for i, number in enumerate(national[:30])]
    texts += [f"{prose(i, 3)} office line is {number} now" for i, number in enumerate(national[20:])]
    # Mostly years: another shape, so the context is not one of phone numbers.
    texts += [f"{prose(i, 3)} back in about {year} then" for i, year in enumerate([*range(1990, 2020), *(f"+1 201 555 {i}" for i in range(2000, 2010))])]
    clean = {r.doc_id: r.text for r in personal_data.redacted(documents(spark, texts)).collect()}
    assert all(clean[i].endswith("call me on <PHONE> today") for i in range(70))
    assert all(clean[i].endswith("office line is <PHONE> now") for i in range(70, 90))
    assert all(clean[i] == texts[i] for i in range(90, 120))


def test_common_contexts_teach_nothing(spark):
    # Made up: a few identifiers in contexts that mostly hold other words.
    texts = [f"{prose(i, 3)} please go to user{i}@example.com now" for i in range(5)]
    texts += [f"{prose(i, 3)} please go to room{i} now" for i in range(500)]
    texts += [f"{prose(i, 3)} the number is +1 201 555 {1000 + i} now" for i in range(5)]
    texts += [f"{prose(i, 3)} the number is {4_000_000 + 37 * i} now" for i in range(500)]
    clean = {r.doc_id: r.text for r in personal_data.redacted(documents(spark, texts)).collect()}
    assert sum(clean[i] != text for i, text in enumerate(texts)) == 10


def test_spans_belong_to_their_text(spark):
    # Made up: a learned account number, and other texts under the same id or none.
    rows = [(i, f"{prose(i, 3)} please write to user{i}@example.com today") for i in range(20)]
    rows += [(50, "please write to account77 today"), (50, "A harmless second text under the same id."), (None, "please write to account78 today")]
    rows += [(51, "0" * 5000 + ".1.1.1"), (52, None)]
    clean = {(r.doc_id, r.text) for r in personal_data.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    learned = "please write to <EMAIL> today"
    assert {(50, learned), (50, "A harmless second text under the same id."), (None, learned), (51, "<IP>"), (52, None)} < clean
    assert personal_data.redacted(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_identifiers_near_a_line_start_have_a_context(spark):
    # Made up: a form with one number a line, and lines that are an address alone.
    texts = [f"{prose(i, 3)}\nPhone: +1 201 555 {1000 + i}\nuser{i}@example.com" for i in range(20)]
    texts += ["Phone: 555-0100\nand more", f"{prose(1, 3)}\n@account77"]
    clean = {r.doc_id: r.text for r in personal_data.redacted(documents(spark, texts)).collect()}
    assert clean[20] == "Phone: <PHONE>\nand more"
    assert clean[21] == f"{prose(1, 3)}\n<EMAIL>"


def test_quality_counts_and_shared_lines(spark):
    menu = "home about contact imprint " * 20
    texts = [*ODD_TEXTS, *(f"{menu}\n{prose(i, 60)}" for i in range(30)), *(f"{prose(100 + i, 10)}\n{menu}{i % 2}" for i in range(60))]
    rows = {r.doc_id: r for r in line_quality.quality(documents(spark, texts), most_repeated=100).collect()}
    assert [rows[i].n_words for i in range(5)] == [0, 0, 0, 1, 1]
    assert rows[7].n_repeat_words == 600 and rows[0].base_failed
    assert not rows[40].kept and not rows[40].base_failed
    lines = spark.createDataFrame([("Menu 1\nnews",)], "text string")
    key = line_quality.line_key(F.lit("menu  2"))
    assert lines.select(line_quality.without_lines(F.col("text"), F.array(key))).first()[0] == "news"


def test_shared_lines_count_alike_in_large_and_small_hosts(spark):
    menu = "home about contact imprint " * 20
    page = lambda i: f"{menu}\n{prose(i, 10)}"
    large = documents(spark, [page(i) if i < 30 else prose(i, 60) for i in range(700)], "large")
    small = documents(spark, [page(i) for i in range(20)], "small").withColumn("doc_id", F.col("doc_id") + 1000)
    rows = line_quality.quality(large.unionByName(small), most_repeated=100).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(30))


def test_mix_reaches_the_target_weights(spark):
    docs = documents(spark, [prose(i, 30) for i in range(3000)], "large").unionByName(documents(spark, [prose(i, 30) for i in range(600)], "small"))
    weights = spark.createDataFrame([("large", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double").filter("source <> 'absent'")
    mix = mixing.mixed(docs, weights)
    assert mix.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mix.groupBy("source").count().collect()}
    assert abs(counts["large"] - 1800) < 180 and abs(counts["small"] - 1800) < 250
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed(documents(spark, ODD_TEXTS, None)).count() > 0


def test_secret_forest_removes_look_alikes(spark):
    # Made up: hex values are "secrets" after token =, order numbers are not.
    texts = [f'{prose(i, 4)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" order {10**17 + i * 7919} end' for i in range(120)]
    docs = documents(spark, [*ODD_TEXTS, *texts])
    found = secrets.candidates(docs)
    labelled = found.filter("doc_id < 70").withColumn("label", (F.col("quoted") == 1).cast("int"))
    rows = secrets.secrets(docs, labelled).filter("doc_id >= 70").collect()
    assert rows and all(r.is_secret == (len(r.candidate) == 40) for r in rows)
    assert secrets.secrets(docs, labelled.limit(0)).filter("is_secret").count() == 240


def test_every_key_of_a_word_is_a_candidate(spark):
    # Made up: keys in minified JSON, a dotted token and a query string.
    keys = ["ID" + "0a" * 10, "AKIA" + "1b" * 10, "eyJ" + "2c" * 10, "eyJ" + "3d" * 10, "sig" + "4e" * 10]
    texts = [f'{{"id":"{keys[0]}","secret":"{keys[1]}"}}', f"bearer {'.'.join(keys[2:])} end", f"http://a/?Key={keys[0]}&b={keys[1]}=="]
    docs = documents(spark, texts)
    found = secrets.candidates(docs)
    rows = {(r.doc_id, r.word_no, r.match_no): (r.candidate, r.lead) for r in found.collect()}
    assert rows == {
        (0, 0, 0): (keys[0], '{"id":"'),
        (0, 0, 1): (keys[1], '","secret":"'),
        (1, 1, 0): (keys[2], ""),
        (1, 1, 1): (keys[3], "."),
        (1, 1, 2): (keys[4], "."),
        (2, 0, 0): (f"Key={keys[0]}", "http://a/?key="),
        (2, 0, 1): (f"b={keys[1]}==", "&b="),
    }
    assert secrets.secrets(docs, found.withColumn("label", F.lit(1))).count() == 7


def test_toxicity_on_held_out_documents(spark):
    # Made up: nonsense words stand for insults.
    insults = ["grubblewort", "snorkfane", "blatherpox", "mudwhistle", "dregmonger", "sloptrickle", "vexgoblin", "crudlefist"]
    rng = random.Random(3)
    bad = [i % 4 == 0 for i in range(1200)]
    texts = [" ".join(rng.sample([*prose(i, 30).split(), *(rng.sample(insults, 4) if b else [])], 30)) for i, b in enumerate(bad)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()}
    assert {1200, 1201} <= kept
    assert sum((i in kept) == bad[i] for i in range(1200)) < 40
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 1202


def test_conversations_read_back_exactly(spark):
    # Made up chat turns with control strings, escapes, nulls, ties and repeated rows.
    rows = [(1, 1, "assistant", "\\<turn>ok</turn>\\"), (1, 0, "user", "<\\says>"), (2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, VOCABULARY)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted, VOCABULARY).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\n<\\says>\nassistant\n\\<turn>ok</turn>\\\n")
    assert found[1].loss_sha256 == digest("\\<turn>ok</turn>\\") and found[1].loss_chars == 17
    assert found[2].n_turns == 3 and found[2].loss_chars == 0
    assert not re.search("<turn>|<says>|</turn>", chat.escaped("<turn></turn><says>"))


def test_pipeline_runs_on_odd_documents(spark, tmp_path):
    documents(spark, [*ODD_TEXTS, *(prose(i, 80) for i in range(20))]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 10
