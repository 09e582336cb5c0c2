"""The document operators against plain statements of their rules, on small made-up rows."""

import gzip
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lotlens.llm import bpe, decontamination, fingerprints, personal_data, quality, sharding, simhash, toxicity, warc

WORDS = [f"w{i}" for i in range(60)]
SCHEMA = "doc_id long, text string, _doc string, slot int"
ODD = [(None, None, "x", 1), (7, "", "x", 1), (8, "same text", "x", 1), (8, "same text", "x", 1), (None, "no id", "x", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_passages_are_found_to_the_word(spark, odd, none):
    bench = spark.createDataFrame([(1, " ".join(WORDS[:20])), (2, "Short Item here"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "start " + " ".join(WORDS[3:17]).upper() + " end"), (2, "a short item HERE too"), (3, " ".join(WORDS[:12]))], "doc_id long, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.find_contamination(docs, bench).collect()}
    assert rows == {1: (16, 14, ["1"], True), 2: (5, 3, ["2"], True), 3: (12, 0, [], False)}
    assert decontamination.find_contamination(odd, bench).count() == len(ODD)
    assert decontamination.find_contamination(none, bench).count() == 0


def test_dotted_greek_passages_are_found(spark):
    text = " ".join(f"ΟΣ.Α{i}" for i in range(10))
    items, docs = spark.createDataFrame([("q", text)], "item_id string, text string"), spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert decontamination.find_contamination(docs, items).first().n_hit == 20


def test_near_duplicates_share_a_component(spark, odd, none):
    prints = spark.createDataFrame([(0,), (0b111,), (0b111111,), (1 << 62,), (-1,)], "print long")
    assert {tuple(r) for r in simhash.links(prints).collect()} == {(0, 7), (7, 63), (0, 1 << 62)}
    rows = simhash.group_near_duplicates(odd).collect()
    assert len(rows) == len(ODD) and {r.component_id for r in rows if r.print == 0} == {7}
    assert simhash.keep_first_copies(odd).count() == 3
    assert simhash.group_near_duplicates(none).count() == 0


def test_groups_with_the_same_first_id_each_keep_a_text(spark):
    a, b = " ".join(WORDS[:40]), " ".join(f"other{i}" for i in range(40))
    docs = spark.createDataFrame([(1, a), (1, b), (2, a), (3, b)], "doc_id long, text string")
    assert sorted(r.text for r in simhash.keep_first_copies(docs).collect()) == sorted([a, b])


def test_shards_hold_every_row_once(spark, odd, none, tmp_path):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    rows = sharding.write_shards(docs, f"{tmp_path}/a", shards=4, bucket_bytes=9000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {250, 251}
    assert sharding.write_shards(odd, f"{tmp_path}/b").count() == len(ODD)
    named = odd.selectExpr("doc_id", "text", "1 AS place", "2 AS total", "3 AS start", "4 AS slot", "5 AS row")
    assert {tuple(r)[2:6] for r in sharding.write_shards(named, f"{tmp_path}/c", shards=1).collect()} == {(1, 2, 3, 5)}
    assert sharding.write_shards(none, f"{tmp_path}/d").count() == 0


def test_personal_data_places(spark, odd, none):
    # Made up for the test; none of these exist.
    text = "é mail a.b@c.example, ip 10.0.0.256 or 10.0.0.25, card 4111-1111 1111 1111, tel +49 (30) 1234567."
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start:s.end] for s in row.base] == ["a.b@c.example", "10.0.0.25", "4111-1111 1111 1111", "+49 (30) 1234567"]
    assert personal_data.find_personal_data(odd).count() == len(ODD) and personal_data.find_personal_data(none).count() == 0


def test_disguised_addresses_are_found_whole(spark):
    # Made up for the test; none of these exist.
    texts = ["write to john.doe (at) mail.some.example.com today", "mail jane[at]post (dot) example (dot) org.", "call 0301 234 56789 now", "meet (at) noon"] * 20
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {texts[r.doc_id]: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows}
    assert list(found[t] for t in texts[:4]) == [["john.doe (at) mail.some.example.com"], ["jane[at]post (dot) example (dot) org"], ["0301 234 56789"], []]


def test_base_spans_of_long_texts_equal_a_plain_search(spark):
    """Thousands of made-up addresses and numbers in one text, against Python's own search."""
    text = " ".join(f"ü{i} mail a{i}@b.c{i}.example or 10.0.{i % 300}.7," for i in range(20_000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    hosts = [m.span() for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if max(map(int, m[0].split("."))) < 256]
    for kind, expected in ((0, mails), (1, hosts)):
        assert [(s.start, s.end) for s in row.base if s.kind == kind] == expected


def test_toxic_words_are_learned_and_unmasked(spark):
    rows = [(i, f"some plain words number{i} " + ("grumblefoot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table, table)
    automaton = lexicon.automaton()
    assert toxicity.abuse("GRUMBLEF00T!", automaton) > 0
    assert toxicity.abuse("plain words", automaton) == toxicity.abuse(None, automaton) == 0
    assert toxicity.abuse("grumblefoot", toxicity.Lexicon(lexicon.weights, ("grumblefoot",)).automaton()) == 0


def test_long_clean_texts_pass(spark):
    rows = [(i, f"some plain words number{i} " + ("grumblefoot" if i % 4 == 0 or i == 1 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table, table)
    clean = " ".join(text for _, text, toxic in rows if not toxic) * 100
    assert len(clean) > 300_000
    texts = spark.createDataFrame([(0, clean), (1, rows[0][1]), (2, " ".join(text for _, text, toxic in rows if toxic) * 100)], "id long, text string")
    assert [r[1] >= 0.3 for r in texts.select("id", toxicity.toxicity(F.col("text"), lexicon)).orderBy("id").collect()] == [False, True, True]


def test_likeness_follows_generalised_jaccard(spark, odd, none):
    """Also where one word outweighs all others, and where only its count differs."""
    some = lambda a, b: [f"a{i}" for i in range(a, b)]
    pairs = [(some(0, 900), some(300, 1200)), (["x"] * 1000 + some(0, 100), ["x"] * 1000 + some(100, 200)), (["x"] * 30, ["x"] * 90), (some(0, 50), some(50, 100))]
    # Each pair is made anew with other words many times, so that the mean shows the chance of equal samples.
    rows = [(p, k, *(" ".join(f"{w}r{k}" for w in text) for text in pair)) for p, pair in enumerate(pairs) for k in range(60)]
    df = spark.createDataFrame(rows, "pair int, k int, a string, b string")
    prints = [fingerprints.fingerprints(df, side, ["pair", "k"]).withColumnRenamed("fingerprint", side) for side in "ab"]
    near = prints[0].join(prints[1], ["pair", "k"]).groupBy("pair").agg(F.avg(fingerprints.likeness("a", "b")).alias("near")).collect()
    for r in near:
        a, b = map(Counter, pairs[r.pair])
        assert abs(r.near - (a & b).total() / (a | b).total()) < 0.05
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(odd, "text", ["doc_id", "text"]).collect()}
    assert found[7] == [] and len(found[8]) == fingerprints.SAMPLES
    assert fingerprints.fingerprints(none, "text", ["doc_id"]).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "<p>é</p>"), (1, "u v", "<p>é</p>"), (2, None, None), (4, "u", "x" * 3_000_000)], "page_id long, url string, html string")
    archives = warc.normalise_archives(warc.write_archives(pages, f"file://{tmp_path}"))
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(archives).collect()}
    assert rows == {1: (9, "response", None), 3: (9, "revisit", 1), 2: (0, "response", None), 4: (3_000_000, "response", None)}
    assert b"\r\nWARC-Profile: " in warc.record(3, "u", b"x", refers_to=1) and b"WARC-Profile" not in warc.record(1, "u", b"x")
    first = archives.first()
    at, size = map(int, open(first["index"].removeprefix("file://")).readline().split())
    assert gzip.decompress(open(first.archive.removeprefix("file://"), "rb").read()[at:at + size]).startswith(b"WARC/1.1")


def test_ranking_prefers_the_better_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS, 50)) if i % 3 else "BUY!! " * 40, int(bool(i % 3))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality.learn_ranking(table.where("doc_id < 200"), table)
    scored = table.where("doc_id >= 200").select("quality", quality.quality(F.col("text"), ranking).alias("s")).collect()
    assert all((r.s >= 0.3) == bool(r.quality) for r in scored)


def test_token_ids_equal_the_public_library(spark, odd, none):
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", "Hello  world\n\n  x", "naïve übergrößenträger 12345", "a" * 5000, "🙂🙃 <|endoftext|>", " \t"]
    rows = bpe.tokenize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded).decode() == texts[r.doc_id]
    assert len(bpe.tokenize(odd, ranks).collect()) == len(ODD) and not bpe.tokenize(none, ranks).collect()


def test_quality_is_learned_from_every_label(spark, monkeypatch):
    # Groups of 20 documents. Invented texts: the one bad document in each 50 shouts.
    monkeypatch.setattr(quality, "GROUP", 20)
    rows = [(i, "WIN!!! " * 9 if i % 50 == 0 else f"The valve {i} was checked, and it closes well.", int(i % 50 != 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    features = table.select("doc_id", (F.col("quality") == 1).alias("good"), quality._described(F.col("text")).alias("x"))
    groups = quality._groups(features, 392, 8).collect()
    assert len(groups) == 20 and sum(sum(g.good) for g in groups) == 392 and all(any(g.good) and not all(g.good) for g in groups)
    ranking = quality.learn_ranking(table, table)
    scored = table.select("quality", quality.quality(F.col("text"), ranking).alias("s")).collect()
    assert all((r.s >= 0.3) == bool(r.quality) for r in scored)
