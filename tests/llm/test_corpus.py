"""Corpus operators against brute force, exact round trips and odd rows.  All texts are made up."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from lapsewise.llm import exact_copies, language, licenses, mixing, ngram_model, personal_data, pieces, simhash
from lapsewise.llm import spot_signatures, url_filter

ENGLISH = "the quick brown fox jumps over the lazy dog while the old man and the sea are at rest"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und die alte frau schläft noch immer"
ROWS = [
    (1, ENGLISH, "en", "a"), (2, GERMAN, "de", "b"), (3, None, None, None), (4, "", "en", "a"),
    (5, ENGLISH.replace(" ", "  \t"), "en", "a"), (6, ENGLISH + " again", None, "a"), (7, "123 456 !", None, "b"),
    (8, GERMAN * 300, "de", "b"), (9, "a" * 70_000, "en", None), (10, "mail jo@example.com or +1 (275) 555-5927, 4539 1488 0343 6467, 10.0.0.1 é", "en", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").withColumn("copy_no", F.lit("x")).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_language(docs, none):
    found = by_id(language.identify(docs, language.learn_profiles(docs)))
    assert {i: found[i]["lang_pred"] for i in (1, 2, 3, 4, 6, 7, 8)} == {1: "en", 2: "de", 3: "und", 4: "und", 6: "en", 7: "und", 8: "de"}
    assert sorted(r["doc_id"] for r in language.keep_identified(docs).collect()) == [1, 2, 5, 6, 8, 9, 10]
    assert language.keep_identified(none).count() == 0


def test_exact_copies(docs, none):
    found = by_id(exact_copies.assign_groups(docs))
    assert {i for i, r in found.items() if not r["kept"]} == {4, 5}
    assert (found[5]["keep_id"], found[5]["group_size"], found[4]["keep_id"]) == (1, 2, 3)
    assert found[5]["text_sha256"] == hashlib.sha256(ENGLISH.encode()).hexdigest()
    twice = docs.unionByName(docs)
    assert exact_copies.drop_copies(twice).count() == 8
    assert exact_copies.drop_copies(none).count() == 0


def test_mixing(spark, docs, none):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(many, {"small": 1, "large": 1}).groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in counts.values()) and len(counts) == 2
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.5)).alias("x")).first()["x"]
    assert steps[:3] == pytest.approx([math.exp(-2.5) * s for s in (1, 3.5, 6.625)]) and steps[-1] == pytest.approx(1)
    assert mixing.mix_sources(docs).columns == ["doc_id", "text", "lang", "source", "copy_no"]
    assert mixing.mix_sources(none).count() == 0


def test_language_model(docs, none):
    held = F.col("doc_id").isin(6, 7)
    found = by_id(ngram_model.score_texts(docs, held))
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, *_ in ROWS}
    counts = Counter(w for i, ws in tokens.items() if i not in (6, 7) for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    assert found[6]["score"] > found[6]["base_score"]
    assert ngram_model.score_texts(none, held).count() == 0


def _simhash(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links(spark, docs, none):
    found = by_id(simhash.near_copies(docs))
    assert all(int(found[i]["fingerprint"], 16) == _simhash(t) for i, t, *_ in ROWS)
    assert found[5]["component_id"] == 1 and found[4]["component_id"] == 3
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40).tolist()
    bits = [b ^ sum(1 << int(x) for x in rng.choice(63, rng.integers(0, 9), replace=False)) for b in base for _ in range(12)]
    root = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 4 and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    prints = spark.createDataFrame(list(enumerate(bits)), "id long, bits long")
    groups = {r["bits"]: r["id"] for r in simhash.fingerprint_components(prints).collect()}
    assert [groups[b] for b in bits] == root
    assert simhash.drop_near_copies(docs.unionByName(docs)).count() == len({r["component_id"] for r in found.values()})
    assert simhash.drop_near_copies(none).count() == 0


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 3)
    rng = np.random.default_rng(2)
    bits = sorted({int(sum(1 << int(x) for x in rng.choice(63, 3, replace=False))) for _ in range(60)})
    prints = spark.createDataFrame(list(enumerate(bits)), "id long, bits long")
    found = {r["bits"]: r["id"] for r in simhash.fingerprint_components(prints).collect()}
    near = [(a, b) for a in bits for b in bits if (a ^ b).bit_count() <= 4]
    assert near and all(found[a] == found[b] for a, b in near)


def test_signatures(docs, none):
    found = by_id(spot_signatures.compare_with_edits(docs))
    texts = {i: t or "" for i, t, *_ in ROWS}
    order = sorted(texts, reverse=True)
    for at, i in enumerate(order):
        text, after = texts[i], texts[order[(at + 1) % len(order)]]
        half = len(text) // 2
        assert found[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
    assert found[1]["fingerprint"] == found[5]["fingerprint"] and found[6]["near_next"] > 0.5
    longer = docs.where("doc_id in (1, 2)").unionByName(docs.where("doc_id = 1").withColumn("doc_id", F.lit(20).cast("long")).withColumn("text", F.concat("text", F.lit(" and then some more words"))))
    assert {(r["a"], r["b"]) for r in spot_signatures.near_copies(longer, 0.5).collect()} == {(1, 20)}
    assert spot_signatures.compare_with_edits(none).count() == 0


def test_personal_data(docs, none):
    found = by_id(personal_data.find_personal_data(docs))
    text = ROWS[-1][1]
    spans = [("email", "jo@example.com"), ("phone", "+1 (275) 555-5927"), ("card", "4539 1488 0343 6467"), ("ip", "10.0.0.1")]
    want = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in spans)
    assert found[10]["base_sha256"] == hashlib.sha256(want.encode()).hexdigest() and found[10]["spans"] == want
    assert found[3]["spans"] == "" and len(found) == len(ROWS)
    assert personal_data.find_personal_data(none).count() == 0


def test_phone_numbers_without_a_prefix(spark):
    # All numbers are made up for the test.
    texts = [f"tel +1 ({200 + i}) 555-{1000 + i} from 10.0.{i}.7 in room {10 + i % 80}-{i % 90 + 10} on 2024-01-{i % 28 + 1:02d} 10:30" for i in range(200)]
    wanted = {200: "555-123-4567", 201: "(555) 123-4567", 202: "555.123.4567"}
    texts += [f"call {v} on 2023-11-05 12:00 or +1 (275) 555-5927" for v in wanted.values()]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        phones = [s for s in found[i]["spans"].split(",") if s.startswith("phone")]
        values = [text[int(a):int(b)] for _, a, b in (s.split(":") for s in phones)]
        assert values == ([wanted[i], "+1 (275) 555-5927"] if i in wanted else [f"+1 ({200 + i}) 555-{1000 + i}"])
        assert found[i]["n_phone"] == 1


def test_pieces_equal_the_library(docs, none):
    path = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(docs, path).cache()
    for i, r in by_id(encoded).items():
        assert r["piece_ids"] == library.encode(ROWS[i - 1][1] or "") and r["round_trip"] in (True, None)
    decoded = by_id(pieces.decode_pieces(encoded, path))
    assert all(decoded[i]["text"] == (t or "") for i, t, *_ in ROWS)
    assert pieces.encode_texts(none, path).count() == 0


def test_licenses():
    assert licenses.scan("Text.\nLicensed under the Apache License, Version 2.0.\nMore")[0] == ["Apache-2.0"]
    assert licenses.scan("Permission is hereby granted, free of charge, to any person obtaining a copy of this software.")[0] == []
    assert licenses.scan("Licensed under CC BY-NC 4.0.\nReleased under the MIT License.")[0] == ["CC-BY-NC-4.0", "MIT"]
    assert licenses.scan(None) == ([], [], 0)


def test_url_rules(spark):
    urls = ["https://www.Example.com/en/1?x", "http://a.example.com/en/2", "https://x.net/es/3#t", "https://x.net/de/3", "nothing", None, "http://xexample.com/en/", "http://b.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1][2:] == ("example.com/en/", "block") and found[2][2:] == ("net/es/", "block")
    assert found[3][2:] == (None, "allow") and found[4][:3] == ("", "", None) and found[5][:3] == ("", "", None)
    assert found[6][2:] == ("com/", "allow") and found[7][2] is None
    assert url_filter.filter_urls(pages.where("page_id < 0")).count() == 0
