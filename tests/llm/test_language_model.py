"""The language model's score against the same model in plain counts.  All texts are made up."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lapsewise.llm import ngram_model


def plain_scores(texts, held_out):
    words = {i: [*t.lower().split(), None] for i, t in texts.items()}
    training = [w for i, w in words.items() if i not in held_out]
    count = [Counter(), Counter(), Counter()]
    for w in training:
        w = ["<start>", *w]
        for size in range(3):
            count[size].update(tuple(w[k - size:k + 1]) for k in range(max(size, 1), len(w)))
    n, vocabulary, starts = sum(count[0].values()), len(count[0]), len(training)

    def total(context):
        return starts if context == ("<start>",) else count[len(context) - 1][context]

    weight = []
    for size in (1, 2):
        tokens, single = defaultdict(int), defaultdict(int)
        for gram, c in count[size].items():
            if size == 1 or total(gram[:-1]) > 1:
                tokens[total(gram[:-1]).bit_length()] += c
                single[total(gram[:-1]).bit_length()] += c == 1
        weight.append({k: (single[k] + 1) / (tokens[k] + 2) for k in tokens})

    def chance(gram):
        if len(gram) == 1:
            return (count[0][gram] + 1) / (n + vocabulary + 1)
        seen, shorter = total(gram[:-1]), chance(gram[1:])
        if seen < len(gram) - 1:
            return shorter
        back = weight[len(gram) - 2][seen.bit_length()]
        return (1 - back) * count[len(gram) - 1][gram] / seen + back * shorter

    return {i: sum(math.log10(chance(tuple(["<start>", *w][max(0, k - 1):k + 2]))) for k in range(len(w))) for i, w in words.items()}


def test_scores_are_those_of_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 400)
    draw = random.Random(8)
    texts = {i: " ".join(draw.choices("a b c d e f g h".split(), [9, 5, 4, 3, 2, 1, 1, 1], k=draw.randint(0, 60))) for i in range(60)}
    texts[60] = "c a b d x y a b c a b"
    held_out = {3, 17, 60}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in ngram_model.score_texts(rows, F.col("doc_id").isin(*held_out)).collect()}
    assert found == pytest.approx(plain_scores(texts, held_out), rel=1e-3)
