"""Periodic runs against a comparison at every lag.  All texts are made up."""

import random

import numpy as np
import pytest

from lapsewise.llm import periodic_runs
from lapsewise.llm.common import mix


def runs_at_every_lag(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted([s, n, p] for (s, n), p in found.items())


def repetitive_words(draw):
    words = []
    for _ in range(draw.randint(1, 12)):
        if words and draw.random() < 0.6:
            back = draw.randint(1, min(len(words), 60))
            for _ in range(draw.randint(1, 90)):
                words.append(words[-back])
        else:
            words += [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.randint(1, 8))]
    return words


@pytest.mark.parametrize("lags", [1, 3, 7, 31])
def test_runs_are_those_of_a_full_comparison(lags):
    draw = random.Random(lags)
    for _ in range(120):
        words, least = repetitive_words(draw), draw.choice([2, 12])
        found = periodic_runs.find_runs(mix(np.array(words, dtype=np.uint64)), min_length=least, lags=lags).tolist()
        assert sorted(found) == runs_at_every_lag(words, least)


def test_texts_keep_one_period_of_each_run(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    texts = [(1, "start " + "a b c " * 5 + "end"), (2, None), (3, ""), (4, f"{passage}\n{passage}\t{passage} tail"), (5, "no run here"), (5, "x " * 20_000)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, runs string").coalesce(1)
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.collapse_runs(docs).collect()]
    assert found == [(1, [(1, 15, 3)], "start a b c end"), (2, [], ""), (3, [], ""), (4, [(0, 120, 40)], passage + " tail"),
                     (5, [], "no run here"), (5, [(0, 20_000, 1)], "x")]
    summary = {r["doc_id"]: r for r in periodic_runs.summarise_runs(docs.where("doc_id < 5")).collect()}
    assert tuple(summary[4])[1:6] == (1, 0, 120, 40, 3000) and summary[2]["start"] is None and summary[2]["n_runs"] == 0
    assert periodic_runs.summarise_runs(docs.limit(0)).count() == 0
