"""Token counts of prefixes against the tokenizer library.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm import token_counts

PARTS = ["we're", "'re", "I'LL", "'", "  ", "\n\n", " \n", "\t", "é", "über", "漢字", "🙂", "<|endoftext|>", "<|endo", "123", "-----",
         " quick", "brown", "\xa0", "\x1c", "\x85", "!!'ve", "http://x.y/z?q=1", "aaaaaaaaaaaaaaaaaaaa", "՘", "      ", "don't."]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_counts.default_tokenizer())


def test_every_prefix_has_the_count_of_the_library(library):
    counter, draw = token_counts.PrefixCounter(token_counts.load_tokenizer(token_counts.default_tokenizer())), random.Random(4)
    for _ in range(150):
        text = "".join(draw.choices(PARTS, k=draw.randint(1, 10)))
        prefixes = [text[:n] for n in range(1, len(text) + 1)]
        assert counter.counts(text).tolist() == [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]


def test_stored_steps_answer_budget_questions(spark, library):
    texts = {1: "The quick brown fox, über alles: 漢字 and 'more' words", 2: None, 3: "", 4: "word " * 5_000, 5: "z" * 70_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items(), (1, texts[1])]], "doc_id long, text string, n_tokens string")
    counted = token_counts.count_prefixes(docs, token_counts.default_tokenizer())
    steps = F.col("token_steps")
    rows = counted.select("doc_id", "n_tokens", token_counts.tokens_in_prefix(steps, 9).alias("nine"), token_counts.longest_prefix(steps, 7).alias("fits")).collect()
    assert len(rows) == 6
    direct = token_counts.fit_budget(docs, token_counts.default_tokenizer(), 7).collect()
    assert [tuple(r) for r in direct] == [(r["doc_id"], r["n_tokens"], r["fits"]) for r in rows]
    tokens = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["n_tokens"], r["nine"]) == (tokens(text), tokens(text[:9]))
        assert tokens(text[:r["fits"]]) <= 7 and all(tokens(text[:n]) > 7 for n in range(r["fits"] + 1, min(r["fits"] + 30, len(text) + 1)))
    assert token_counts.count_prefixes(docs.limit(0), token_counts.default_tokenizer()).count() == 0
