"""Exact token counts of every prefix of a text.

Byte-pair encoding has a useful property: a sequence of tokens is the encoding
of its text exactly if each neighbouring pair is the encoding of the pair's
text.  So every prefix has one last token, and its count is one more than
that of the prefix in front of this token.  One pass of dynamic programming
gives the counts of all prefixes, and truncation and budget questions are then
answered from the stored counts, without encoding again.

Words repeat, and no token reaches over the start of a word, so the counts
inside a word are kept for words seen before.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from lapsewise.llm.common import read_table
from lapsewise.session import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that fit into the model's context.
TOKEN_LIMIT = 512
#: Words whose counts a worker keeps; beyond, those that did not occur lately are dropped.
KEPT_WORDS = 400_000
#: Pairs of tokens of which a worker keeps whether they may follow each other.
KEPT_PAIRS = 1_000_000
#: Longer words are counted each time they occur.
KEPT_LENGTH = 64
#: Characters of text whose counts leave a task together.
BATCH_CHARS = 2_000_000
#: White space as the tokenizer's word pattern knows it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters of most texts; a word of these alone, with signs or white space behind, is a part of its own.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: The word pattern cuts these endings off as a whole, so their first two characters alone are two words.
LATE_ENDINGS = ("'re", "'ve", "'ll")
#: The state in front of a word.
START = 1 << 30


def load_tokenizer(path: str) -> dict:
    """``merges`` in order and ``special`` strings of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    model, words = found["model"], found["pre_tokenizer"]
    plain = found["normalizer"] is None and not any(
        model[k] for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    special = found["added_tokens"]
    bare = not any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip"))
    if not (plain and bare and words["type"] == "ByteLevel" and words["use_regex"] and not words["add_prefix_space"]):
        raise ValueError("only byte-level BPE is supported, with the standard word pattern and no normaliser")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return {"merges": merges, "special": [t["content"] for t in special]}


def _byte_characters() -> list[str]:
    """The character that stands for each byte: visible ones for themselves, the others from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def _at_ends(counts: list[int], text: str) -> list[int]:
    """From the counts after each byte, those after each character."""
    return [counts[end - 1] for end in accumulate(len(c.encode()) for c in text)]


class PrefixCounter:
    """Counts the tokens of every prefix with the tables of :func:`load_tokenizer`."""

    def __init__(self, tokenizer: dict):
        self.rank = {pair: i for i, pair in enumerate(tokenizer["merges"])}
        self.tokens = _byte_characters() + ["".join(pair) for pair in self.rank]
        self.ending = ahocorasick.Automaton()
        for code, token in enumerate(self.tokens):
            self.ending.add_word(token, (len(token), code))
        self.ending.make_automaton()
        self.special = re.compile("|".join(map(re.escape, tokenizer["special"])) or r"(?!)")
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.words = re.compile(f" ?[{LETTERS}]+(?=[{SPACE}.,;:!?]|\\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.plain = re.compile(f" ?[{LETTERS}]+")
        self.codes = str.maketrans({chr(b): c for b, c in enumerate(_byte_characters())})
        self.gap = re.compile(f"[{SPACE}]*")
        self.follows: dict[int, bool] = {}
        self.kept: dict[str, bytes] = {}
        self.kept_before: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """The text's tokens by merging neighbours in the order of the merges, leftmost first."""
        parts, never = list(text), len(self.rank)
        while len(parts) > 1:
            ranks = [self.rank.get(pair, never) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: int, code: int) -> bool:
        pair = [self.tokens[c] for c in (before, code) if c != START]
        if len(self.follows) >= KEPT_PAIRS:
            self.follows.clear()
        fits = self.follows[before << 32 | code] = self._merged("".join(pair)) == pair
        return fits

    def _of_bytes(self, part: str) -> list[int]:
        """Counts of all prefixes of a part that the word pattern keeps whole, one character a byte."""
        last, counts = [-1] * len(part) + [START], [0] * (len(part) + 1)  # by end; index -1 is the start
        follows = self.follows
        for end, (length, code) in self.ending.iter(part):  # longest first at each end
            if last[end] < 0:
                if length > 1:  # where no longer token fits, the single byte does
                    pair = last[end - length] << 32 | code
                    if (fits := follows.get(pair)) is None:
                        fits = self._may_follow(last[end - length], code)
                    if not fits:
                        continue
                last[end], counts[end] = code, counts[end - length] + 1
        return counts[:-1]

    def _of_word(self, word: str) -> bytes:
        """Counts after each character of a word and the white space in front of it, as 32-bit integers."""
        if self.plain.fullmatch(word):
            counts = self._of_bytes(word.encode().decode("latin-1").translate(self.codes))
            return array("i", counts if word.isascii() else _at_ends(counts, word)).tobytes()
        counts, base = [], 0
        for part, (start, end) in self.split(word):
            found = self._of_bytes(part)
            if len(part) > end - start:
                found = _at_ends(found, word[start:end])
            if part in LATE_ENDINGS:
                found[1] = 2
            counts += [base + n for n in found]
            base = counts[-1]
        gap = self.gap.match(word).end()
        if 1 < gap < len(word):  # white space at the end of a prefix stays whole, in front of a word it does not
            counts[gap - 1] = self._of_bytes("".join(part for part, _ in self.split(word[:gap])))[-1]
        return array("i", counts).tobytes()

    def _keep(self, word: str) -> bytes:
        """The counts of a word that did not occur lately."""
        counts = self.kept_before.get(word)
        if counts is None:
            counts = self._of_word(word)
        if len(word) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT_WORDS // 2:
                self.kept_before, self.kept = self.kept, {}
            self.kept[word] = counts
        return counts

    def _of_plain(self, text: str) -> np.ndarray:
        words = self.words.findall(text)
        found = [self.kept.get(word) or self._keep(word) for word in words]
        counts = np.frombuffer(b"".join(found), dtype=np.int32)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        total = counts[np.cumsum(lengths) - 1]
        return counts + np.repeat(np.cumsum(total) - total, lengths).astype(np.int32)

    def counts(self, text: str | None) -> np.ndarray:
        """Tokens of the text's first 1, 2, ... characters; empty for a null or empty text."""
        found, base, at = [], 0, 0
        for special in self.special.finditer(text or ""):
            # Until its last character is there, a special string is plain text behind the text in front of it.
            plain = self._of_plain(text[at:special.end() - 1])
            before = plain[special.start() - at - 1] if special.start() > at else 0
            found += [plain + base, np.array([base + before + 1], dtype=np.int32)]
            base, at = int(found[-1][0]), special.end()
        if text and at < len(text):
            found.append(self._of_plain(text[at:]) + np.int32(base))
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int32)


_made: dict[int, PrefixCounter] = {}


def _counter(shared) -> PrefixCounter:
    """One counter for each worker process and tokenizer, with the words it has met."""
    key = shared._jbroadcast.id() if getattr(shared, "_jbroadcast", None) else id(shared)
    if key not in _made:
        _made.clear()
        _made[key] = PrefixCounter(shared.value)
    return _made[key]


def _counted(docs: DataFrame, tokenizer_path: str, text: str, keep: tuple[str, ...], column: str,
             answer: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and a column with what ``answer`` reads from the counts of some texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    schema = docs.select(*keep).schema.add("n_tokens", "long").add(column, T.ArrayType(T.IntegerType()) if column == "token_steps" else "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for batch in batches:
            counts, start, held = [], 0, 0
            for i, text in enumerate(batch.column(batch.num_columns - 1), 1):
                counts.append(counter.counts(text.as_py()))
                held += len(counts[-1])
                if held >= BATCH_CHARS or i == batch.num_rows:
                    totals = pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64())
                    rows = batch.slice(start, i - start).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*rows, totals, answer(counts)], names=[*keep, "n_tokens", column])
                    counts, start, held = [], i, 0

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def count_prefixes(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, its whole text's ``n_tokens`` and ``token_steps``.

    ``token_steps`` has an entry for each character: by how much the count
    changes when the text goes on to include it, which can be less than zero.
    Few values occur, so Parquet stores a step in a few bits.  Null and empty
    texts have no steps and no tokens; repeated rows are counted each.
    """
    def steps(counts: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0] + [len(c) for c in counts])
        found = np.concatenate([np.diff(c, prepend=np.int32(0)) for c in counts])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))

    return _counted(docs, tokenizer_path, text, keep, "token_steps", steps)


def fit_budget(docs: DataFrame, tokenizer_path: str, budget: int, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, its ``n_tokens`` and ``fitting_chars``.

    The latter is the length of the longest prefix with at most ``budget``
    tokens, as :func:`longest_prefix` gives it, for when the counts themselves
    need not be stored.
    """
    def longest(counts: list[np.ndarray]) -> pa.Array:
        return pa.array([int(np.flatnonzero(c <= budget)[-1]) + 1 if (c <= budget).any() else 0 for c in counts], pa.int64())

    return _counted(docs, tokenizer_path, text, keep, "fitting_chars", longest)


def tokens_in_prefix(steps: Column, chars: Column | int) -> Column:
    """How many tokens the first ``chars`` characters have."""
    chars = chars if isinstance(chars, Column) else F.lit(chars)
    return F.aggregate(F.slice(steps, F.lit(1), chars), F.lit(0), lambda n, step: n + step)


def longest_prefix(steps: Column, budget: Column | int) -> Column:
    """Length in characters of the longest prefix with at most ``budget`` tokens."""
    budget = budget if isinstance(budget, Column) else F.lit(budget)
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"), F.lit(0).alias("best"))

    def read(seen: Column, step: Column) -> Column:
        n, at = seen["n"] + step, seen["at"] + 1
        return F.struct(n.alias("n"), at.alias("at"), F.when(n <= budget, at).otherwise(seen["best"]).alias("best"))

    return F.aggregate(steps, start, read, lambda seen: seen["best"])


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and where to cut it so that it fits into the token limit."""
    docs = read_table(spark, data_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = fit_budget(docs, default_tokenizer(), TOKEN_LIMIT, keep=("doc_id", "n_bytes"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_chars")
