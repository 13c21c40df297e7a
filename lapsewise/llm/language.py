"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams (one to three
letters, words padded with a space) in order of frequency.  A document's own
most frequent n-grams are ranked the same way, and the language whose profile
is least out of place wins: the distance sums, over the document's n-grams,
how far each one's rank is from its rank in the profile, or the profile
length when the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.llm.common import fold, read_table
from lapsewise.session import ensure_checkpoint_dir

UNDETERMINED = "und"
PROFILE_SIZE = 400
#: Bound on the labelled documents that a language's profile is learned from.
TRAINING_DOCUMENTS = 600
#: Characters whose n-grams are counted at a time; counts of all pieces are added up.
PIECE = 1 << 20
GAP = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or GAP where it is no letter."""
    table = np.full(0x110000, GAP, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _count(grams: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is not None:
        order = np.argsort(grams, kind="stable")
        grams, weights = grams[order], weights[order]
    else:
        grams = np.sort(grams)
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, dtype=np.int64)
    if weights is None:
        return grams[first], np.diff(np.r_[first, len(grams)])
    return grams[first], np.add.reduceat(weights, first) if len(first) else weights


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of the whole text and how often each occurs.

    An n-gram is packed into one integer, 21 bits for each letter; the gap
    beside a word counts as a letter of its own.
    """
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    codes = codes[(codes != GAP) | (np.r_[GAP, codes[:-1]] != GAP)]  # a gap is one wide
    codes = np.r_[GAP, codes, GAP, GAP]
    parts = []
    for at in range(0, len(codes) - 2, PIECE):
        a, b, c = (codes[at + i:at + i + PIECE].astype(np.int64) for i in range(3))
        a, b = a[:len(c)], b[:len(c)]
        parts.append(_count(np.concatenate([
            a[a != GAP], (a << 21 | b)[(a != GAP) | (b != GAP)], (a << 42 | b << 21 | c)[b != GAP]])))
    if len(parts) == 1:
        return parts[0]
    return _count(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties in the order of their codes."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   size: int = PROFILE_SIZE, documents: int = TRAINING_DOCUMENTS) -> dict[str, list[int]]:
    """Each language's n-grams in order of frequency.

    A language with more than ``documents`` labelled rows is learned from a
    sample of about that many, chosen by a hash of the key.  Rows without a
    label are ignored.  Only the profiles reach the driver: ``size`` numbers
    for each language.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = docs.where(F.col(lang).isNotNull())
    shares = (labelled.groupBy(F.col(lang).alias("lang")).count()
              .select("lang", (F.lit(float(documents)) / F.col("count")).alias("share")))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.lit(1_000_000)) / 1e6
    sample = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
              .join(F.broadcast(shares), "lang").where("draw < share").select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(name, []).append(ngrams(body))
            for name, parts in found.items():
                grams, counts = _count(*(np.concatenate(x) for x in zip(*parts)))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Matcher:
    """Compares documents with all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, dtype=np.int64)
        for i, name in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def match(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for the profile itself, 0 for no n-gram in common."""
        own = ranked(*ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[np.r_[self.grams, 0][at] != own] = len(self.grams)
        there = self.ranks[:, at]
        apart = np.where(there < 0, self.size, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", keep: tuple[str, ...] = ("doc_id",),
             prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """The ``keep`` columns of every row with its predicted language and score.

    A null text, or one without a letter, is ``und`` with score 0.  Repeated
    rows each get their own result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value)
        for batch in batches:
            found = [matcher.match(x) for x in batch.column(batch.num_columns - 1).to_pylist()]
            arrays = [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, prediction, score])

    schema = docs.select(*keep).schema.add(prediction, "string").add(score, "double")
    return docs.select(*[F.col(c) for c in keep], F.col(text).alias("__text")).mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    return fold(doc_id, 4) == 2


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least_score: float = 0.05) -> DataFrame:
    """Documents in a recognised language, with missing language labels filled in.

    Dropped are texts without a letter and texts whose n-grams are almost all
    foreign to every learned language (a score below ``least_score``).  If no
    language can be learned, as without any label, every text with a letter is
    kept and its label stays missing.
    """
    columns = tuple(docs.columns)
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, profiles, keep=columns, prediction="__lang", score="__score")
    kept = found.where((F.col("__lang") != UNDETERMINED) & (F.col("__score") >= least_score))
    return kept.withColumn("lang", F.coalesce("lang", "__lang")).select(*columns)
