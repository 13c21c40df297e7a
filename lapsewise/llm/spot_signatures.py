"""Document fingerprints from SpotSigs signatures.

A signature starts at a very common word (an anchor) and is made of the next
content words after it.  Navigation and headers hold few common words, so the
set of signatures follows a text's prose.  The start of a text is an anchor
too, which gives every text with a word a signature.  A fingerprint is the
sorted set of signature hashes; likeness is the Jaccard similarity of sets.
Sets whose lengths differ too much cannot be alike, so near copies are
searched within partitions of set length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.llm.common import lower_bytes, mix, read_table, stored, word_hashes
from lapsewise.session import ensure_checkpoint_dir

#: Very common words of English, German, French and Spanish.
ANCHORS = ("the a an is was of and to in that it for on with as be by "
           "der die das und ist in zu den ein eine im mit von für auf "
           "le la les et est un une de des en du dans pour que "
           "el los las y es una del se por con").split()
#: Content words in a signature.
CHAIN = 3
#: Documents whose texts one task sorts and pairs with their neighbours, on average.
SPAN_DOCUMENTS = 5_000


def signatures(text: str | None, anchors: np.ndarray, chain: int = CHAIN) -> np.ndarray:
    """The sorted set of 32-bit signature hashes of a text; chains cut short by its end count."""
    words = word_hashes(lower_bytes(text))
    anchor = np.isin(words, anchors)
    content = np.r_[words[~anchor], np.zeros(chain, dtype=np.uint64)]
    # An anchor's chain begins with the content word that follows it.
    first = np.unique(np.r_[0, np.flatnonzero(anchor) + 1 - np.cumsum(anchor)[anchor]]) if len(words) else np.zeros(0, np.int64)
    if not len(words):
        return np.zeros(0, dtype=np.uint32)
    h = np.zeros(len(first), dtype=np.uint64)
    for i in range(chain):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + content[first + i])
    return np.unique((h >> np.uint64(32)).astype(np.uint32))


def anchor_hashes(anchors: list[str] = ANCHORS) -> np.ndarray:
    return np.unique(word_hashes(" ".join(anchors).encode()))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, or 0 where their lengths alone rule out ``least``."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def as_text(signs: np.ndarray) -> str:
    """The fingerprint as text: eight hex digits for each signature."""
    return signs.astype(">u4").tobytes().hex()


def near_copies(docs: DataFrame, least: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pairs ``a, b, likeness`` of keys whose distinct fingerprints are at least ``least`` alike.

    Fingerprints are dealt to partitions of set length, each as wide as the
    lengths a match may span, and to the next one.  Within a partition they
    meet at their rarest signatures: two sets this much alike share one among
    the first ``(1 - least) * length + 1`` in any common order.  Equal
    fingerprints are represented by their smallest key, which is paired with
    each of the others; only these pairs have a likeness of 1.
    """
    every = stored(fingerprints(docs, text, key).where("size(signs) > 0").select(F.col(key).alias("id"), "signs"), "fingerprints")
    same = every.groupBy("signs").agg(F.min("id").alias("a"))
    copies = every.join(same, "signs").where("a < id").select("a", F.col("id").alias("b"), F.lit(1.0).alias("likeness"))
    signs = same.select(F.col("a").alias("id"), F.explode("signs").alias("sign"))
    uses = signs.groupBy("sign").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("uses", "sign"))), lambda x: x["sign"])
    prints = stored(signs.join(uses, "sign").groupBy("id").agg(rarest.alias("signs")), "signatures")
    level = F.floor(F.log(F.size("signs").cast("double")) / F.lit(-np.log(least)))
    prefix = F.slice("signs", F.lit(1), F.size("signs") - F.ceil(F.size("signs") * F.lit(least) - 1e-9).cast("int") + 1)
    placed = prints.select("id", "signs", level.alias("level"), F.explode(prefix).alias("sign"))
    left = placed.select(F.col("id").alias("a"), F.col("signs").alias("x"), F.explode(F.array(F.col("level"), F.col("level") + 1, F.col("level") - 1)).alias("level"), "sign")
    right = placed.select(F.col("id").alias("b"), F.col("signs").alias("y"), "level", "sign")
    common = F.size(F.array_intersect("x", "y"))
    alike = common / (F.size("x") + F.size("y") - common)
    return (left.join(right, ["level", "sign"]).where("a < b")
            .where(F.least(F.size("x"), F.size("y")) >= F.lit(least - 1e-9) * F.greatest(F.size("x"), F.size("y")))
            .withColumn("likeness", alike).where(F.col("likeness") >= least).select("a", "b", "likeness").unionByName(copies).distinct())


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``signs``, the sorted signatures of every row's whole text."""
    ensure_checkpoint_dir(docs.sparkSession)
    anchors = anchor_hashes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [signatures(x.as_py(), anchors).astype(np.int64) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signs, pa.list_(pa.int64()))], names=[key, "signs"])

    return docs.select(key, F.col(text).alias("__text")).mapInArrow(run, docs.select(key).schema.add("signs", T.ArrayType(T.LongType())))


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and the next text.

    The edited copy has the last half of its characters replaced by the start
    of the next text, by descending key; after the smallest key comes the
    largest.  Rows are dealt out by ranges of the key, with the first row of
    the next range added to each, so one shuffle brings neighbours together.
    Null keys come last; rows with equal keys follow each other by their text.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    parts = docs.count() // SPAN_DOCUMENTS + 1
    # Any cuts are right; these make the ranges about equal.
    cuts = docs.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<long>")
    span = F.when(F.col("id").isNull(), len(cuts)).otherwise(F.size(F.filter(bounds, lambda c: F.col("id") <= c)))
    dealt = docs.withColumn("span", span)
    # One row for each range reaches the driver: its first key, and the hash of that text.
    place = F.struct(F.col("id").isNotNull().alias("there"), "id", F.xxhash64("text").alias("hash"))
    heads = {r["span"]: r["head"] for r in dealt.groupBy("span").agg(F.max(place).alias("head")).collect()}
    spans = sorted(heads)
    moved = [(s, heads[s]["id"], heads[s]["hash"], spans[i - 1]) for i, s in enumerate(spans)]  # in a circle
    heads = F.broadcast(spark.createDataFrame(moved, "span int, head_id long, head_hash long, before int"))
    own = dealt.withColumn("follows", F.lit(False))
    guests = (dealt.join(heads, "span").where(F.col("id").eqNullSafe(F.col("head_id")) & (F.xxhash64("text") == F.col("head_hash")))
              .dropDuplicates(["span"]).select("id", "text", F.col("before").alias("span"), F.lit(True).alias("follows")))
    ranged = own.unionByName(guests).repartition("span").sortWithinPartitions("span", "follows", F.desc_nulls_last("id"), F.desc(F.xxhash64("text")))
    anchors = anchor_hashes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # a row waits for the text after it
        for batch in batches:
            out = []
            for id_, body, span_, follows in zip(*(c.to_pylist() for c in batch.select(["id", "text", "span", "follows"]).columns)):
                signs = signatures(body, anchors)
                if last is not None and last[2] == span_:
                    out.append(compared(*last[:2], last[3], body, signs))
                last = None if follows else (id_, body, span_, signs)
            yield pa.RecordBatch.from_pylist(out, schema=layout)

    def compared(id_, body: str, signs: np.ndarray, next_body: str, next_signs: np.ndarray) -> dict:
        half = len(body) // 2
        edited = body[:len(body) - half] + next_body[:half]
        edited_signs = signatures(edited, anchors)
        return {key: id_, "n_chars": len(body), "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                "fingerprint": as_text(signs), "edited_fingerprint": as_text(edited_signs),
                "near_edited": likeness(signs, edited_signs), "near_next": likeness(signs, next_signs)}

    fields = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
    layout = pa.schema([(key, pa.int64()), *fields.items()])
    return ranged.mapInArrow(run, f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they take to edits and to other texts."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
