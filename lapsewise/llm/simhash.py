"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has 64 bits; two texts are linked when theirs differ in few
bits.  To find such pairs without comparing all, a fingerprint is embedded as
the numbers of ones in its two-bit segments.  The Manhattan distance of two
such vectors never exceeds the number of differing bits, so a range join on a
grid in that space misses no link; what it finds is verified bit by bit.

The grid: of two fingerprints at most 4 bits apart, one half's vectors are at
most 2 apart, and then some grid point lies within 1 of both.  Every
fingerprint therefore enters the cells within 1 of its own, for each half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.llm.common import lower_bytes, read_table, stored
from lapsewise.llm.components import connected_components
from lapsewise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
#: The grid guarantees to find all links up to this distance.
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints with the same vector in one half, beyond which the cells nearby are refined.
CROWD = 1000
#: Tables of refined cells up to this size are broadcast; a larger one is joined by shuffling.
BROADCAST_CELLS = 50_000
_PIECE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash over the XXH64 hashes of all word shingles, repeats included.

    A text of fewer words has one shingle, an empty or null one none and the
    fingerprint 0.
    """
    parts = lower_bytes(text).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_digest
    for at in range(0, len(last), _PIECE):
        spans = zip(starts[at:at + _PIECE].tolist(), last[at:at + _PIECE].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), dtype=np.uint8)
        ones += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", keep: tuple[str, ...] = ("doc_id",),
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns of every row and its fingerprint as a signed 64-bit integer."""
    ensure_checkpoint_dir(docs.sparkSession)
    at = keep.index(text) if text in keep else len(keep)
    given = docs.select(*keep) if text in keep else docs.select(*keep, F.col(text).alias("__text"))
    schema = docs.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), words) for x in batch.column(at)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(found)], names=[*keep, name])

    return given.mapInArrow(run, schema.add(name, "long"))


def _ones(bits: Column, segments: range) -> Column:
    """The number of ones in each of these two-bit segments, two bits for each number."""
    part = F.shiftrightunsigned(bits, 2 * segments.start).bitwiseAND(F.lit(4 ** len(segments) - 1))
    odd = F.lit((4 ** len(segments) - 1) // 3)
    return part.bitwiseAND(odd) + F.shiftrightunsigned(part, 1).bitwiseAND(odd)


def _around(ones: Column, segments: range) -> Column:
    """The grid points within 1 of a vector, itself first."""
    count = [F.shiftrightunsigned(ones, 2 * i).bitwiseAND(F.lit(3)) for i in range(len(segments))]
    up = [F.when(n < 2, ones + F.lit(4 ** i)) for i, n in enumerate(count)]
    down = [F.when(n > 0, ones - F.lit(4 ** i)) for i, n in enumerate(count)]
    return F.array_compact(F.array(ones, *up, *down))


#: Segments of each half, and the quarters of the half that faces it.
HALVES = {0: (range(0, 16), (range(16, 24), range(24, 32))), 1: (range(16, 32), (range(0, 8), range(8, 16)))}


def grid_cells(points: DataFrame) -> DataFrame:
    """``half, cell, fine, bits``: every fingerprint in every grid cell where it may meet a link.

    Cells near a crowd are refined by the facing half: its vectors are at most
    4 apart, so one of its quarters is at most 2 apart, and the same grid rule
    holds again.
    """
    own_cell = lambda segments: _ones(F.col("bits"), segments)
    cells = lambda segments: _around(own_cell(segments), segments)
    entries = lambda df, k: df.select(F.lit(k).alias("half"), F.explode(cells(HALVES[k][0])).alias("cell"), "bits")
    rows = entries(points, 0).unionByName(entries(points, 1))
    own = points.select(F.explode(F.array(*[F.struct(F.lit(k).alias("half"), own_cell(HALVES[k][0]).alias("at")) for k in HALVES])).alias("x"))
    crowds = stored(own.groupBy("x.half", "x.at").count().where(F.col("count") > CROWD), "crowds")
    plain = lambda df: df.select("half", "cell", F.lit(0).alias("quarter"), F.lit(0).cast("long").alias("fine"), "bits")
    if crowds.isEmpty():
        return plain(rows)
    near = [crowds.where(F.col("half") == k).select("half", F.explode(_around(F.col("at"), HALVES[k][0])).alias("cell")) for k in HALVES]
    refined = stored(near[0].unionByName(near[1]).distinct().withColumn("refined", F.lit(True)), "refined-cells")
    if refined.count() <= BROADCAST_CELLS:
        refined = F.broadcast(refined)
    rows = rows.join(refined, ["half", "cell"], "left")
    quarters = [rows.where(F.col("refined") & (F.col("half") == k)).select(
        "half", "cell", F.lit(q + 1).alias("quarter"), F.explode(cells(part)).alias("fine"), "bits")
        for k, (_, parts) in HALVES.items() for q, part in enumerate(parts)]
    out = plain(rows.where("refined is null"))
    for part in quarters:
        out = out.unionByName(part)
    return out


def spanning_links(bits: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Verified links that join the fingerprints of one cell as all their links would."""
    left, found = bits, []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(left ^ reached[0]) <= most
            found.append((np.full(int(near.sum()), reached[0]), left[near]))
            reached, left = np.r_[reached[1:], left[near]], left[~near]
    return found


def _cell_links(most: int):
    def links(cells: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        """Links inside each run of equal cells."""
        first = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[first, len(cells)])
        found = []
        small = np.repeat(sizes <= 4, sizes)
        run = np.repeat(np.arange(len(first)), sizes)
        for apart in (1, 2, 3):
            a, b = bits[:-apart], bits[apart:]
            near = small[apart:] & (run[apart:] == run[:-apart]) & (np.bitwise_count(a ^ b) <= most)
            found.append((a[near], b[near]))
        for at, size in zip(first[sizes > 4], sizes[sizes > 4]):
            found += spanning_links(bits[at:at + size], most)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last cell may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:4]], axis=1)
            bits = batch.column(4).to_numpy(zero_copy_only=False).view(np.uint64)
            if held and (cells[-1] == held[0][0][0]).all():
                held.append((cells, bits))
                continue
            cut = int(np.flatnonzero((cells != cells[-1]).any(axis=1))[-1]) + 1 if (cells[0] != cells[-1]).any() else 0
            held.append((cells[:cut], bits[:cut]))
            yield links(*(np.concatenate(x) for x in zip(*held)))
            held = [(cells[cut:], bits[cut:])]
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))
    return run


def fingerprint_components(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """``bits, id``: each distinct fingerprint and the smallest key of its component.

    ``prints`` has the columns ``id`` and ``bits``.  A null key is larger than
    any other.
    """
    if most > MAX_BITS:
        raise ValueError(f"the grid finds links of at most {MAX_BITS} bits")
    points = stored(prints.groupBy("bits").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id")).alias("first")), "fingerprints")
    keys = ["half", "cell", "quarter", "fine"]
    cells = grid_cells(points.select("bits")).repartition(*keys).sortWithinPartitions(*keys)
    groups = connected_components(cells.mapInArrow(_cell_links(most), "a long, b long"))
    members = stored(points.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
                     .select("bits", "first", F.coalesce("root", "bits").alias("root")), "members")
    heads = members.groupBy("root").agg(F.min(F.struct("first", "bits")).alias("head"))
    return members.join(heads, "root").select("bits", F.col("head.first.id").alias("id"), F.col("head.bits").alias("head_bits"))


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``key, fingerprint`` (16 hex digits) and ``component_id``,
    the smallest key that links lead to.  Rows with a null or empty text have
    the fingerprint 0 and are linked like any other."""
    prints = stored(add_fingerprints(docs, text, "bits", (key,), words).withColumnRenamed(key, "id"), "document-fingerprints")
    groups = fingerprint_components(prints, most).select("bits", F.col("id").alias("component_id"))
    return prints.join(groups, "bits").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One row of each component of near copies: the one with the smallest key."""
    columns = tuple(docs.columns)
    prints = stored(add_fingerprints(docs, text, "bits", (key,), words).withColumnRenamed(key, "id"), "document-fingerprints")
    heads = fingerprint_components(prints, most).where("bits = head_bits").select(F.col("bits").alias("__bits"), F.col("id").alias("__id"))
    # Only the heads' rows carry their text on; the join needs the fingerprint of repeated keys.
    marked = add_fingerprints(docs, text, "__bits", columns, words)
    kept = marked.join(heads, (marked["__bits"] == heads["__bits"]) & marked[key].eqNullSafe(heads["__id"]), "left_semi")
    place = F.row_number().over(Window.partitionBy("__bits", key).orderBy(F.lit(0)))
    return kept.withColumn("__place", place).where("__place = 1").select(*columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))
