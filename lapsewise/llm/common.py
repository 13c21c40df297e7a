"""Shared pieces of the corpus operators: tables in the shared folder and
vectorised word hashing."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import ensure_checkpoint_dir, shared_dir

#: ASCII white space, the only characters that separate words: space and \t \n \v \f \r.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh place in the shared folder and read it back.

    The written copy cuts the lineage, so a lost executor costs a re-read and
    not a recomputation, and every later reader sees the same rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like :func:`stored`, but bucketed by ``column``: joins on it leave these rows where they are."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    table = f"{name}_{uuid.uuid4().hex}"
    writer = df.write.option("compression", "zstd").option("path", f"{shared_dir(spark)}/corpus/{table}")
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog entry only: files with a path of their own stay
    return found


def fold(doc_id: Column, modulus: int) -> Column:
    """Deterministic fold of a document: CRC-32 of its ID as text, modulo ``modulus``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _CHUNK + 1), _powers(_BASE_INVERSE, _CHUNK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; a null text counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words (runs without ASCII white space)."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order.

    A word's hash is a polynomial over random byte codes, read off prefix
    sums, so the cost per byte is a few vector operations.  Texts are taken
    in chunks that end between words; only a word longer than a chunk is
    hashed piece by piece.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        origin = starts[i]
        j = int(np.searchsorted(ends, origin + _CHUNK, side="right"))
        if j <= i:
            out[i] = _long_word(data[origin:ends[i]])
            i += 1
            continue
        piece = data[origin:ends[j - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[piece] * _UP[:len(piece)], out=sums[1:])
        a, b = starts[i:j] - origin, ends[i:j] - origin
        out[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def _long_word(word: np.ndarray) -> np.uint64:
    h, scale = 0, 1
    for at in range(0, len(word), _CHUNK):
        piece = word[at:at + _CHUNK]
        h = (h + scale * int(np.sum(_BYTE_CODES[piece] * _UP[:len(piece)], dtype=np.uint64))) % 2**64
        scale = scale * pow(_BASE, _CHUNK, 2**64) % 2**64
    return np.uint64(h)
