"""Periodic runs of words: stretches in which a text repeats itself back to back.

A run is a stretch of words whose smallest period fits into it at least twice
and that no neighbouring word extends.  Short periods are found by comparing
the words with themselves at each lag.  Longer ones are found at scales of
``w`` = 16, 32, ... words, each for periods from ``2 w`` to below ``4 w``:

* The least hash of ``w`` words in each window of ``w`` places is sampled.  In
  a run the same window comes again one period later, so two samples with
  equal hashes lie one period apart.
* Each such pair is a seed.  It is extended to both sides as far as the words
  agree, which gives the run exactly.
* Where ``w`` words have a short period themselves, samples of one hash follow
  each other closely.  Of two such clusters only the pairs with a first or last
  sample are taken: they lie on all the same lags, so no run is lost and the
  seeds stay in proportion to the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.common import mix, word_hashes
from lapsewise.session import ensure_checkpoint_dir

#: Runs have at least this many words.
MIN_LENGTH = 12
#: Periods up to here are found by lag scans; one less than a power of two.
LAGS = 31
#: Short texts are searched together, up to about so many words.
BATCH_WORDS = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of consecutive numbers in a sorted array."""
    cut = np.flatnonzero(np.diff(places) != 1)
    first = np.concatenate([[0], cut + 1])
    return places[first], np.diff(np.append(first, len(places)))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of each window of ``width`` (a power of two) places."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _samples(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least of some window of ``width`` places."""
    least = np.pad(_extreme(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(_extreme(least, width, np.maximum) == hashes)


def _seeds(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from ``2 width`` to below ``4 width``, at which sampled hashes come again."""
    place = _samples(hashes, width)
    place = place[np.argsort(hashes[place], kind="stable")]
    value = hashes[place]
    again = value[1:] == value[:-1]
    if not again.any():
        return place[:0], place[:0]
    starts = np.concatenate([[True], ~again | (np.diff(place) > width / 2)])
    cluster, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
    last = np.append(first[1:], len(place)) - 1
    pairs = []
    for apart in range(1, 8):  # clusters begin more than width / 2 apart
        for near, far in ((cluster - apart, False), (cluster + apart, True)):
            rows = np.flatnonzero((near >= 0) & (near < len(first)))
            rows = rows[value[first[near[rows]]] == value[rows]]
            for edge in (first, last):
                other = place[edge[near[rows]]]
                pairs.append((place[rows], other) if far else (other, place[rows]))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    fits = (b - a >= 2 * width) & (b - a < 4 * width)
    found = np.unique(np.stack([a[fits], b[fits] - a[fits]]), axis=1)
    return found[0], found[1]


def _agreeing(grams: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from the places ``a`` and ``b`` > ``a`` on (step 1) or in front of them (step -1)."""
    count = np.zeros(len(a), dtype=np.int64)
    for level in range(len(grams) - 1, -1, -1):
        gram, size = grams[level], 1 << level
        back = size if step < 0 else 0
        x, y = a + step * count - back, b + step * count - back
        inside = (x >= 0) & (y < len(gram))
        same = inside & (gram[np.where(inside, x, 0)] == gram[np.where(inside, y, 0)])
        count += np.where(same, size, 0)
    return count


def find_runs(words: np.ndarray, longest: int | None = None, min_length: int = MIN_LENGTH, lags: int = LAGS) -> np.ndarray:
    """All runs as rows ``start, length, period``, sorted, in an array of 64-bit word hashes.

    Several texts can be joined with a value of its own between any two;
    ``longest`` is then the number of words of the longest.
    """
    longest = len(words) if longest is None else longest
    found = [np.zeros((3, 0), dtype=np.int64)]

    def add(start: np.ndarray, same: np.ndarray, period: np.ndarray | int) -> None:
        keep = same + period >= np.maximum(min_length, 2 * period)
        found.append(np.stack([start, same + period, np.broadcast_to(period, start.shape)])[:, keep])

    for lag in range(1, min(lags, longest // 2) + 1):
        equal = np.flatnonzero(words[lag:] == words[:-lag])
        if len(equal):
            add(*_stretches(equal), lag)
    grams, width, seeds = [words], (lags + 1) // 2, []
    while longest >= 4 * width:
        while len(grams[-1]) and 1 << (len(grams) - 1) < width:
            size = 1 << (len(grams) - 1)
            grams.append(mix(grams[-1][:-size] * _FACTOR + grams[-1][size:]))
        seeds.append(_seeds(grams[-1], width))
        width *= 2
    if seeds and sum(len(a) for a, _ in seeds):
        while 2 << (len(grams) - 1) <= longest:
            size = 1 << (len(grams) - 1)
            grams.append(mix(grams[-1][:-size] * _FACTOR + grams[-1][size:]))
        place, period = (np.concatenate(side) for side in zip(*seeds))
        before = _agreeing(grams, place, place + period, -1)
        add(place - before, before + _agreeing(grams, place, place + period, 1), period)
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))  # a stretch counts with its smallest period
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    runs = np.stack([start, length, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes]) -> list[np.ndarray]:
    """The runs of each text; texts of like length are searched together."""
    hashes = [word_hashes(text) for text in texts]
    order = sorted(range(len(texts)), key=lambda i: len(hashes[i]))
    found, group, held = [np.zeros((0, 3), dtype=np.int64)] * len(texts), [], 0
    for at, i in enumerate(order):
        group.append(i)
        held += len(hashes[i]) + 1
        if held < BATCH_WORDS and at + 1 < len(order):
            continue
        gaps = mix(np.arange(1, len(group) + 1, dtype=np.uint64) * _FACTOR)
        runs = find_runs(np.concatenate([x for j, gap in zip(group, gaps) for x in (hashes[j], [gap])]), len(hashes[i]))
        begins = np.cumsum([0] + [len(hashes[j]) + 1 for j in group])
        cuts = np.searchsorted(runs[:, 0], begins)
        for k in np.flatnonzero(np.diff(cuts)):
            found[group[k]] = runs[cuts[k]:cuts[k + 1]] - [begins[k], 0, 0]
        group, held = [], 0
    return found


def _collapsed(text: bytes, runs: np.ndarray) -> str:
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, the ``runs`` of its whole text and the ``collapsed`` text.

    Words are numbered from 0 and separated by ASCII white space; ``runs`` are
    in the order of start and period.  ``collapsed`` has the words joined by one
    space, of each run only its first period.  A null text counts as empty: no
    runs and an empty ``collapsed``.  Repeated rows are searched each.  Memory
    grows with the words of the longest text times their logarithm.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    run_type = "array<struct<start:long,length:long,period:long>>"
    schema = docs.select(*keep, F.lit(None).cast(run_type).alias("runs"), F.lit("").alias("collapsed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_py() or "").encode() for x in batch.column(batch.num_columns - 1)]
            found = _search(texts)
            ends = pa.array(np.cumsum([0] + [len(runs) for runs in found]), pa.int32())
            columns = np.concatenate([*found, np.zeros((0, 3), dtype=np.int64)]).T
            structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            collapsed = pa.array([_collapsed(t, r) for t, r in zip(texts, found)], pa.string())
            rows = batch.columns[:-1]
            yield pa.RecordBatch.from_arrays([*rows, pa.ListArray.from_arrays(ends, structs), collapsed], names=[*keep, "runs", "collapsed"])

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; without runs its columns are null.
    """
    found = collapse_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", "collapsed", best.alias("best"), F.size("runs").cast("long").alias("n_runs"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"))
    length, period = -F.col("best.shorter"), F.col("best.period")
    return found.select("doc_id", "n_runs", F.col("best.start").alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
                        "runs_sha256", F.sha2("collapsed", 256).alias("collapsed_sha256"))
