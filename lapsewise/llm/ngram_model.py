"""Scoring texts with a trigram language model kept as a sharded Elias-Fano trie.

Documents are packed into blocks of tokens.  Blocks send their distinct words,
then their distinct word pairs and then their distinct word triples to shards of
the model.  A shard of a level holds contexts in sorted order, monotone pointers
to each context's successors, and quantised probabilities, in compact
memory-mapped form; it answers a query by searching among the successors of its
context: one word for pairs, two for triples.  The model
as a whole is never in one place: shards grow in number with the corpus, and
a very frequent context is spread over several.

The probability of a word interpolates its share after two words with that
after one, and this with its own add-one share.  The weight of the shorter
context is the share of tokens that follow the longer one only once, taken for
contexts of similar frequency: what a left-out token would meet as new.  For
contexts that occur once this weight is one, so they are left out.  Probabilities after a context sum to one
(up to quantisation), with one share for all unknown words.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.common import fold, lower_bytes, mix, read_table, stored, stored_by, word_hashes
from lapsewise.session import ensure_checkpoint_dir

#: Tokens of a block; a longer text is a block of its own.
BLOCK_TOKENS = 1_000_000
#: Tokens for each shard of the model, and occurrences of a context in one shard.
SHARD_TOKENS = 1_000_000
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Quantisation of log10 probabilities: 16 bits, 0 for a pair that is not there.
STEP = 2.5e-4
#: Successors are told apart by so many bits, behind the rank of their context, which makes them one rising sequence.
SUCCESSOR_BITS = np.uint64(40)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class EliasFano:
    """A sorted sequence of integers: packed high parts in unary, low parts in as few bytes as they need."""

    def __init__(self, values: np.ndarray, file):
        n = max(len(values), 1)
        top = int(values[-1]) if len(values) else 0
        self.low_bytes = max(0, (top // n).bit_length() // 8)
        shift = np.uint64(8 * self.low_bytes)
        high = (values >> shift).astype(np.int64) if self.low_bytes else values.astype(np.int64)
        if len(high) and high[-1] > 64 * n:  # a byte more keeps the unary part short
            self.low_bytes += 1
            shift = np.uint64(8 * self.low_bytes)
            high = (values >> shift).astype(np.int64) if self.low_bytes < 8 else np.zeros(len(values), np.int64)
        bits = np.zeros(int(high[-1]) + len(high) + 1 if len(high) else 1, dtype=bool)
        bits[high + np.arange(len(high))] = True
        self.length, self.size = len(values), len(bits)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]
        self.high, self.low = _mapped(np.packbits(bits), file), _mapped(np.ascontiguousarray(low).ravel(), file)

    def values(self) -> np.ndarray:
        """All values, decoded."""
        high = np.flatnonzero(np.unpackbits(self.high, count=self.size)) - np.arange(self.length)
        out = np.zeros((self.length, 8), dtype=np.uint8)
        out[:, :self.low_bytes] = self.low[:self.length * self.low_bytes].reshape(self.length, self.low_bytes)
        low = out.view("<u8").ravel()
        return low if self.low_bytes == 8 else high.astype(np.uint64) << np.uint64(8 * self.low_bytes) | low


def _mapped(data: np.ndarray, file) -> np.ndarray:
    """The array's bytes, appended to ``file`` and mapped from there."""
    at = file.seek(0, 2)
    file.write(data.tobytes() or b"\0")
    file.flush()
    return np.memmap(file, dtype=data.dtype, mode="r", offset=at, shape=(max(len(data), 1),))


class TrieShard:
    """Contexts, pointers to their successors, and the successors' quantised shares."""

    def __init__(self, contexts: np.ndarray, totals: np.ndarray, successors: np.ndarray, counts: np.ndarray, file):
        order = np.lexsort((successors, contexts))
        contexts, totals, successors, counts = contexts[order], totals[order], successors[order], counts[order]
        new = np.r_[True, (contexts[1:] != contexts[:-1]) | (successors[1:] != successors[:-1])][:len(order)]
        first = np.flatnonzero(new)
        self.counts = np.add.reduceat(counts, first) if len(first) else counts
        self.totals, contexts, successors = totals[first], contexts[first], successors[first]
        seen = self.counts > 0
        self.counts, self.totals, contexts, successors = self.counts[seen], self.totals[seen], contexts[seen], successors[seen]
        starts = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]][:len(contexts)])
        self.contexts = EliasFano(contexts[starts], file)
        self.pointers = EliasFano(np.r_[starts, len(contexts)].astype(np.uint64), file)
        rank = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(np.r_[starts, len(contexts)]))
        self.successors = EliasFano(rank << SUCCESSOR_BITS | successors, file)
        self.codes = _mapped(np.clip(1 - np.log10(self.counts / self.totals) / STEP, 1, 65535).astype(np.uint16), file)

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The code of each pair: its context is looked up, then the word among that context's successors."""
        known, pointers = self.contexts.values(), self.pointers.values().astype(np.int64)
        out = np.zeros(len(contexts), dtype=np.uint16)
        if not len(known):
            return out
        rank = np.minimum(np.searchsorted(known, contexts), len(known) - 1)
        stored = self.successors.values()
        wanted = rank.astype(np.uint64) << SUCCESSOR_BITS | successors
        at = np.minimum(np.searchsorted(stored, wanted), pointers[rank + 1] - 1)
        hit = (known[rank] == contexts) & (stored[at] == wanted)
        out[hit] = self.codes[at[hit]]
        return out


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper 40 bits, which tell a shard's contexts and the successors of one context apart, in five bytes each."""
    return (hashes >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _planes(values: np.ndarray) -> np.ndarray:
    """The lowest byte of every number, then the next ones: small numbers then compress well on their way."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def pack_blocks(docs: DataFrame, text: str, key: str, held_out: Column) -> DataFrame:
    """Blocks of tokenised documents.

    ``words`` are the distinct token hashes of a block and ``tokens`` the
    place of every token's hash among them; ``uses`` counts the training
    occurrences.
    """
    given = docs.select(F.col(key).alias("id"), held_out.alias("held_out"), F.col(text).alias("text"))
    id_type = given.schema["id"].dataType.simpleString()

    def block(ids: list[pa.Array], held: list[bool], hashes: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(h) for h in hashes], dtype=np.int64)
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        training = np.repeat(~np.array(held, dtype=bool), lengths)
        uses = np.bincount(tokens[training], minlength=len(words)).astype(np.uint32)
        one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind) if kind else values)
        return pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().int >> 65]), one(pa.concat_arrays(ids), None), one(held, pa.bool_()), one(lengths, pa.int64()),
            _binary([words]), _binary([tokens.astype(np.uint32)]), _binary([uses]), pa.array([int(training.sum())])],
            names=["block", "ids", "held_out", "lengths", "words", "tokens", "uses", "training_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, hashes, n = [], [], [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                found = np.r_[word_hashes(lower_bytes(batch.column(2)[i].as_py())), END]
                ids.append(batch.column(0).slice(i, 1))
                held.append(bool(batch.column(1)[i].as_py()))
                hashes.append(found)
                n += len(found)
                if n >= BLOCK_TOKENS:
                    yield block(ids, held, hashes)
                    ids, held, hashes, n = [], [], [], 0
        if ids:
            yield block(ids, held, hashes)

    return stored_by(given.mapInArrow(run, f"block long, ids array<{id_type}>, held_out array<boolean>, lengths array<long>, words binary, tokens binary, uses binary, training_tokens long"), "token_blocks", "block")


def _cut(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and the places of its entries, in order."""
    order = np.argsort(shard, kind="stable")
    found, first = np.unique(shard[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def _by_shard(answer, names: list[str]):
    """Run ``answer`` on all rows of each shard; rows arrive sorted by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["shard"] != row["shard"]:
                    yield pa.RecordBatch.from_arrays(answer(held), names=names)
                    held = []
                held.append(row)
        if held:
            yield pa.RecordBatch.from_arrays(answer(held), names=names)
    return run


def count_words(blocks: DataFrame, shards: int) -> DataFrame:
    """``block, shard, counts`` for the words of each block, and ``distinct``: the shard's vocabulary, on one of its rows."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, uses = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["uses"], np.uint32)
                cut = list(_cut(words % np.uint64(shards)))
                yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in cut], pa.int64()), pa.array([row["block"]] * len(cut), pa.int64()),
                                                  _binary([words[at] for _, at in cut]), _binary([uses[at] for _, at in cut])], names=["shard", "block", "words", "uses"])

    def answer(rows: list[dict]) -> list[pa.Array]:
        words, uses = (np.concatenate([np.frombuffer(r[c], t) for r in rows]) for c, t in (("words", np.uint64), ("uses", np.uint32)))
        known, at = np.unique(words, return_inverse=True)
        counts = np.bincount(at, weights=uses, minlength=len(known)).astype(np.int64)
        parts = np.split(counts[at], np.cumsum([len(r["words"]) // 8 for r in rows])[:-1])
        return [pa.array([r["block"] for r in rows]), pa.array([r["shard"] for r in rows]), _binary(parts),
                pa.array([int((counts > 0).sum())] + [0] * (len(rows) - 1), pa.int64())]

    sent = blocks.select("block", "words", "uses").mapInArrow(send, "shard long, block long, words binary, uses binary")
    found = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _by_shard(answer, ["block", "shard", "counts", "distinct"]), "block long, shard long, counts binary, distinct long")
    return stored(found, "word-counts")


class _Pairs:
    """The distinct pairs of a block with their contexts' totals and shards."""

    def __init__(self, row: dict, shards: int, documents: int):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = np.frombuffer(row["tokens"], np.uint32).astype(np.int64)
        self.lengths = np.array(row["lengths"], dtype=np.int64)
        self.counts = np.empty(len(self.words), dtype=np.int64)
        parts = {p["shard"]: np.frombuffer(p["counts"], np.int64) for p in row["word_counts"]}
        for shard, at in _cut(self.words % np.uint64(shards)):
            self.counts[at] = parts[shard]
        n = len(self.words)
        before = np.r_[n, self.tokens[:-1]]
        before[np.cumsum(self.lengths)[:-1]] = n  # the first token of each text follows START
        self.pairs, self.place = np.unique(before * (n + 1) + self.tokens, return_inverse=True)
        hashes, totals = np.r_[self.words, START], np.r_[self.counts, documents]
        context, word = self.pairs // (n + 1), self.pairs % (n + 1)
        self.contexts, self.successors, self.totals = hashes[context], self.words[word], totals[context]
        # A frequent context is spread over as many shards as its occurrences fill.
        spread = (self.totals // SHARD_TOKENS * 8 + 1).astype(np.uint64)
        self.shard = (self.contexts + mix(self.successors * _MIX) % spread) % np.uint64(shards)

    def shares(self, answers: list[dict]) -> np.ndarray:
        """The share that each entry has of its context, from the answers of the shards."""
        found, code = {x["shard"]: np.frombuffer(x["codes"], np.uint16) for x in answers}, np.zeros(len(self.shard), dtype=np.int64)
        for shard, at in _cut(self.shard):
            code[at] = found[shard]
        return np.where(code > 0, 10.0 ** ((1 - code) * STEP), 0.0)


class _Triples:
    """The distinct triples of a block whose first two words occur together more than once.

    ``place`` is -1 for tokens without such a triple.
    """

    shares = _Pairs.shares

    def __init__(self, row: dict, shards: int, documents: int, pairs: _Pairs | None = None):
        p = pairs or _Pairs(row, shards, documents)
        self.lengths = p.lengths
        together = np.rint(p.totals * p.shares(row["pair_codes"])).astype(np.int64)
        before = np.r_[0, p.place[:-1]]
        known = together[before] > 1
        known[np.r_[0, np.cumsum(p.lengths)[:-1]]] = False  # nothing is in front of a text's first token
        n = len(p.words)
        self.pairs, place = np.unique(before[known] * n + p.tokens[known], return_inverse=True)
        self.place = np.full(len(known), -1)
        self.place[known] = place
        pair = self.pairs // n
        self.contexts = mix(p.contexts[pair] * _MIX + p.successors[pair])
        self.successors, self.totals = p.words[self.pairs % n], together[pair]
        spread = (self.totals // SHARD_TOKENS * 8 + 1).astype(np.uint64)
        self.shard = (self.contexts + mix(self.successors * _MIX) % spread) % np.uint64(shards)


def find_shares(blocks: DataFrame, level: type[_Pairs] | type[_Triples], shards: int, documents: int) -> DataFrame:
    """``block, shard, codes`` of each block's pairs or triples, and the shard's ``tokens`` and ``single``
    tokens by the bit length of the context's total, on one of its rows."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                p = level(row, shards, documents)
                training = np.repeat(~np.array(row["held_out"], dtype=bool), p.lengths) & (p.place >= 0)
                uses = np.bincount(p.place[training], minlength=len(p.pairs)).astype(np.uint32)
                cut = list(_cut(p.shard))
                groups = [np.flatnonzero(np.r_[True, p.contexts[at][1:] != p.contexts[at][:-1]]) for _, at in cut]
                yield pa.RecordBatch.from_arrays([
                    pa.array([s for s, _ in cut], pa.int64()), pa.array([row["block"]] * len(cut), pa.int64()),
                    _binary([_short(p.contexts[at][g]) for (_, at), g in zip(cut, groups)]), _binary([_planes(p.totals[at][g]) for (_, at), g in zip(cut, groups)]),
                    _binary([_planes(np.diff(np.r_[g, len(at)]).astype(np.uint32)) for (_, at), g in zip(cut, groups)]),
                    _binary([_short(p.successors[at]) for _, at in cut]), _binary([_planes(uses[at]) for _, at in cut])],
                    names=["shard", "block", "contexts", "totals", "fans", "successors", "uses"])

    def answer(rows: list[dict]) -> list[pa.Array]:
        join = lambda c, t: np.concatenate([_unplaned(r[c], t) for r in rows])
        fans = join("fans", np.uint32)
        contexts = np.repeat(np.concatenate([_long(r["contexts"]) for r in rows]), fans)
        totals = np.repeat(join("totals", np.int64), fans)
        successors, uses = np.concatenate([_long(r["successors"]) for r in rows]), join("uses", np.uint32).astype(np.int64)
        with tempfile.TemporaryFile() as file:
            trie = TrieShard(contexts, totals, successors, uses, file)
            codes = trie.find(contexts, successors)
        size = np.frexp(trie.totals.astype(float))[1]
        tokens = np.bincount(size, weights=trie.counts, minlength=64).astype(np.int64).tolist()
        single = np.bincount(size, weights=trie.counts == 1, minlength=64).astype(np.int64).tolist()
        parts = np.split(codes, np.cumsum([len(r["successors"]) // 5 for r in rows])[:-1])
        rest = [None] * (len(rows) - 1)
        return [pa.array([r["block"] for r in rows]), pa.array([r["shard"] for r in rows]), _binary(parts),
                pa.array([tokens, *rest], pa.list_(pa.int64())), pa.array([single, *rest], pa.list_(pa.int64()))]

    sent = blocks.mapInArrow(send, "shard long, block long, contexts binary, totals binary, fans binary, successors binary, uses binary")
    found = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _by_shard(answer, ["block", "shard", "codes", "tokens", "single"]), "block long, shard long, codes binary, tokens array<long>, single array<long>")
    return stored(found, "shares")


def _weights(shares: DataFrame) -> np.ndarray:
    """Weight of the shorter context, by the bit length of the longer one's total."""
    sums = shares.where("tokens is not null").select(F.posexplode(F.arrays_zip("tokens", "single")).alias("size", "x"))
    weight = np.ones(64)
    for size, tokens, single in sums.groupBy("size").agg(F.sum("x.tokens"), F.sum("x.single")).collect():
        weight[size] = (single + 1) / (tokens + 2)
    return weight


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score all.

    Per row: ``key, held_out, n_tokens, n_known, train_tokens, base_score``
    (add-one words alone) and ``score``, both log10 probabilities.  A null or
    empty text has one token, its end.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    id_type = docs.schema[key].dataType.simpleString()
    blocks = pack_blocks(docs, text, key, held_out)
    all_tokens, n, documents = blocks.agg(
        F.coalesce(F.sum(F.length("tokens") / 4), F.lit(0.0)), F.coalesce(F.sum("training_tokens"), F.lit(0)),
        F.coalesce(F.sum(F.size(F.filter("held_out", lambda h: ~h))), F.lit(0))).first()
    shards = int(all_tokens // SHARD_TOKENS) + 1
    counts = count_words(blocks, shards)
    vocabulary = counts.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    gather = lambda df, value, name: df.groupBy("block").agg(F.collect_list(F.struct("shard", value)).alias(name))
    counted = blocks.join(gather(counts, "counts", "word_counts"), "block")
    columns = ["held_out", "lengths", "words", "tokens", "word_counts"]
    pairs = find_shares(counted.select("block", *columns), _Pairs, shards, documents)
    counted = counted.join(gather(pairs, "codes", "pair_codes"), "block")
    triples = find_shares(counted.select("block", *columns, "pair_codes"), _Triples, shards, documents)
    after_one, after_two = _weights(pairs), _weights(triples)

    def mixed(level: _Pairs | _Triples, answers: list[dict], weight: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        back = np.where(level.totals > 0, weight[np.frexp(level.totals.astype(float))[1]], 1.0)
        share, at = level.shares(answers), level.place
        return np.where(at >= 0, (1 - back[at]) * share[at] + back[at] * shorter, shorter) if len(share) else shorter

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                p = _Pairs(row, shards, documents)
                word = ((p.counts + 1) / (n + vocabulary + 1))[p.tokens]
                chance = mixed(p, row["pair_codes"], after_one, word)
                chance = mixed(_Triples(row, shards, documents, p), row["triple_codes"] or [], after_two, chance)
                starts = np.r_[0, np.cumsum(p.lengths)[:-1]]
                total = lambda x: np.add.reduceat(x, starts)
                ids = batch.column("ids")[i].values
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(row["held_out"], pa.bool_()), pa.array(p.lengths), pa.array(total((p.counts > 0)[p.tokens].astype(np.int64))),
                    pa.array(np.full(len(ids), n, dtype=np.int64)), pa.array(total(np.log10(word))), pa.array(total(np.log10(chance)))],
                    names=[key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"`{key}` {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ready = counted.join(gather(triples, "codes", "triple_codes"), "block", "left")
    return ready.select("ids", *columns, "pair_codes", "triple_codes").mapInArrow(score, schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of them."""
    return score_texts(read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) == 2)
