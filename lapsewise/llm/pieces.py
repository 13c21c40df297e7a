"""SentencePiece encoding and decoding as a weighted transducer.

The model's normaliser (spaces become U+2581, and one is put in front), its
pieces and its byte fallback are compiled into one transducer from characters
to piece IDs.  A state remembers the piece read last, because a byte-pair
model allows a piece only after one that no merge would have joined it to;
forbidden arcs have infinite weight.  Composed with an input, the transducer's
shortest path is the model's own segmentation.  No piece goes on across the
start of a word, so paths are found word by word and kept for words seen
before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.llm.common import read_table
from lapsewise.session import ensure_checkpoint_dir

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose paths a worker keeps; all are dropped when there are more.
KEPT_WORDS = 600_000
#: Longer words are segmented each time they occur.
KEPT_LENGTH = 64
#: The state at the start of a word.
START = 1 << 30


def load_pieces(model_path: str) -> dict:
    """The model's tables: ``text, score, kind`` for each ID (n normal, b byte, x control or unknown)."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    if model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
        raise ValueError("only models are supported that normalise nothing but spaces and put one in front")
    ids = range(model.get_piece_size())
    kind = ["b" if model.is_byte(i) else "x" if model.is_control(i) or model.is_unknown(i) else "n" for i in ids]
    return {"text": [model.id_to_piece(i) for i in ids], "score": [model.get_score(i) for i in ids], "kind": kind}


class Transducer:
    """Encodes and decodes with the tables of :func:`load_pieces`."""

    def __init__(self, pieces: dict):
        # Inside, a plain space stands for U+2581: most texts then stay one byte per character.
        rows = [(t.replace(SPACE, " "), s, k) for t, s, k in zip(pieces["text"], pieces["score"], pieces["kind"])]
        self.ids = {t: i for i, (t, _, k) in enumerate(rows) if k == "n"}
        self.score = {t: s for t, s, k in rows if k == "n"}
        self.byte_ids = {int(t[3:5], 16): i for i, (t, _, k) in enumerate(rows) if k == "b"}
        self.surface = [bytes([int(t[3:5], 16)]) if k == "b" else b"" if k == "x" else t.encode() for t, _, k in rows]
        self.symbols = [t for t, _, k in rows if k == "n"]
        self.symbols += sorted(set("".join(self.symbols)) - set(self.symbols))  # characters that only longer pieces hold
        self.arcs = ahocorasick.Automaton()
        for code, symbol in enumerate(self.symbols):
            self.arcs.add_word(symbol, (len(symbol) - 1, code))
        self.arcs.make_automaton()
        self.known = set("".join(self.symbols))
        self.output = [self._ids_of(symbol) for symbol in self.symbols]
        self.words = self._word_pattern()
        self.allowed: dict[int, bool] = {}
        self.paths: dict[str, bytes] = {}

    def _word_pattern(self) -> re.Pattern[str]:
        """Words that no piece reaches out of.

        One kind of word is made of ASCII characters other than letters and of
        all characters that some piece joins to these, the other kind of the
        rest; both take the spaces in front with them.  A model with pieces that
        go on after a space gets the whole text as one word.
        """
        if any(" " in t.lstrip(" ") for t in self.ids):
            return re.compile(r"(?s).+")
        signs = {chr(i) for i in range(128) if not chr(i).isalpha()} - {" "}
        longer = [set(t.lstrip(" ")) for t in self.ids if len(t.lstrip(" ")) > 1]
        while joined := set().union(*(t for t in longer if not t.isdisjoint(signs))) - signs:
            signs |= joined
        kind = "".join(map(re.escape, sorted(signs)))
        return re.compile(f" *[{kind}]+| *[^ {kind}]+| +")

    def _merged(self, text: str) -> list[str]:
        """Joins the best-scored neighbours, leftmost first, until no piece results."""
        parts, score, never = list(text), self.score.get, -np.inf
        while len(parts) > 1:
            scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == never:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _ids_of(self, symbol: str) -> bytes:
        """A piece's ID, or those of the bytes of a character that is no piece."""
        found = [self.ids[symbol]] if symbol in self.ids else [self.byte_ids[b] for b in symbol.encode("utf-8", "surrogatepass")]
        return np.array(found, dtype=np.int32).tobytes()

    def _allows(self, before: int, code: int) -> bool:
        """Whether the arc for a symbol leaves the state ``before``, or START."""
        parts = [self.symbols[c] for c in (before, code) if c != START]
        whole = "".join(parts)
        fits = self.allowed[before << 32 | code] = (len(parts) == 1 or whole not in self.ids) and self._merged(whole) == parts
        return fits

    def _path(self, word: str) -> bytes:
        """The output along the shortest path; at most one arc is allowed into each position."""
        if not self.known.issuperset(word):  # characters of no piece stand alone
            runs = re.findall(f"[{self.foreign(word)}]|[^{self.foreign(word)}]+", word)
            return b"".join([self._path(run) if run[0] in self.known else self._ids_of(run) for run in runs])
        allowed, symbols = self.allowed, self.symbols
        last = [-1] * len(word) + [START]  # by end; the start of the word is at index -1
        for end, (back, code) in self.arcs.iter(word):
            if last[end] < 0 and (before := last[end - back - 1]) >= 0:
                if (fits := allowed.get(before << 32 | code)) is None:
                    fits = self._allows(before, code)
                if fits:
                    last[end] = code
        out, at = [], len(word) - 1
        while at >= 0:
            out.append(self.output[last[at]])
            at -= len(symbols[last[at]])
        return b"".join(out[::-1])

    def foreign(self, word: str) -> str:
        return "".join(map(re.escape, sorted(set(word) - self.known)))

    def encode(self, text: str | None) -> bytes:
        """The text's piece IDs as packed 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        paths, out = self.paths, []
        for word in self.words.findall(" " + text.replace(SPACE, " ")):
            path = paths.get(word)
            if path is None:
                path = self._path(word)
                if len(word) <= KEPT_LENGTH:
                    if len(paths) >= KEPT_WORDS:
                        paths.clear()
                    paths[word] = path
            out.append(path)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        data = b"".join(map(self.surface.__getitem__, ids))
        return data.removeprefix(b" ").decode("utf-8", "replace")


_compiled: dict[int, Transducer] = {}


def _transducer(shared) -> Transducer:
    """One transducer for each worker process and model, with the paths it has learned."""
    key = shared._jbroadcast.id() if getattr(shared, "_jbroadcast", None) else id(shared)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Transducer(shared.value)
    return _compiled[key]


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row and its whole text's ``piece_ids``.

    ``round_trip`` says whether decoding returns the text.  It does unless the
    text holds U+2581, which decodes to a space.  A null text has no IDs, and a
    null ``round_trip``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    schema = docs.select(*keep).schema.add("piece_ids", T.ArrayType(T.IntegerType())).add("round_trip", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _transducer(shared)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            packed = [model.encode(x) for x in texts]
            ends = np.cumsum([0] + [len(p) // 4 for p in packed])
            ids = np.frombuffer(b"".join(packed), dtype=np.int32)
            same = [None if x is None else model.decode(ids[a:b].tolist()) == x for x, a, b in zip(texts, ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(same, pa.bool_())], names=[*keep, "piece_ids", "round_trip"])

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "piece_ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the ``text`` that the IDs stand for; null IDs give a null text."""
    ensure_checkpoint_dir(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    schema = encoded.select(*keep).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _transducer(shared)
        for batch in batches:
            texts = [None if x is None else model.decode(x) for x in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*keep, "text"])

    return encoded.select(*keep, F.col(ids).alias("__ids")).mapInArrow(run, schema)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece IDs."""
    return encode_texts(read_table(spark, data_dir, "documents"), default_model())
