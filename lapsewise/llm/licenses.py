"""Licence recognition by sentences.

A text is cut into sentences, which are normalised and matched against
patterns of known licence sentences; each match yields an identifier, with
the version it names if any.  A known sentence can run over several lines, or
be a line or a clause of its own.  Ordered rules then match the sequence of
identifiers: a rule's sentences must follow one another, and rules that come
first take their sentences first.  Sentences that sound like a licence but are
unknown are counted, so that new ones can be added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.llm.common import read_table
from lapsewise.session import ensure_checkpoint_dir

_VERSION = r"(?:,? (?:version|v) ?(?P<v>\d+(?:\.\d+)*))?"
_FREE = (r"this \w+ is free software.* you can redistribute it and/or modify it under the terms of the gnu {} public license"
         r"(?:,? as published by the free software foundation)?(?:[,;]? (?:either )?version (?P<v>\d+(?:\.\d+)*).*|.*)")
#: Identifier of a licence sentence and its normalised wording.
SENTENCES = [
    ("ApacheRef", rf"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the apache licen[sc]e{_VERSION}(?: \(the license\))?"),
    ("ApacheCompliance", r"you may not use this file except in compliance with the license"),
    ("GplRef", rf"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the gnu general public licen[sc]e{_VERSION}"),
    ("LgplRef", rf"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the gnu lesser general public licen[sc]e{_VERSION}"),
    ("AgplRef", rf"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the gnu affero general public licen[sc]e{_VERSION}"),
    ("GplFree", _FREE.format("general")), ("LgplFree", _FREE.format("(?:lesser|library) general")), ("AgplFree", _FREE.format("affero general")),
    ("GplVersion", r".*either version (?P<v>\d+) of the license,? or \(at your option\) any later version"),
    ("MitRef", r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the mit licen[sc]e"),
    ("MitGrant", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software.*"),
    ("MitNotice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("AsIs", r"(?:the|this) software is provided (?:by .* )?as is,? .*"),
    ("BsdRef", r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?(?:the|a) (?:(?P<v>\d)-clause )?bsd(?:-style)? licen[sc]e"),
    ("BsdGrant", r"redistribution and use in source and binary forms,? with or without modification,? are permitted.*"),
    ("BsdNoEndorse", r"neither the name of .* may be used to endorse or promote products.*"),
    ("CcRef", r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the |a )?(?:creative commons |cc )(?P<v>(?:by|zero)[a-z0-9. -]*\d(?:\.\d)?)(?: license)?"),
    ("AllRights", r".*all rights reserved"),
]
#: Licence, and the identifiers that must follow one another; the first rules have priority.
RULES = [
    ("Apache", ["ApacheRef", "ApacheCompliance"]),
    ("MIT", ["MitGrant", "MitNotice", "AsIs"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdNoEndorse", "AsIs"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdNoEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "AsIs"]),
    ("GPL", ["GplFree", "GplVersion"]),
    ("GPL", ["GplFree"]), ("LGPL", ["LgplFree", "GplVersion"]), ("LGPL", ["LgplFree"]), ("AGPL", ["AgplFree", "GplVersion"]), ("AGPL", ["AgplFree"]),
    ("Apache", ["ApacheRef"]), ("GPL", ["GplRef"]), ("LGPL", ["LgplRef"]), ("AGPL", ["AgplRef"]),
    ("MIT", ["MitRef"]), ("BSD", ["BsdRef"]), ("CC", ["CcRef"]), ("Proprietary", ["AllRights"]),
]
#: Word stems of which every licence sentence has one; texts and sentences without any are passed over.
STEMS = ("licen", "permi", "copyright", "redistribut", "warrant", "is provided", "endorse", "rights reserved", "free software")
#: Ends of sentences: closing punctuation, or a line without words.
_END = re.compile(r"(?<=[.!?])\s+|\n[^\w\n]*(?=\n)")
#: Where a known sentence can start or end within one: at a line, a colon or a semicolon.
_BREAK = re.compile(r"(?<=[;:])\s+|\n+")
#: Beginnings of the known sentences that can run over several lines, and the most lines that one takes.
_START = re.compile(r"this \w+ is |licensed |released |distributed |you may not use |permission is hereby |the above copyright |(?:the|this) software is |"
                    r"redistribution and use |neither the name |either version |all rights ")
_LINES = 40
_PATTERNS = [(name, re.compile(wording)) for name, wording in SENTENCES]


def normalise(sentence: str) -> str:
    """Lower case, single spaces, without quotes, comment signs and closing punctuation."""
    bare = re.sub(r"[\"`“”]+|(?<!\w)['‘’]+|['‘’]+(?!\w)", "", sentence.lower())
    return re.sub(r"\s+", " ", re.sub(r"[*#/]+(?=\s|$)|(?:^|(?<=\s))[*#/]+", " ", bare)).strip(" .;:,!?-|")


def identify(sentence: str) -> tuple[str, str | None] | None:
    """The identifier of a normalised sentence and the version it names."""
    for name, pattern in _PATTERNS:
        if found := pattern.fullmatch(sentence):
            return name, found.groupdict().get("v")
    return None


def match_rules(found: list[tuple[str, str | None]]) -> list[str]:
    """Licences of a sequence of identifiers, in order of appearance.

    Reserved rights that a licence follows are its copyright line.
    """
    names, taken, out = [name for name, _ in found], [False] * len(found), []
    for licence, wanted in RULES:
        n = len(wanted)
        for at in range(len(names) - n + 1):
            if names[at:at + n] == wanted and not any(taken[at:at + n]):
                taken[at:at + n] = [True] * n
                version = next((v for _, v in found[at:at + n] if v), None)
                out.append((at, f"{licence}-{version.strip().upper().replace(' ', '-')}" if version else licence))
    licences = [licence for _, licence in sorted(out)]
    return [x for x, after in zip(licences, [*licences[1:], "Proprietary"]) if x != "Proprietary" or after == "Proprietary"]


def _known(parts: list[str]) -> tuple[int, tuple[str, str | None] | None]:
    """How many of a sentence's first parts are one known sentence, the most possible, and its identifier."""
    most = min(len(parts), _LINES) if _START.match(normalise(" ".join(parts[:4])) + " ") else 1
    for n in range(most, 0, -1):
        if known := identify(normalise(" ".join(parts[:n]))):
            return n, known
    return 1, None


def scan(text: str | None) -> tuple[list[str], list[str], int]:
    """Licences, sentence identifiers, and the number of unknown licence-like sentences."""
    low = (text or "").lower()
    if not any(stem in low for stem in STEMS):
        return [], [], 0
    found, unknown = [], 0
    for sentence in _END.split(low):
        if not any(stem in sentence for stem in STEMS) and not (found and "version" in sentence):
            continue
        parts, at, rest = _BREAK.split(sentence), 0, []
        while at < len(parts):
            n, known = _known(parts[at:at + _LINES])
            if known:
                found.append(known)
                unknown += any(stem in part for part in rest for stem in STEMS)
                rest = []
            else:
                rest.append(parts[at])
            at += n
        unknown += any(stem in part for part in rest for stem in STEMS)
    return match_rules(found), [name for name, _ in found], unknown


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: ``key, licenses, sentence_ids, n_unknown``.

    A null or empty text has no licence.  Repeated rows each get their own result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    strings = T.ArrayType(T.StringType())
    schema = docs.select(key).schema.add("licenses", strings).add("sentence_ids", strings).add("n_unknown", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([f[i] for f in found], pa.list_(pa.string())) for i in (0, 1)), pa.array([f[2] for f in found], pa.int64())],
                                             names=[key, "licenses", "sentence_ids", "n_unknown"])

    return docs.select(F.col(key), F.col(text).alias("__text")).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
