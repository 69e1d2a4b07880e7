"""Find license texts in documents: fixed phrases, and blocks that hold most of a known notice.

The second part is an exact set-similarity join between blocks of text and notices. A notice's
distinct words are put in order of how many documents hold them, rarest first. A block that holds
at least a given share of the notice must hold one of the first few of them, so a text without any
is passed over (prefix filter). For the others, the number of distinct words in the block (length
filter) and how many of the notice's rarest words it lacks (positional filter) rule out most blocks
before all shared words are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_words import LETTERS, texts_of, word_codes, words_of

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that are put at the head of licensed works.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files, to deal in the software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the software.""",
    "apache": """Unless required by applicable law or agreed to in writing, software distributed under
        the license is distributed on an "as is" basis, without warranties or conditions of any kind,
        either express or implied. See the license for the specific language governing permissions
        and limitations under the license.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the license, or (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution International License. To
        view a copy of this license, visit creativecommons.org/licenses/by or send a letter to
        Creative Commons.""",
}
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MATCH = "array<struct<label:string,first_word:bigint,last_word:bigint,share:double>>"


def _among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``codes`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(codes), bool)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _order_notices(documents: DataFrame, notices: dict[str, str]) -> dict[str, np.ndarray]:
    """Each notice's distinct word hashes, those in the fewest documents first."""
    sets = {label: word_codes(sorted(set(_words(text)))) for label, text in notices.items()}
    known = np.unique(np.concatenate(list(sets.values()))) if sets else np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(known), np.int64)
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                words = words_of(texts, LETTERS)
                at = np.minimum(np.searchsorted(known, words.code), len(known) - 1)
                hit = known[at] == words.code
                pairs = np.unique(words.row[hit] * len(known) + at[hit])
                held += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(held)], names=["code", "n"])

    if not len(known):
        return {}
    rows = documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    often = {np.int64(r["code"]).astype(np.uint64): r["n"] for r in rows.collect()}  # one row per notice word
    return {label: np.array(sorted(codes, key=lambda c: (often.get(c, 0), c)), np.uint64) for label, codes in sets.items()}


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  share: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase's words
    stand one after the other), ``first_word`` and ``last_word`` (their smallest and largest start,
    words counted from 0), ``base_labels``, ``notices`` (blocks that hold at least ``share`` of a
    notice's distinct words), ``labels`` (of phrases and notices) and ``score``: 1 with a phrase,
    else the largest share of a notice found.

    A-Z count as a-z. Blocks are twice as long as the longest notice and start every such length,
    so any stretch as long as a notice lies within one. Null and empty texts have no words, a
    score of 0 and null positions. Repeated rows come back as often as they are there. Other
    columns are ignored, whatever their names; an empty table gives an empty result.
    """
    ordered = _order_notices(documents, notices)
    needed = {label: int(np.ceil(share * len(codes))) for label, codes in ordered.items()}
    rarest = np.unique(np.concatenate([codes[:len(codes) - needed[label] + 1] for label, codes in ordered.items()]
                                      or [np.zeros(0, np.uint64)]))
    longest = max((len(_words(text)) for text in notices.values()), default=1)
    runs = [(word_codes(phrase.split()), label) for phrase, label in phrases.items()]

    def notices_in(codes: np.ndarray, hits: np.ndarray) -> list[dict]:
        found = []
        for block in np.unique(np.maximum(np.concatenate((hits // longest, hits // longest - 1)), 0)):
            begin = int(block) * longest
            words = np.unique(codes[begin:begin + 2 * longest])
            for label, notice in ordered.items():
                may_miss = len(notice) - needed[label]
                if len(words) < needed[label]:  # too few words in the block
                    continue
                early = _among(notice[:2 * may_miss + 1], words)
                if len(early) - early.sum() > may_miss:  # more missing by that place than a match allows
                    continue
                held = _among(notice, words)
                if held.sum() >= needed[label]:
                    found.append({"label": label, "first_word": begin, "last_word": min(begin + 2 * longest, len(codes)) - 1,
                                  "share": float(held.mean())})
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in texts_of(batch.column("text")):
                words = words_of(texts, LETTERS)
                bounds = words.per_row(len(texts))
                places = []
                for codes, label in runs:
                    n = len(words.code) - len(codes) + 1
                    if n <= 0:
                        continue
                    fits = words.row[:n] == words.row[len(codes) - 1:]
                    for i, code in enumerate(codes):
                        fits = fits & (words.code[i:n + i] == code)
                    places += [(int(words.row[at]), int(at), label) for at in np.flatnonzero(fits)]
                by_row: dict[int, list] = {}
                for row, at, label in places:
                    by_row.setdefault(row, []).append((at - int(bounds[row]), label))
                rare = np.flatnonzero(_among(words.code, rarest))
                rare_bounds = np.searchsorted(rare, bounds)
                for row in range(len(texts)):
                    base = by_row.get(row, [])
                    hits = rare[rare_bounds[row]:rare_bounds[row + 1]] - bounds[row]
                    more = notices_in(words.code[bounds[row]:bounds[row + 1]], hits) if len(hits) else []
                    own, labels = {label for _, label in base}, {m["label"] for m in more}
                    rows.append({
                        "n_words": int(bounds[row + 1] - bounds[row]), "n_base": len(base),
                        "first_word": min((at for at, _ in base), default=None),
                        "last_word": max((at for at, _ in base), default=None),
                        "base_labels": ",".join(sorted(own)), "notices": more, "labels": ",".join(sorted(own | labels)),
                        "score": 1.0 if base else max((m["share"] for m in more), default=0.0)})
            found = pa.RecordBatch.from_pylist(rows, schema=result)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], names=["doc_id", *result.names])

    notice = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])
    result = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.string()), ("notices", pa.list_(notice)),
                        ("labels", pa.string()), ("score", pa.float64())])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              f"notices {_MATCH}, labels string, score double")
