"""License scans with a positional index of rare words.

Every notice has a key phrase that must stand in a file word for word.  The index
lists, for the phrase's two words that are rarest in the corpus, their places in
it.  A file looks up its rarest license words first; most files have none and are
done.  Where both words stand at the right distance, the phrase is verified, and
the rest of the notice around it tells how much of it is there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table, slices, stored
from marketlens.llm.words import DIGITS, LOWER, word_lists, word_table

WORDS = word_table(DIGITS + LOWER + bytes(range(0x80, 0x100)))


@dataclass(frozen=True)
class Notice:
    """A license notice: its label, its key phrase, and the words around that (``_`` marks the phrase)."""

    label: str
    phrase: str
    wording: str = "_"


# Short phrases that count wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Wordings by which common licenses are named or granted.
NOTICES = (
    Notice("agpl-3.0", "gnu affero general public license", "under the terms of the _ version 3"),
    Notice("apache-2.0", "apache license version 2 0", "licensed under the _"),
    Notice("bsd", "redistribution and use in source and binary forms", "_ with or without modification are permitted"),
    Notice("bsl-1.0", "boost software license version 1 0", "distributed under the _"),
    Notice("cc-by-nc", "cc by nc", "licensed under _ 4 0"),
    Notice("cc-by-nd", "cc by nd", "licensed under _ 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under _ 4 0"),
    Notice("cc0", "cc0 1 0 universal", "dedicated to the public domain under _"),
    Notice("epl-2.0", "eclipse public license", "under the terms of the _ 2 0"),
    Notice("gpl-2.0", "gnu general public license version 2", "licensed under the _"),
    Notice("gpl-3.0", "gnu general public license version 3", "licensed under the _"),
    Notice("isc", "permission to use copy modify and or distribute this software", "_ for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the _"),
    Notice("mit", "mit license", "released under the _"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "_ of this software and associated documentation files"),
    Notice("mpl-2.0", "mozilla public license", "subject to the terms of the _ v 2 0"),
    Notice("unlicense", "free and unencumbered software", "this is _ released into the public domain"),
)


class NoticeIndex:
    """Finds notices in files, given how rare their words are.

    ``documents`` tells in how many documents each license word occurs.
    """

    def __init__(self, notices: tuple[Notice, ...], documents: dict[bytes, int], total: int):
        self.notices = notices
        self.codes = {w: i for i, w in enumerate(vocabulary(notices), 1)}
        self.rarity = np.zeros(len(self.codes) + 1)
        for word, code in self.codes.items():
            self.rarity[code] = np.log((total + 1) / (documents.get(word, 0) + 1)) + 1e-9
        self.entries = []
        for notice in notices:
            phrase = self._coded(notice.phrase)
            before, after = (self._coded(part) for part in notice.wording.split("_"))
            rare = np.argsort(-self.rarity[phrase], kind="stable")[:2]
            self.entries.append((phrase, rare, np.concatenate([before, phrase, after]), len(before)))
        self.rare_codes = np.zeros(len(self.codes) + 1, bool)
        for phrase, rare, _, _ in self.entries:
            self.rare_codes[phrase[rare[0]]] = True

    def _coded(self, words: str) -> np.ndarray:
        return np.array([self.codes[w] for w in words.encode().split()], np.int64)

    def read(self, text: bytes) -> np.ndarray:
        """The words of a text as codes, 0 for words of no notice."""
        lists = [np.fromiter(map(self.codes.get, words, repeat(0)), np.int16, len(words)) for words in word_lists(text, WORDS)]
        return np.concatenate(lists) if lists else np.zeros(0, np.int16)

    def find(self, file: np.ndarray) -> list[tuple[Notice, np.ndarray, float]]:
        """Each notice in a file of codes, with the places of its phrase and the share of its wording that is there."""
        at = np.flatnonzero(self.rare_codes[file])
        if not len(at):
            return []
        held, found = file[at], []
        for notice, (phrase, rare, wording, ahead) in zip(self.notices, self.entries, strict=True):
            starts = at[held == phrase[rare[0]]] - rare[0]
            starts = starts[(starts >= 0) & (starts + len(phrase) <= len(file))]
            for place in [*rare[1:], *range(len(phrase))]:
                starts = starts[file[starts + place] == phrase[place]]
            if len(starts):
                there = np.zeros(len(starts))
                for place, code in enumerate(wording, -ahead):
                    here = starts + place
                    inside = (here >= 0) & (here < len(file))
                    there += self.rarity[code] * (inside & (file[np.where(inside, here, 0)] == code))
                found.append((notice, starts, min(1.0, float(there.max() / self.rarity[wording].sum()))))
        return found


def vocabulary(notices: tuple[Notice, ...]) -> list[bytes]:
    """Every word of the notices, sorted."""
    return sorted({w for n in notices for w in n.wording.replace("_", n.phrase).encode().split()})


def word_documents(texts: DataFrame, words: list[bytes]) -> DataFrame:
    """(word, docs): in how many of ``texts`` (a binary column ``text``) each of ``words`` occurs."""
    wanted = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                docs.update(set().union(*[wanted.intersection(w) for w in word_lists(text, WORDS)]))
        yield pa.RecordBatch.from_arrays([pa.array(list(docs), pa.binary()), pa.array(list(docs.values()), pa.int64())], ["word", "docs"])

    return texts.mapInArrow(count, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))


NOTICE_SPAN = "struct<label:string,start:int,end:int,share:double>"
FOUND = (f"doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
         f"score double, notices array<{NOTICE_SPAN}>")


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: tuple[Notice, ...] = PHRASES) -> DataFrame:
    """The license notices of every document (doc_id, text).

    ``n_base``, ``first_word`` and ``last_word`` count and place the ``phrases``, in words
    from 0; ``labels`` also names the ``notices``.  ``notices`` lists each notice's first
    place, as a span of words, with the share of its wording that stands there, weighted by
    rarity; ``score`` is the largest share.  Null and empty texts have no words and score 0.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    every = (*phrases, *notices)
    documents = {bytes(r.word): r.docs for r in word_documents(texts, vocabulary(every)).collect()}  # a row per license word
    index = NoticeIndex(every, documents, texts.count())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")],
                            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                            ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                            ("share", pa.float64())])))])
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                file = index.read(text)
                found = index.find(file)
                base = [(n.label, starts) for n, starts, _ in found if n in phrases]
                rows.append({
                    "doc_id": doc_id, "n_words": len(file), "n_base": sum(len(s) for _, s in base),
                    "first_word": min((int(s[0]) for _, s in base), default=None),
                    "last_word": max((int(s[-1]) for _, s in base), default=None),
                    "base_labels": ",".join(sorted({label for label, _ in base})),
                    "labels": ",".join(sorted({n.label for n, _, _ in found})),
                    "score": max((share for _, _, share in found), default=0.0),
                    "notices": [{"label": n.label, "start": int(s[0]), "end": int(s[0]) + len(n.phrase.split()), "share": share}
                                for n, s, share in found]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.mapInArrow(scan, FOUND)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document of the corpus."""
    return stored(scan_licences(read_corpus_table(spark, data_dir, "documents")), "licences")
