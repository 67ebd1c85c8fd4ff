"""Language identification of whole texts, span by span.

A word's letters give its script, and the script leaves only the languages that
are written in it.  Letter trigrams score the word in each of those.  Viterbi
then labels the words of a text: changing language costs a penalty, so spans
change language only where the words insist.  Most texts have one language; a
running sum shows when no change can pay, and the step-by-step search is left
for the others.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table, remainder, slices
from marketlens.operators.ordering import global_position

DOCS_PER_LANGUAGE = 1500
MAX_TRIGRAMS = 60_000
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = -20.0
UNDETERMINED = "und"
CACHED_LETTERS = 6_000_000
WORD = re.compile(r"[^\W\d_]+")
#: First code point of each range of letters, and its script.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPT_STARTS = [start for start, _ in SCRIPT_RANGES]


def script(letter: str) -> str:
    return SCRIPT_RANGES[bisect_right(SCRIPT_STARTS, ord(letter)) - 1][1]


def trigrams(word: str) -> list[str]:
    edged = f" {word} "
    return [edged[i : i + 3] for i in range(len(word))]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their scripts, and log probabilities per trigram; ``unseen`` serves all others."""

    languages: tuple[str, ...]
    scripts: tuple[frozenset[str], ...]
    trigrams: dict[str, tuple[float, ...]]
    unseen: tuple[float, ...]


def trigram_codes(text: str) -> np.ndarray:
    """Every three letters of ``text`` in a row as one number."""
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    return letters[:-2] << np.uint64(42) | letters[1:-1] << np.uint64(21) | letters[2:]


class WordScores:
    """Scores of words in every language, a row per language; new words are worked out together.

    Words stand between white space here, so one may hold several runs of letters.
    """

    def __init__(self, model: LanguageModel, cached_letters: int = CACHED_LETTERS):
        self.model, self.cached_letters = model, cached_letters
        self.index: dict[str, int] = {}
        self.held = 0
        self.rows, self.letters = np.zeros((len(model.languages), 1024)), np.zeros(1024, np.int64)
        known = sorted((int(trigram_codes(gram)[0]), logs) for gram, logs in model.trigrams.items())
        self.codes = np.array([code for code, _ in known], np.uint64)
        self.logs = np.array([*(logs for _, logs in known), model.unseen]).reshape(len(known) + 1, -1)
        self.fits = np.array([[name in own for own in model.scripts] for _, name in SCRIPT_RANGES])

    def _score(self, runs: list[str]) -> np.ndarray:
        """A row per run of letters: log probabilities below the best, within the languages of its script."""
        joined = f" {' '.join(runs)} "
        codes = trigram_codes(joined)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        logs = self.logs[np.where(self.codes[at] == codes, at, len(self.codes))]
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        starts = np.cumsum(sizes + 1) - sizes - 1
        logs[starts[1:] - 1] = 0  # these reach from one run into the next
        found = np.add.reduceat(logs, starts, axis=0)
        first = np.fromiter((ord(run[0]) for run in runs), np.int64, len(runs))
        fits = self.fits[np.searchsorted(SCRIPT_STARTS, first, side="right") - 1]
        scored = np.where(fits, found - found.max(axis=1, keepdims=True), OTHER_SCRIPT)
        return np.where(fits.any(axis=1, keepdims=True), scored, 0)

    def _learn(self, new: list[str]) -> None:
        runs = [[run for run in WORD.findall(word.lower()) if run.isalpha() or any(map(str.isalpha, run))] for word in new]
        at = np.arange(len(self.index), len(self.index) + len(new))
        self.index.update(zip(new, at.tolist(), strict=True))
        self.held += sum(map(len, new))
        room = len(self.letters)
        if len(self.index) > room:
            more = max(room, len(self.index) - room)
            self.rows, self.letters = np.pad(self.rows, ((0, 0), (0, more))), np.pad(self.letters, (0, more))
        self.rows[:, at], self.letters[at] = 0, [sum(map(len, own)) for own in runs]
        if flat := [run for own in runs for run in own]:
            np.add.at(self.rows.T, np.repeat(at, [len(own) for own in runs]), self._score(flat))

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The scores and the number of letters of each word."""
        if self.held > self.cached_letters:
            self.index.clear()
            self.held = 0
        if new := [word for word in set(words) if word not in self.index]:
            self._learn(new)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        return self.rows[:, at], self.letters[at]


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word that maximises the sum of scores less a penalty per change."""
    top = int(scores.sum(axis=1).argmax())
    gain = np.cumsum(scores - scores[top], axis=1)
    low = np.minimum(np.minimum.accumulate(gain, axis=1), 0)
    if (gain - low).max() <= penalty / 2:  # k changes make room for up to k + 1 stretches in other languages
        return np.full(scores.shape[1], top)
    total, *rest = scores.T.tolist()
    back = []
    for own in rest:
        high = max(total)
        best, least = total.index(high), high - penalty
        back.append([i if x >= least else best for i, x in enumerate(total)])
        total = [max(x, least) + y for x, y in zip(total, own, strict=True)]
    path = [total.index(max(total))]
    for came_from in reversed(back):
        path.append(came_from[path[-1]])
    return np.array(path[::-1])


def language_spans(text: str | None, scores: WordScores) -> list[tuple[int, int, str, int]]:
    """Spans of one language: start, end, language and letters; [] without a letter."""
    words = (text or "").split()
    if not words or not scores.model.languages:
        return []
    found, letters = scores(words)
    if not letters.any():
        return []
    path = best_path(found)
    cuts = np.flatnonzero(np.diff(path)) + 1
    sums = np.add.reduceat(letters, [0, *cuts])
    starts = [0]
    if len(cuts):
        at = [m.start() for m in re.finditer(r"\S+", text)]
        starts += [at[i] for i in cuts]
    return [(a, b, scores.model.languages[path[i]], int(n)) for a, b, i, n in
            zip(starts, [*starts[1:], len(text)], [0, *cuts], sums, strict=True)]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = defaultdict(Counter)
    for batch in slices(batches, "text"):
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            words[lang].update(WORD.findall((text or "").lower()))
    for lang, counts in words.items():
        found: Counter = Counter()
        for word, n in counts.items():
            for gram in trigrams(word):
                found[gram] += n
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()),
                                          "gram": pa.array(list(found), pa.string()),
                                          "n": pa.array(list(found.values()), pa.int64())})


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``docs_per_language`` documents of each language, or all if there are fewer.

    A hash of ``doc_id`` decides which, at a rate set by the language's size, so no
    language is sorted.  Rows without text or language are left out.  The model holds
    ``MAX_TRIGRAMS`` trigrams, the most frequent of each language in turn, so a small
    language has as much room as a large one.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    rates = known.groupBy("lang").agg((F.lit(float(docs_per_language)) / F.count(F.lit(1))).alias("_rate"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    found = (known.select("doc_id", "text", "lang").join(F.broadcast(rates), "lang")  # a row per language
                  .where(place < F.col("_rate")).select("text", "lang")
                  .mapInArrow(_count_trigrams, "lang string, gram string, n long")
                  .groupBy("gram", "lang").agg(F.sum("n").alias("n")))
    ranked = global_position(found, ["lang", F.desc("n"), "gram"], "_at")
    firsts = ranked.groupBy("lang").agg(F.min("_at").alias("_first"))
    counts = (ranked.join(F.broadcast(firsts), "lang")
                    .groupBy("gram").agg(F.min(F.col("_at") - F.col("_first")).alias("rank"),
                                         F.collect_list(F.struct("lang", "n")).alias("by_lang"))
                    .orderBy("rank", "gram").limit(MAX_TRIGRAMS).collect())
    languages = tuple(sorted({x["lang"] for r in counts for x in r["by_lang"]}))
    place = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((len(counts), len(languages)))
    scripts: dict[str, Counter] = defaultdict(Counter)
    for i, row in enumerate(counts):
        for lang, n in row["by_lang"]:
            table[i, place[lang]] = n
            scripts[lang][script(row["gram"][1])] += n
    total = table.sum(axis=0) + 0.5 * (len(counts) + 1)
    logs = np.log((table + 0.5) / total)
    return LanguageModel(
        languages, tuple(frozenset(s for s, n in scripts[x].items() if n >= 0.02 * scripts[x].total()) for x in languages),
        {r["gram"]: tuple(v) for r, v in zip(counts, logs.tolist(), strict=True)}, tuple(np.log(0.5 / total).tolist()))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id and ``spans`` (start, end, lang, letters) of every document.

    Null texts and texts without a letter have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string()),
                                   ("letters", pa.int64())]))
        names = ("start", "end", "lang", "letters")
        for batch in slices(batches, "text"):
            spans = [[dict(zip(names, s, strict=True)) for s in language_spans(t, scores)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<start:int,end:int,lang:string,letters:long>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language and its share of the letters, learned from three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labelled = label_languages(docs, fit_languages(docs.where(remainder("doc_id", 4) != 2)))
    langs = F.array_distinct(F.transform("spans", lambda s: s["lang"]))
    letters = lambda lang: F.aggregate(F.filter("spans", lambda s: s["lang"] == lang), F.lit(0).cast("long"),
                                       lambda a, s: a + s["letters"])
    main = F.array_max(F.transform(langs, lambda x: F.struct(letters(x).alias("letters"), x.alias("lang"))))
    every = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["letters"])
    return labelled.withColumn("_main", main).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"),
        F.coalesce("_main.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(F.col("_main.letters") / every, F.lit(0.0)).alias("score"), F.size("spans").alias("n_spans"))
