"""Toxicity scores from a learned lexicon, tolerant of misspellings and of quotation.

The lexicon holds word stems that labelled toxic texts have and clean ones
lack.  Its trie is intersected with a Levenshtein automaton, made
deterministic state by state as words ask for it, so a word costs a few
dictionary look-ups however many stems there are.  Each match is weighed by the
text around it: a stem inside quotation marks counts less than open abuse, and
matches close together count more than scattered ones.  A logistic model turns
those sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.tables import read_corpus_table, remainder, slices

SAMPLE_ROWS = 6000
MAX_STEMS = 1000
STEM_LENGTHS = range(4, 13)
FUZZY_FROM = 5
FUZZY_WEIGHT = 0.6
QUOTED_WEIGHT = 0.3
WINDOW = 120
THRESHOLD = 0.7
WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile(r"[\"“”„«»]")


class StemMatcher:
    """Finds words that begin with a stem, or are one edit away from a whole stem.

    An automaton state is a set of (trie node, edits, owed letter): the owed
    letter is the first of two swapped ones.  The first letter is never edited,
    and stems under ``FUZZY_FROM`` letters must match as they are.
    """

    EXACT, DEAD = 1, 0

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][letter]
            self.ends[node] = len(stem)
        self.states: dict[frozenset, int] = {}
        self.items: list[frozenset] = [frozenset(), frozenset()]
        self.moves: list[dict[str, int]] = [{}, {}]
        self.near: list[bool] = [False, False]
        self.start = self._state({(0, 0, "")})

    def _state(self, items: set) -> int:
        for node, edits, owed in list(items):
            if edits == 0 and node and not owed:  # a letter of the stem is missing
                items.update((child, 1, "") for child in self.children[node].values())
        if any(edits == 0 and self.ends[node] for node, edits, _ in items):
            return self.EXACT
        key = frozenset(items)
        if not key:
            return self.DEAD
        if key not in self.states:
            self.states[key] = len(self.items)
            self.items.append(key)
            self.moves.append({})
            self.near.append(any(not owed and self.ends[node] >= FUZZY_FROM for node, _, owed in key))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, owed in self.items[state]:
            if owed:
                if owed == letter:
                    after.add((node, edits, ""))
                continue
            below = self.children[node]
            if letter in below:
                after.add((below[letter], edits, ""))
            if edits == 0 and node:
                after.add((node, 1, ""))
                for other, child in below.items():
                    after.add((child, 1, ""))
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1, other))
        return self._state(after)

    def weight(self, word: str) -> float:
        """1 for a word with a stem, less for a misspelled one, 0 for any other."""
        state = self.start
        for letter in word:
            after = self.moves[state].get(letter)
            if after is None:
                after = self.moves[state][letter] = self._step(state, letter)
            if after <= self.EXACT:
                return float(after)
            state = after
        return FUZZY_WEIGHT if self.near[state] else 0.0


def features(text: str | None, matcher: StemMatcher) -> tuple[float, float]:
    """Weighted matches in the whole text, and in its densest window."""
    lowered = (text or "").lower()
    weights = {w: x for w in set(WORD.findall(lowered)) if (x := matcher.weight(w))}
    if not weights:
        return 0.0, 0.0
    at, value = [], []
    marks = np.array([m.start() for m in QUOTES.finditer(lowered)])
    for m in WORD.finditer(lowered):
        if weight := weights.get(m.group()):
            i = np.searchsorted(marks, m.start())
            quoted = (i % 2 == 1 and i < len(marks) and m.start() - marks[i - 1] < WINDOW
                      and marks[i] - m.end() < WINDOW)
            at.append(m.start())
            value.append(weight * (QUOTED_WEIGHT if quoted else 1.0))
    total = np.concatenate([[0.0], np.cumsum(value)])
    ends = np.searchsorted(at, np.array(at) + WINDOW, side="right")
    return float(total[-1]), float((total[ends] - total[: len(at)]).max())


@dataclass(frozen=True)
class ToxicityModel:
    """Word stems, and the logistic weights of the two features and a constant."""

    stems: tuple[str, ...]
    weights: tuple[float, float, float]

    def scores(self, found: np.ndarray) -> np.ndarray:
        x = np.log1p(found) @ np.array(self.weights[:2]) + self.weights[2]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in slices(batches, "text"):
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(WORD.findall((text or "").lower()))
            (toxic if label else clean).update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
    keys = list(toxic.keys() | clean.keys())
    for i in range(0, len(keys), 50_000):
        part = keys[i : i + 50_000]
        yield pa.RecordBatch.from_pydict({
            "stem": part, "toxic": pa.array([toxic[k] for k in part], pa.int64()),
            "clean": pa.array([clean[k] for k in part], pa.int64())})


def choose_stems(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> tuple[str, ...]:
    """The stems that tell toxic texts: surer than chance allows over all candidates.

    A stem is lengthened while nine tenths of its toxic texts share the next letter,
    so that it names a word and not the letters that the word begins with.
    """
    if not counts or not toxic:
        return ()
    prior, least = toxic / (toxic + clean), np.log(len(counts)) + 3
    seen = {s: t for s, t, c in counts
            if t >= 9 * c and t * np.log(t / (t + c) / prior) >= least}
    longer: dict[str, str] = {}
    for stem, n in seen.items():
        if n >= 0.9 * seen.get(stem[:-1], n + n):
            longer[stem[:-1]] = stem
    chosen = {}
    for stem in seen:
        if any(stem[:n] in seen for n in STEM_LENGTHS if n < len(stem)):
            continue
        while stem in longer:
            stem = longer[stem]
        chosen[stem] = seen[stem]
    return tuple(sorted(sorted(chosen), key=lambda s: -chosen[s])[:MAX_STEMS])


def _fit(found: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, lightly regularised."""
    x = np.column_stack([np.log1p(found), np.ones(len(found))])
    w, ridge = np.zeros(3), np.diag([0.05, 0.05, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
    return tuple(float(v) for v in w)


def _feature_batches(stems: tuple[str, ...], key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = StemMatcher(list(stems))
        for batch in slices(batches, "text"):
            found = [features(t, matcher) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.float64())], [key, "total", "densest"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn stems and weights from at most ``sample_rows`` labelled documents.

    The sample is the rows with the smallest hash of ``doc_id``, so it is bounded
    and the same on every run.  Rows without a label are left out; repeated texts
    count once.  Without a toxic example no text scores as toxic.
    """
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
                    .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    labelled = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                    .groupBy(F.xxhash64("text").alias("doc_id"))
                    .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).cache())
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (labelled.select("text", "toxic").mapInArrow(_count_stems, "stem string, toxic long, clean long")
                      .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                      .where("toxic >= 3 and toxic >= 2 * clean").collect())
    stems = choose_stems([tuple(r) for r in counts], toxic, clean)
    rows = (labelled.select("doc_id", "text")
                    .mapInArrow(_feature_batches(stems, "doc_id"), "doc_id long, total double, densest double")
                    .join(labelled.select("doc_id", "toxic"), "doc_id").orderBy("doc_id").collect())
    labelled.unpersist()
    if not stems or not clean:
        return ToxicityModel((), (0.0, 0.0, -5.0))
    found = np.array([[r["total"], r["densest"]] for r in rows])
    return ToxicityModel(stems, _fit(found, np.array([r["toxic"] for r in rows], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; every other column stays.

    Null and empty texts score as a text without any match.
    """
    rest = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = StemMatcher(list(model.stems))
        for batch in slices(batches, "text"):
            found = [features(t, matcher) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.scores(np.array(found).reshape(-1, 2)))],
                [*batch.schema.names, score])

    return rest.mapInArrow(run, StructType([*rest.schema, StructField(score, DoubleType())]))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(remainder("doc_id", 3) != 1)
    model = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _feature_batches(model.stems, "doc_id")(batches):
            found = np.column_stack([batch.column("total"), batch.column("densest")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(found))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that do not score as toxic, with the columns they came with."""
    labels = read_corpus_table(spark, data_dir, "labels").where(remainder("doc_id", 3) != 1)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < THRESHOLD).select(*docs.columns)
