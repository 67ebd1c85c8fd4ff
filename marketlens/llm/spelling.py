"""Groups spelling variants of words: those one edit apart, led by the most frequent.

Words meet by pivotal grams.  One edit spoils at most one of two bigrams that do
not overlap, and leaves everything on the far side of the other unchanged.  Each
word picks two such bigrams, its pivots, among its three rarest, by dynamic
programming over their frequencies.  All words are indexed by their three rarest
bigrams; a word finds its neighbours by looking up its pivots there.

The place of a bigram limits the search: the left pivot must have the same text
before it in both words, or the right pivot the same text after it.  Of the text on
its other side, half is unchanged too.  So what meets is a small part of the words
that share a bigram, and is verified by edit distance.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table, slices, stored
from marketlens.llm.words import HELD_WORDS, LOWER, word_lists, word_table

LETTERS = word_table(LOWER + bytes(range(0xC0, 0x100)))  # of Latin-1, a byte for each letter
SHORTEST = 5
FEWEST = 3
LEADS = 2
NOISE = 97


def drop_letter(doc_id: str, runs: list[bytes], noise: int = NOISE) -> Iterator[bytes]:
    """The runs of a document, one in ``noise`` of them, chosen by checksum, without one of its letters."""
    seed = zlib.crc32(f"{doc_id}:".encode())
    for run in runs:
        mark = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), seed)
        if mark % noise == 0:
            at = mark % len(run)
            run = run[:at] + run[at + 1 :]
        yield run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()

    def rows() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total], pa.string()),
                                            pa.array(list(total.values()), pa.int64())], ["word", "n"])
        total.clear()
        return found

    for batch in slices(batches, "text"):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            for words in word_lists(text.encode("latin-1", "replace"), LETTERS):
                times = Counter(words)
                runs = [w for w in times if len(w) >= SHORTEST]
                for run, word in zip(runs, drop_letter(doc_id, runs), strict=True):
                    if len(word) >= SHORTEST:
                        total[word] += times[run]
        if len(total) > HELD_WORDS:
            yield rows()
    yield rows()


def spelled_words(docs: DataFrame) -> DataFrame:
    """(word, n): words of at least ``SHORTEST`` letters that ``docs`` (doc_id, text) hold ``FEWEST`` times or more."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def _bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()
    for batch in batches:
        for word in batch.column("word").to_pylist():
            total.update(map("".join, zip(word, word[1:])))
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["gram", "n"])


def rare_grams(word: bytes, rank: dict[bytes, int]) -> dict[bytes, tuple[int, int]]:
    """The bigrams at the three rarest places of a word, with their first and last place."""
    places: dict[bytes, tuple[int, int]] = {}
    counts: Counter = Counter()
    for i in range(len(word) - 1):
        gram = word[i : i + 2]
        places[gram] = places.get(gram, (i, i))[0], i
        counts[gram] += 1
    found, held = {}, 0
    for gram in sorted(places, key=rank.__getitem__):
        found[gram] = places[gram]
        held += counts[gram]
        if held >= 3:
            break
    return found


def pivots(grams: dict[bytes, tuple[int, int]], n: dict[bytes, int]) -> tuple[int, int]:
    """The places of two bigrams that do not overlap and are together least frequent.

    The left one is taken at its first place and the right one at its last.  Going
    through the ends from left to right, the best pair up to a place is either the
    best so far or ends there with the best left pivot before it.
    """
    ends = sorted((last, gram) for gram, (_, last) in grams.items())
    starts = sorted((first, gram) for gram, (first, _) in grams.items())
    best, left, i = None, None, 0
    for last, gram in ends:
        while i < len(starts) and starts[i][0] + 2 <= last:
            left = min(x for x in (left, (n[starts[i][1]], starts[i][0])) if x is not None)
            i += 1
        if left is not None:
            best = min(x for x in (best, (left[0] + n[gram], left[1], last)) if x is not None)
    return best[1], best[2]


def unchanged(text: bytes, same: int, length: int, side: int) -> Iterator[int]:
    """Keys of what ``text`` may share with a word of ``length`` letters that equals it for the first ``same``.

    One edit after those leaves the first or the second half of the rest as it was.
    """
    half = (length - same) // 2
    seed = 4 * length + side
    yield xxhash.xxh64_intdigest(text[: same + half], seed) >> 1
    rest = len(text) - (length - same - half)
    if half and rest >= same:
        yield xxhash.xxh64_intdigest(text[:same] + b" " + text[rest:], seed + 2) >> 1


def _keys(n: dict[bytes, int]):
    """Lists, per word, the keys it looks up and the keys it is indexed by."""
    rank = {gram: i for i, gram in enumerate(sorted(n, key=lambda g: (n[g], g)))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            asked, indexed = [], []
            for word in batch.column("word").to_pylist():
                text = word.encode("latin-1")
                back, size = text[::-1], len(text)
                grams = rare_grams(text, rank)
                first, last = pivots(grams, n)
                asked.append([key for length in (size - 1, size, size + 1) for read, same, side in
                              ((text, first + 2, 0), (back, size - last, 1)) for key in unchanged(read, same, length, side)])
                indexed.append([key for i, j in grams.values() for read, same, side in
                                ((text, i + 2, 0), (back, size - j, 1)) if same < size for key in unchanged(read, same, size, side)])
            keys = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(asked, keys), pa.array(indexed, keys)],
                                             ["word", "n", "asked", "indexed"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b) for every two of ``words`` (word, n) that differ by one letter, from both sides.

    Of two words, the one whose three rarest bigrams are rarer is sure to find the other.
    """
    grams = {r.gram.encode("latin-1"): r.n for r in words.mapInArrow(_bigrams, "gram string, n long").groupBy("gram")
             .agg(F.sum("n").alias("n")).collect()}  # at most the square of the alphabet's 90 letters
    keyed = stored(words.mapInArrow(_keys(grams), "word string, n long, asked array<long>, indexed array<long>"), "word-keys")
    asking, held = (keyed.select(F.explode(c).alias("key"), F.col("word").alias(w), F.col("n").alias(f"n_{w}"))
                    for c, w in (("asked", "a"), ("indexed", "b")))
    close = asking.join(held, "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).drop("key")
    return close.union(close.select("b", "n_b", "a", "n_a")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends.  Each step doubles the stretch followed."""
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        after = stored(found.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        found = after.select("word", "root")
        if not after.where("moved").limit(1).count():
            return found


def spelling_groups(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` (doc_id, text).

    A word's form is its most frequent near word, ties to the first in code-point order, if
    that is at least ``LEADS`` times as frequent.  Forms grow in frequency, so following them ends.
    Null texts have no words.
    """
    words = stored(spelled_words(docs), "words")
    near = near_words(words).groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("form"))).alias("best"))
    leads = -F.col("best.n") >= LEADS * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.n")).alias("form_n")), "forms")
    return formed.join(roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants of every word of the corpus."""
    return spelling_groups(read_corpus_table(spark, data_dir, "documents"))
