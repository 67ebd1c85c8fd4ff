"""How far the wording of the sources of a language lies apart.

Per language, the counts of every term in every source form a matrix.  A term's
share in a source is its smoothed frequency, and two sources differ by the
triangular distance of their shares, summed over all terms.

Most of the matrix is empty, and an absent term has the same share throughout a
source.  So blocks of the matrix are kept as k2-trees: a quadrant is cut further
only if it holds any count.  The trees of two blocks are walked together, for all
pairs of their sources at once.  Where both are empty, every column adds the same
amount and the quadrant is priced by its width; single differences are worked out
only where at least one source has the term.

A task gets two blocks of at most ``SIDE`` sources and about ``COLUMNS`` terms,
however many there are.  All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table, slices, stored
from marketlens.llm.words import HELD_WORDS, LOWER, word_lists, word_table

TERMS = word_table(LOWER + bytes(range(0x80, 0x100)))
MIN_DOCS = 10
WHOLE = 1_000_000_000
TOP_TERMS = 10
SIDE = 256
COLUMNS = 4096
OPEN_QUADRANTS = 1 << 15


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, per language and source."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in groups.items():
            n = len(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(times), pa.binary()),
                 pa.array(list(times.values()), pa.int64()), pa.array([docs[t] for t in times], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        groups.clear()

    for batch in slices(batches, "text"):
        for lang, source, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")], strict=True):
            times, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for words in word_lists(text, TERMS):
                times.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(times) for times, _ in groups.values()) > HELD_WORDS:
            yield from rows()
    yield from rows()


def share(n: Column, size: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (n + 2) / (size + 2 * terms)), exact for counts of any size."""
    wide = (n + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", wide, (size + 2 * terms).cast("decimal(20,0)")) + 1


def distance(p, q):
    """floor((p - q)^2 / (p + q)) of two arrays of shares."""
    return (p - q) ** 2 // (p + q)


class CountTree:
    """A block of the matrix: shares per source and term, and per level the quadrants that hold any count."""

    def __init__(self, blank: np.ndarray, columns: int, row: np.ndarray, column: np.ndarray, shares: np.ndarray):
        self.blank = blank
        self.shares = np.repeat(blank[:, None], columns, axis=1)
        self.shares[row, column] = shares
        some = np.zeros(self.shares.shape, bool)
        some[row, column] = True
        self.levels = [some]

    def grow(self, height: int) -> None:
        """Add levels of quadrants, each two by two of the one below, up to ``height`` in all."""
        while len(self.levels) < height:
            below = self.levels[-1]
            even = np.pad(below, [(0, n % 2) for n in below.shape])
            self.levels.append(even.reshape(even.shape[0] // 2, 2, even.shape[1] // 2, 2).any(axis=(1, 3)))


def block_distances(left: CountTree, right: CountTree) -> np.ndarray:
    """The summed distance of every source of ``left`` to every source of ``right``.

    Of a block with itself, only pairs in ascending order are worked out.
    """
    rows, others, columns = len(left.blank), len(right.blank), left.shares.shape[1]
    sums, even = np.zeros((rows, others), np.int64), np.zeros((rows, others), np.int64)
    if not columns:
        return sums
    height = int(max(rows, others, columns) - 1).bit_length() + 1
    left.grow(height)
    right.grow(height)
    width = [np.zeros((left.levels[i].shape[0], right.levels[i].shape[0]), np.int64) for i in range(height)]
    start = np.zeros(1, np.int64)
    open_ = [(height - 1, start, start, start)]
    while open_:
        level, a, b, c = open_.pop()
        if len(a) > OPEN_QUADRANTS:
            half = len(a) // 2
            open_ += [(level, a[:half], b[:half], c[:half]), (level, a[half:], b[half:], c[half:])]
            continue
        some = left.levels[level][a, c] | right.levels[level][b, c]
        empty = ~some
        np.add.at(width[level], (a[empty], b[empty]), np.minimum(c[empty] + 1 << level, columns) - (c[empty] << level))
        a, b, c = a[some], b[some], c[some]
        if level == 0:
            np.add.at(sums, (a, b), distance(left.shares[a, c], right.shares[b, c]))
            continue
        down = [(2 * x[:, None] + np.array(step)).ravel() for x, step in
                ((a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1, 0, 0, 1, 1]), (c, [0, 1] * 4))]
        within = ((down[0] < left.levels[level - 1].shape[0]) & (down[1] < right.levels[level - 1].shape[0])
                  & (down[2] < left.levels[level - 1].shape[1]))
        if left is right:
            within &= down[0] <= down[1]
        if within.any():
            open_.append((level - 1, *[x[within] for x in down]))
    for level in range(height):
        even += width[level][np.arange(rows)[:, None] >> level, np.arange(others) >> level]
    return sums + even * distance(left.blank[:, None], right.blank)


def _tile(key: tuple, entries: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between the sources of two blocks over one block of terms."""
    lang, first, second, _ = (k.as_py() for k in key)
    terms = entries.column("term").combine_chunks().dictionary_encode()
    columns, codes = len(terms.dictionary), terms.indices.to_numpy(zero_copy_only=False)
    place = np.empty(columns, np.int64)  # common terms first, so that empty stretches lie together
    place[np.argsort(-np.bincount(codes, minlength=columns), kind="stable")] = np.arange(columns)

    def block(n: int) -> tuple[pa.Array, CountTree]:
        own = groups.filter(pc.equal(groups.column("block"), n)).sort_by("row")
        held = pc.equal(entries.column("block"), n).to_numpy()
        tree = CountTree(own.column("blank").to_numpy(), columns, entries.column("row").to_numpy()[held],
                         place[codes[held]], entries.column("share").to_numpy()[held])
        return own.column("source").combine_chunks(), tree

    names, left = block(first)
    others, right = (names, left) if first == second else block(second)
    sums = block_distances(left, right)
    a, b = np.triu_indices(len(names), 1) if first == second else (x.ravel() for x in np.indices(sums.shape))
    return pa.table({
        "lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)), "other": others.take(pa.array(b)),
        "value": pa.array(sums[a, b]), "columns": pa.array(np.full(len(a), columns)),
        "blank": pa.array(distance(left.blank[a], right.blank[b]))})


def _in_tiles(rows: DataFrame, blocks: str = "blocks") -> DataFrame:
    """``rows`` once for every pair of source blocks that theirs belongs to."""
    fanned = rows.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    return fanned.select(*rows.columns, F.least("block", "_with").alias("first"), F.greatest("block", "_with").alias("second"))


def source_distances(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, other, value) for every two sources of a language, from either side."""
    spread = groups.withColumn("parts", F.greatest(F.lit(1).cast("long"), F.ceil(F.col("terms") / COLUMNS)))
    sides = _in_tiles(spread.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))).select(
        "lang", "first", "second", "part", "source", "block", "row", "blank")
    entries = kept.join(spread.select("lang", "source", "block", "blocks", "row", "parts"), ["lang", "source"])
    entries = _in_tiles(entries.withColumn("part", F.pmod(F.xxhash64("term"), "parts"))).select(
        "lang", "first", "second", "part", "block", "row", "term", "share")
    entries = entries.toDF(*entries.columns)  # tells its columns from those of the other side
    key = ["lang", "first", "second", "part"]
    tiles = entries.groupBy(*key).cogroup(sides.groupBy(*key)).applyInArrow(
        _tile, "lang string, source string, other string, value long, columns long, blank long")
    whole = tiles.groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value"), F.sum("columns").alias("columns"), F.max("blank").alias("blank"))
    whole = whole.join(groups.select("lang", "terms").distinct(), "lang").select(  # terms that neither block has
        "lang", "source", "other", (F.col("value") + (F.col("terms") - F.col("columns")) * F.col("blank")).alias("value"))
    return whole.union(whole.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its distance to each other source, and its most overused terms.

    ``docs`` has text, lang and source; nulls count as ''.  Terms are runs of letters and
    of characters beyond ASCII, kept if at least ``min_docs`` documents of the language
    have them.  Rows are (lang, source, part, item, value, rank): part ``pair`` ranks all
    other sources, part ``term`` the ``top`` terms.  Sources without terms are compared too.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    found = named.mapInArrow(_count, "lang string, source string, term binary, n long, docs long").repartition("lang", "term")
    counts = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")  # one row for each source; no further shuffle
    kept = stored(counts.select("lang", "source", "term", "n", F.sum("n").over(same_term).alias("n_lang"),
                                F.sum("docs").over(same_term).alias("docs")).where(F.col("docs") >= min_docs).drop("docs"), "term-counts")
    langs = kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    none = F.lit(0).cast("long")
    groups = (named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                   .select("lang", "source", F.coalesce("size", none).alias("size"), F.coalesce("terms", none).alias("terms"),
                           "lang_size", number.alias("place")))
    blank = F.when(F.col("terms") > 0, share(none, F.col("size"), F.col("terms"))).otherwise(1)
    last = F.max("place").over(Window.partitionBy("lang"))
    groups = stored(groups.select("*", blank.alias("blank"), F.floor(F.col("place") / SIDE).alias("block"),
                                  (F.col("place") % SIDE).alias("row"), (F.floor(last / SIDE) + 1).alias("blocks")), "sources")
    shares = stored(kept.join(groups.select("lang", "source", "size", "terms", "lang_size"), ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("size"), F.col("terms")).alias("share"),
        share(F.col("n_lang"), F.col("lang_size"), F.col("terms")).alias("usual")), "term-shares")
    pairs = source_distances(groups, shares.drop("usual")).select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    apart = F.col("share") - F.col("usual")
    terms = shares.where(apart > 0).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        F.call_function("div", apart * apart, F.col("share") + F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language of the corpus lie apart, and by which terms."""
    return source_divergence(read_corpus_table(spark, data_dir, "documents"))


# The same result in DuckDB, used to check the job: every pair of sources over every kept term.
SOURCE_DIVERGENCE_SQL = r"""WITH docs AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
kept AS (SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM docs) GROUP BY ALL HAVING count(*) >= 10),
found AS (SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM docs)
          SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source, true AS own FROM docs UNION ALL SELECT DISTINCT lang, '', false FROM docs),
counts AS (SELECT lang, source, true AS own, term, n FROM found
           UNION ALL SELECT lang, '', false, term, sum(n) FROM found GROUP BY ALL),
filled AS (SELECT g.lang, g.source, g.own, k.term, coalesce(c.n, 0)::HUGEINT AS n
           FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, own, term)),
shares AS (SELECT lang, source, own, term, n,
                  1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source, own) AS p FROM filled),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source AND a.own AND b.own
          GROUP BY ALL
          UNION ALL SELECT a.lang, a.source, 'pair', b.source, 0 FROM groups a JOIN groups b ON a.lang = b.lang
          WHERE a.own AND b.own AND a.source <> b.source AND a.lang NOT IN (SELECT lang FROM kept)),
terms AS (SELECT a.lang, a.source, 'term' AS part, a.term AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.own AND NOT b.own
          WHERE a.n > 0 AND a.p > b.p)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms) QUALIFY part = 'pair' OR rank <= 10"""
