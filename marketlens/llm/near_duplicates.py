"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find.

A document is its set of five-word shingles.  In a SuperMinHash signature each
shingle visits the slots in an order of its own, and its rank in that order is
the leading part of the slot's value.  Once every slot holds a lower rank than
the next visit could bring, the rest of the work is skipped; most documents
stop after one or two visits per shingle.

Documents with equal sets are one class, so copies cost nothing further.
Classes that share a band of the signature with another are candidates, and links
are confirmed on full sets.  Pages of one site share bands by the hundred thousand
without being similar, so candidates meet by what is rare in them: similar sets
differ in so few shingles that one of the rarest of each must be common to both.

A group of near copies still shares its rare shingles.  So among the sets that have
one, a pivot is compared with all others first.  Members that end up connected need
no comparison with each other, and only what remains apart is compared in pairs.
The number of steps does not depend on the data.

Two bounds spare comparisons without losing a link.  A set with many shingles
that no other candidate has cannot link to anything.  And each set carries the
parity of its shingles per hash slot: where the parities of two sets differ, one
of them has a shingle that the other lacks.

Between larger sets, a link at the threshold escapes all bands with a probability
of about (1 - 0.75 ** 4) ** 32, or 5 in a million.  Bands miss more links between
very small sets, so these also meet by their smallest shingles: similar sets
differ in so few shingles that one of the first must be common to both.  No link
between sets of up to ``SMALL_SET`` shingles is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import SLICE_BYTES, read_corpus_table, slices, stored

SHINGLE = 5
SLOTS = 128
ROWS_PER_BAND = 4
SMALL_SET = 12
SIMILAR = 75
CACHED_WORDS = 400_000
PARITY_WORDS = 16
BROADCAST_ROWS = 4_000_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                        0xA0761D6478BD642F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every bit depends on every other."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        self.words: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """A text of one to four words is one shingle; a text without words has none."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        words += [b""] * (SHINGLE - len(words))
        if len(self.words) > self.cached_words:
            self.words.clear()
        for word in set(words):
            if word not in self.words:
                self.words[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        n = len(words) - SHINGLE + 1
        return np.unique(mixed(sum(hashes[i : i + n] * MULTIPLIERS[i] for i in range(SHINGLE))))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of each non-empty set, a row of ``SLOTS`` values."""
    out = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    element = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for rank in range(SLOTS):
        shift = np.full(1, rank, np.uint64)
        slot = (element + (element >> np.uint64(32) | np.uint64(1)) * shift) & np.uint64(SLOTS - 1)
        value = shift << np.uint64(56) | mixed(element + shift * MULTIPLIERS[0]) >> np.uint64(8)
        np.minimum.at(out.reshape(-1), owner * SLOTS + slot.astype(np.int64), value)
        open_ = out.max(axis=1) >= np.uint64(rank + 1 << 56)  # a later visit could still lower a slot
        keep = open_[owner]
        element, owner = element[keep], owner[keep]
        if not len(element):
            break
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = Shingler()
    for batch in slices(batches, "text"):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [[]] * len(sets)
        if full:
            rows = signatures([sets[i] for i in full]).reshape(len(full), -1, ROWS_PER_BAND)
            keys = mixed((rows * MULTIPLIERS[:ROWS_PER_BAND]).sum(axis=2, dtype=np.uint64)
                         + np.arange(rows.shape[1], dtype=np.uint64)).view(np.int64)
            for i, key in zip(full, keys, strict=True):
                n = len(sets[i])
                first = sets[i][: (100 - SIMILAR) * n // 100 + 1] if n <= SMALL_SET else sets[i][:0]
                bands[i] = np.concatenate([key, first.view(np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "class", "bands"])


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITY_WORDS`` hash slots, a bit that tells if it has an odd number of shingles."""
    slots = 64 * PARITY_WORDS
    odd = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = Shingler()
    for batch in slices(batches, "text"):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([parities(s) for s in sets], pa.list_(pa.int64()))], ["node", "shingles", "parity"])


def _similar_pairs(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "left"):
            keep = []
            for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(a) + len(b)
                shared = both - len(np.union1d(a, b)) if 100 * min(len(a), len(b)) >= least * max(len(a), len(b)) else 0
                keep.append(100 * shared >= least * (both - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def confirmed(pairs: DataFrame, sets: DataFrame, least: int = SIMILAR) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by at least ``least`` percent."""
    right = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    both = right.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    return both.select("a", "b", "left", "right").mapInArrow(_similar_pairs(least), "a long, b long")


def union_find(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it can reach.

    In each round all nodes hook onto the smallest root next to them and then
    skip to that root's own root, until nothing moves.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                       .select("node", F.least("node", "root").alias("root")), "roots")
    while True:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("_up"))
        risen = roots.join(above, "root").select("node", F.col("root").alias("was"), F.col("_up").alias("root"))
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                    .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("_near")))
        found = stored(risen.join(near, "node").select("node", "was", F.least("root", "_near").alias("root")), "roots")
        moved = found.where("root <> was").limit(1).count()
        roots = found.select("node", "root")
        if not moved:
            return roots


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set."""
    for batch in slices(batches, "shingles", SLICE_BYTES // 2):
        sets = [np.frombuffer(s, np.int64) for s in batch.column("shingles").to_pylist()]
        sizes = [len(s) for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                                          pa.array(np.concatenate(sets))], ["node", "n", "shingle"])


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """(bucket, node, n, shared): the shingles of each set by which every similar set can be met.

    ``n`` is the size of the set and ``shared`` the number of its shingles that any other
    set has.  In an order of all shingles, rarest first, two similar sets have one in
    common among the first quarter of each.  Shingles of one set only come first of all.
    """
    held = sets.select("node", "shingles").mapInArrow(_listed, "node long, n long, shingle long")
    times = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    own = Window.partitionBy("node")
    ranked = held.join(times, "shingle").select(
        F.col("shingle").alias("bucket"), "node", "n", F.count(F.lit(1)).over(own).alias("shared"),
        F.row_number().over(own.orderBy("times", "shingle")).alias("place"))
    first = F.floor((100 - SIMILAR) * F.col("n") / 100) + 1
    return ranked.where(F.col("place") + F.col("n") - F.col("shared") <= first).drop("place")


def _alike(a: str, b: str) -> Column:
    """False where two sets differ too much in size, or share too little with any set, to be similar."""
    both, shared = F.col(f"{a}.n") + F.col(f"{b}.n"), F.least(f"{a}.shared", f"{b}.shared")
    return ((100 * F.least(f"{a}.n", f"{b}.n") >= SIMILAR * F.greatest(f"{a}.n", f"{b}.n"))
            & (100 * shared >= SIMILAR * (both - shared)))


def _parities_allow(a: Column, b: Column, both: Column) -> Column:
    """False where two sets, of ``both`` shingles together, differ in too many slots to be similar."""
    apart = sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(PARITY_WORDS))
    return (100 + SIMILAR) * apart <= (100 - SIMILAR) * both


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b")).distinct()


def link_classes(sets: DataFrame) -> DataFrame:
    """(node, root) of the sets that have links."""
    marks = sets.select("node", (F.length("shingles") / 8).cast("long").alias("n"), "parity")
    members = stored(rarest_shingles(sets).select("bucket", F.struct("node", "n", "shared").alias("x")), "rarest-shingles")
    pivots = members.groupBy("bucket").agg(F.min_by("x", F.struct(-F.col("x.shared") / F.col("x.n"), "x.node")).alias("p"))
    against = members.join(pivots, "bucket").where("x.node <> p.node")
    left, right = (marks.select(F.col("node").alias(x), F.struct("n", "parity").alias(f"of_{x}")) for x in "ab")
    near = _pairs(against.where(_alike("p", "x")), "p", "x").join(left, "a").join(right, "b").where(
        _parities_allow(F.col("of_a.parity"), F.col("of_b.parity"), F.col("of_a.n") + F.col("of_b.n")))
    links = stored(confirmed(near.select("a", "b"), sets), "similar")
    roots = union_find(links)
    labelled = stored(members.select("bucket", "x", F.col("x.node").alias("node")).join(roots, "node", "left")
                             .select("bucket", "node", "x.n", "x.shared", F.coalesce("root", "node").alias("root")), "labelled")
    apart = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    open_ = stored(labelled.join(apart, "bucket").join(marks.select("node", "parity"), "node"), "unsettled")
    left, right = (open_.select("bucket", F.struct("node", "n", "shared", "parity", "root").alias(x)) for x in "pq")
    rest = left.join(right, "bucket").where((F.col("p.root") < F.col("q.root")) & _alike("p", "q") & _parities_allow(
        F.col("p.parity"), F.col("q.parity"), F.col("p.n") + F.col("q.n")))
    return union_find(links.union(stored(confirmed(_pairs(rest, "p", "q"), sets), "similar")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to.  Null texts and texts
    without words have no shingles and no links.  Rows with a null doc_id cannot
    stand for a group or be named in one, so all of them are kept.
    """
    described = stored(docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, class binary, bands array<long>"), "signatures")
    full = described.where("n_shingles > 0")
    classes = full.groupBy("class").agg(F.min("doc_id").alias("node"))
    firsts = stored(full.select("doc_id", "class").join(classes, "class").where("doc_id = node")
                        .select("node", "class").distinct(), "classes")
    banded = (full.select("class", F.col("doc_id").alias("node"), "bands").join(firsts, ["class", "node"], "left_semi")
                  .select("node", F.explode("bands").alias("bucket")))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low < _high")
    nodes = stored(banded.join(shared.select("bucket"), "bucket").select(F.col("node").alias("doc_id")).distinct(), "candidates")
    wanted = F.broadcast(nodes) if nodes.count() <= BROADCAST_ROWS else nodes
    sets = stored(docs.select("doc_id", "text").join(wanted, "doc_id")
                      .mapInArrow(_shingle_sets, "node long, shingles binary, parity array<long>").dropDuplicates(["node"]), "shingle-sets")
    roots = link_classes(sets)
    labelled = firsts.join(roots, "node", "left").select("class", F.coalesce("root", "node").alias("component_id"))
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class"))
                     .join(labelled, "class", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                     .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group, and every row with a null doc_id, with the columns they came with."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))
