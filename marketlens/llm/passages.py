"""Passages that repeat an earlier document, found by refining buckets of positions.

Every text position starts in the bucket of its next 8 bytes.  A bucket is
refined by pairing its identifier with the one at a later offset: two 8-byte
identifiers make one for 16 bytes, two of those one for 32, and the last step
overlaps to reach 50.  Each step reuses the identifiers of the step before, so
no text is compared or sorted beyond its first bytes.

To refine only where texts can repeat, each 50-byte string is filed under the
smallest 24-byte identifier inside it.  Neighbouring strings mostly share that
key and travel as one stretch of text.  Keys in a single document are dropped
at once; the other stretches meet in a task per bucket of keys.  A key that very
many parts of the corpus share is filed by the 50-byte identifiers themselves,
so no key fills a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.near_duplicates import MULTIPLIERS, mixed
from marketlens.llm.tables import read_corpus_table, slices, stored, text_or_empty

LENGTH = 50
KEY_LENGTH = 24
PACK_BYTES = 3 << 17
BUCKET_BYTES = 3 << 20
HEAVY = 20_000
BROADCAST_BYTES = 1 << 26


def _paired(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings: one at a position with one ``offset`` later."""
    n = min(len(left), len(right) - offset)
    return mixed(left[:n] * MULTIPLIERS[0] + right[offset : offset + n])


def identifiers(data: bytes, length: int) -> np.ndarray:
    """An identifier of the next ``length`` bytes (24 or 50) per position; ``data`` is read as if zeros followed."""
    raw = np.frombuffer(data + bytes(2 * LENGTH), np.uint8)
    found = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64).ravel()
    if length == KEY_LENGTH:
        return _paired(_paired(found, found, 8), found, 16)
    for width in (8, 16, LENGTH - 32):
        found = _paired(found, found, width)
    return found[: len(data)]


def _starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of 50-byte strings that stay inside their part, and the part of each."""
    counts = np.maximum(sizes - LENGTH + 1, 0)
    part = np.repeat(np.arange(len(sizes)), counts)
    before = np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts)
    return np.arange(len(part)) + before[part], part


def _keys(short: np.ndarray, n: int) -> np.ndarray:
    """The smallest 24-byte identifier inside each of the first ``n`` 50-byte strings."""
    window, width = short, 1
    while width * 2 <= LENGTH - KEY_LENGTH + 1:
        window, width = np.minimum(window[:-width], window[width:]), width * 2
    rest = LENGTH - KEY_LENGTH + 1 - width
    return np.minimum(window[:n], window[rest : rest + n])


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of rows that are equal in all columns begin, and their lengths."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return first, np.diff([*first, n])


def _bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return ((ids >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", PACK_BYTES):
        batch = batch.sort_by("doc_id")
        texts = [t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([b"".join(texts)], pa.binary())],
            ["doc_ids", "sizes", "data"])


class _Texts:
    """A pack's 50-byte strings: positions, documents, identifiers and keys."""

    def __init__(self, row: dict):
        self.doc_ids, self.sizes = np.array(row["doc_ids"], np.int64), np.array(row["sizes"], np.int64)
        self.at, self.doc = _starts(self.sizes)
        self.key = _keys(identifiers(row["data"], KEY_LENGTH), len(row["data"]))[self.at]
        self.gram = identifiers(row["data"], LENGTH)[self.at]
        self.first, self.count = _runs(self.key, self.doc)
        self.distinct, self.run_key = np.unique(self.key[self.first], return_inverse=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _send_keys(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = _Texts(row).distinct
            bucket = _bucket(keys, buckets)
            first, count = _runs(bucket)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[first]), pa.array([row["pack"]] * len(first), pa.int64()),
                 pa.array([keys[a : a + n].tobytes() for a, n in zip(first, count, strict=True)], pa.binary())],
                ["bucket", "pack", "keys"])

    return run


def _find_shared(heavy: int):
    def run(table: pa.Table) -> pa.Table:
        """Which keys of each pack other packs have too, as places in its list; very common ones apart."""
        sent = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        _, inverse, times = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        times = np.split(times[inverse], np.cumsum([len(s) for s in sent])[:-1])
        places = lambda test: pa.array([np.flatnonzero(test(t)).astype(np.int32).tobytes() for t in times], pa.binary())
        return pa.table({"pack": table.column("pack"), "bucket": table.column("bucket"),
                         "shared": places(lambda t: t > 1), "heavy": places(lambda t: t > heavy)})

    return run


def _covered(doc: np.ndarray, start: np.ndarray, hit: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Stretches of bytes (document, start, end) that the hits among neighbouring strings cover."""
    doc, start, run = doc[hit], start[hit], run[hit]
    first, count = _runs(run, start - np.arange(len(start)))
    return np.column_stack([doc[first], start[first], start[first] + count + LENGTH - 1]).astype(np.int32)


def _send_texts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle what repeats inside a pack, as bucket -1; send on what other packs may have."""
        for row in _rows(batches):
            texts, data = _Texts(row), row["data"]
            lists = {r["bucket"]: r for r in row["replies"] or []}
            shared, heavy = np.zeros(len(texts.distinct), bool), np.zeros(len(texts.distinct), bool)
            bucket = _bucket(texts.distinct, buckets)
            for first, _ in zip(*_runs(bucket), strict=True):
                if reply := lists.get(int(bucket[first])):
                    shared[first + np.frombuffer(reply["shared"], np.int32)] = True
                    heavy[first + np.frombuffer(reply["heavy"], np.int32)] = True
            run_doc = texts.doc[texts.first]
            low, high = np.full(len(shared), len(texts.sizes)), np.full(len(shared), -1)
            np.minimum.at(low, texts.run_key, run_doc)
            np.maximum.at(high, texts.run_key, run_doc)
            keep = (shared | (low < high))[texts.run_key]
            own_run = np.repeat(np.arange(len(keep)), texts.count)
            some = np.flatnonzero(keep[own_run])
            gram, doc, own_run = texts.gram[some], texts.doc[some], own_run[some]
            start = texts.at[some] - (np.cumsum(texts.sizes) - texts.sizes)[doc]
            _, earliest, inverse = np.unique(gram, return_index=True, return_inverse=True)
            done = texts.doc_ids[doc[earliest[inverse]]] < texts.doc_ids[doc]
            out = {"bucket": [-1], "places": [_covered(doc, start, done, own_run).tobytes()], "docs": [b""], "data": [b""]}
            left = np.flatnonzero(~done & shared[texts.run_key[own_run]])
            alone = heavy[texts.run_key[own_run[left]]]
            first, count = _runs(own_run[left], left - np.arange(len(left)), np.where(alone, left, -1))
            at, head = texts.at[some[left[first]]], left[first]
            to = _bucket(np.where(alone[first], gram[head], texts.key[some[head]]), 2 * buckets)
            order = np.argsort(to, kind="stable")
            begin, n = _runs(to[order])
            for a, k in zip(begin, n, strict=True):
                own = order[a : a + k]
                out["bucket"].append(int(to[own[0]]))
                out["places"].append(np.column_stack([doc[head[own]], start[head[own]], count[own]]).astype(np.int32).tobytes())
                out["docs"].append(texts.doc_ids[doc[head[own]]].tobytes())
                out["data"].append(b"".join(data[i : i + c + LENGTH - 1]
                                            for i, c in zip(at[own].tolist(), count[own].tolist(), strict=True)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["bucket"], pa.int64()), pa.array([row["pack"]] * len(out["bucket"]), pa.int64()),
                 *(pa.array(out[c], pa.binary()) for c in ("places", "docs", "data"))],
                ["bucket", "pack", "places", "docs", "data"])

    return run


def _find_repeats(table: pa.Table) -> pa.Table:
    """Per pack, the stretches whose 50-byte strings a smaller doc_id has too."""
    places = [np.frombuffer(p, np.int32).reshape(-1, 3).astype(np.int64) for p in table.column("places").to_pylist()]
    joined = np.concatenate(places)
    doc_ids = np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64)
    at, part = _starts(joined[:, 2] + LENGTH - 1)
    gram = identifiers(b"".join(table.column("data").to_pylist()), LENGTH)[at]
    distinct, inverse = np.unique(gram, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, doc_ids[part])
    hit = least[inverse] < doc_ids[part]
    start = joined[part, 1] + np.arange(len(part)) - np.searchsorted(part, part)
    pack = np.repeat(np.arange(len(places)), [len(p) for p in places])[part]
    found = [_covered(joined[part[a:b], 0], start[a:b], hit[a:b], part[a:b]).tobytes() for a, b in
             zip(*(np.searchsorted(pack, np.arange(len(places)), side=s) for s in ("left", "right")), strict=True)]
    return pa.table({"pack": table.column("pack"), "places": pa.array(found, pa.binary())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        sizes = np.array(row["sizes"], np.int64)
        begins = np.cumsum(sizes) - sizes
        spans = np.frombuffer(b"".join(row["found"] or []), np.int32).reshape(-1, 3).astype(np.int64)
        depth = np.zeros(len(row["data"]) + 1, np.int64)
        np.add.at(depth, begins[spans[:, 0]] + spans[:, 1], 1)
        np.add.at(depth, begins[spans[:, 0]] + spans[:, 2], -1)
        gone = np.cumsum(depth[:-1]) > 0
        raw = np.frombuffer(row["data"], np.uint8)
        out = []
        for doc_id, a, n in zip(row["doc_ids"], begins.tolist(), sizes.tolist(), strict=True):
            own = gone[a : a + n]
            runs = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            kept = raw[a : a + n][~own].tobytes() if runs else row["data"][a : a + n]
            out.append((doc_id, n, int(own.sum()), runs, hashlib.sha256(kept).hexdigest()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _attach(packs: DataFrame, replies: DataFrame, size) -> DataFrame:
    """``packs`` with their replies; those are sent to every task only while they are few bytes."""
    total = replies.agg(F.sum(size)).first()[0] or 0
    return packs.join(F.broadcast(replies) if total <= BROADCAST_BYTES else replies, "pack", "left")


def remove_repeats(docs: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """Per document the bytes left once repeats of documents with a smaller doc_id are gone.

    A byte goes if a 50-byte string that covers it also starts in such a document.
    Null texts count as empty; documents under 50 bytes stay whole.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    digests = texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(digests.join(firsts, "digest").where("doc_id > first").select("doc_id"), "copies")
    few = copies.count() * 8 <= BROADCAST_BYTES
    known = F.broadcast(copies) if few else copies
    packs = stored(texts.join(known, "doc_id", "left_anti")
                        .mapInArrow(_pack, "doc_ids array<long>, sizes array<long>, data binary")
                        .withColumn("pack", F.monotonically_increasing_id()), "packs", "zstd")
    buckets = max(1, (packs.agg(F.sum(F.length("data"))).first()[0] or 0) // BUCKET_BYTES)
    shared = (packs.mapInArrow(_send_keys(buckets), "bucket long, pack long, keys binary").groupBy("bucket")
                   .applyInArrow(_find_shared(heavy), "pack long, bucket long, shared binary, heavy binary"))
    replies = stored(shared.where("length(shared) > 0").groupBy("pack").agg(
        F.collect_list(F.struct("bucket", "shared", "heavy")).alias("replies")), "shared-keys")
    size = F.aggregate("replies", F.lit(0).cast("long"), lambda a, r: a + F.length(r["shared"]))
    sent = stored(_attach(packs, replies, size).mapInArrow(
        _send_texts(buckets), "bucket long, pack long, places binary, docs binary, data binary"), "stretches", "zstd")
    repeats = (sent.where("bucket >= 0").groupBy("bucket").applyInArrow(_find_repeats, "pack long, places binary")
                   .union(sent.where("bucket < 0").select("pack", "places")).where("length(places) > 0"))
    found = stored(repeats.groupBy("pack").agg(F.collect_list("places").alias("found")), "repeats")
    size = F.aggregate("found", F.lit(0).cast("long"), lambda a, r: a + F.length(r))
    rest = _attach(packs, found, size).mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    n = F.octet_length("text").cast("long")
    whole = n >= LENGTH
    return rest.union(texts.join(known, "doc_id", "left_semi").select(
        "doc_id", n, F.when(whole, n).otherwise(0), whole.cast("long"),
        F.sha2(F.when(whole, "").otherwise(F.col("text")).cast("binary"), 256)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what is left."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents"))
