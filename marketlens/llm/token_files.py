"""Token-id files: canonical length-limited Huffman codes, decodable block by block.

A file set is a folder with two tables.  ``codebook`` has the code length of
every id in use, which is all a canonical code needs.  ``segments`` has the
documents in ascending ``doc_id`` order, a bounded number of ids to a row: the
bit stream, the ids per document, and a bit offset for every ``BLOCK`` ids.
Blocks decode independently, so a reader walks all blocks of a segment side by
side with one table look-up per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.packing import tokenizer_path
from marketlens.llm.tables import read_corpus_table, slices, stored
from marketlens.llm.tokens import word_encoder
from marketlens.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
LONGEST_CODE = 18
BLOCK = 128
SEGMENT_IDS = 1 << 19


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The code length of each symbol, at most ``longest`` bits, by package-merge.

    ``counts`` are positive.  More symbols than ``longest`` bits can name raise the limit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    longest = max(longest, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    row, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        row = merged[by_weight]
        is_leaf.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_leaf):
        chosen = int(flags[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ``ids`` (ascending) with the given code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.bits = int(lengths.max(initial=1))
        order = np.lexsort([ids, lengths])
        room = 1 << (self.bits - lengths[order])
        size = int(ids.max(initial=0)) + 1
        self.length = np.zeros(size, np.int64)
        self.code = np.zeros(size, np.uint64)
        self.length[ids[order]] = lengths[order]
        self.code[ids[order]] = (np.cumsum(room) - room) >> (self.bits - lengths[order])
        self.table = np.zeros(1 << self.bits, np.int64)
        entries = np.repeat(ids[order] << 6 | lengths[order], room)
        self.table[: len(entries)] = entries

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` and the bit offset of every block."""
        length = self.length[ids]
        at = np.cumsum(length) - length
        shifted = self.code[ids] << (64 - length - (at & 31)).astype(np.uint64)
        word, n = at >> 5, int(at[-1] + length[-1] >> 5) + 3 if len(ids) else 2
        stream = np.bincount(word, (shifted >> np.uint64(32)).astype(float), n)
        stream += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(float), n)
        return stream.astype(">u4").tobytes(), at[::BLOCK]

    def decode(self, stream: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit stream; all blocks advance together."""
        words = np.frombuffer(stream, ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, mask = checkpoints.copy(), np.uint64((1 << self.bits) - 1)
        out = np.empty((BLOCK, len(at)), np.int64)
        last = n - (len(at) - 1) * BLOCK
        for i in range(min(BLOCK, n)):
            if i == last:
                at = at[:-1]
            entry = self.table[pairs[at >> 5] >> (64 - self.bits - (at & 31)).astype(np.uint64) & mask]
            out[i, : len(at)] = entry >> 6
            at = at + (entry & 63)
        return out.T.ravel()[:n]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian, 16 or 32 bits wide) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, "text"):
            ids = encoder.encode(batch.column("text").to_pylist(), end_id)
            width = pa.array(np.full(len(ids), encoder.dtype.itemsize, np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), width, pa.array(ids, pa.binary())],
                                             ["doc_id", "width", "ids"])

    return stored(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, width int, ids binary"), "token-ids")


def _as_ids(raw: bytes, width: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{width}").astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in slices(batches, "ids"):
        width = batch.column("width")[0].as_py()
        found = np.bincount(_as_ids(b"".join(batch.column("ids").to_pylist()), width), minlength=len(total))
        found[: len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(ids: DataFrame, path: str) -> None:
    """Write a file set to ``path``: documents by ascending doc_id, nulls first."""
    spark = ids.sparkSession
    counts = (ids.select("width", "ids").mapInArrow(_count, "id long, n long")
                 .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas())  # a row per id of the vocabulary
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    (spark.createDataFrame(list(zip(counts["id"].tolist(), lengths.tolist(), strict=True)), "id long, bits int")
          .coalesce(1).write.parquet(f"{path}/codebook"))
    book = spark.sparkContext.broadcast((counts["id"].to_numpy(np.int64), lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, shard, start = Codebook(*book.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "ids", SEGMENT_IDS * 2):
            width, raw = batch.column("width")[0].as_py(), batch.column("ids").to_pylist()
            joined = _as_ids(b"".join(raw), width)
            stream, checkpoints = codes.encode(joined)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "start": pa.array([start], pa.int64()),
                "n_tokens": pa.array([len(joined)], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([[len(r) // width for r in raw]], pa.list_(pa.int64())),
                "checkpoints": pa.array([checkpoints.astype("<i8").tobytes()], pa.binary()),
                "stream": pa.array([stream], pa.binary())})
            start += len(joined)

    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(run, "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                         "checkpoints binary, stream binary")
        .write.parquet(f"{path}/segments"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit) of every document."""
    book = spark.read.parquet(f"{path}/codebook").orderBy("id").toPandas()
    segments = spark.read.parquet(f"{path}/segments")
    sizes = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # a row per file
    before = dict(zip([r["shard"] for r in sizes], np.cumsum([0, *[r["n"] for r in sizes]]).tolist(), strict=False))
    lengths = (book["id"].to_numpy(np.int64), book["bits"].to_numpy(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*lengths)
        for batch in slices(batches, "stream", 1):
            row = batch.to_pylist()[0]
            ids = codes.decode(row["stream"], np.frombuffer(row["checkpoints"], "<i8"), row["n_tokens"])
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + before[row["shard"]] + row["start"]),
                 pa.array(row["lengths"], pa.int64()),
                 pa.array([raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, size and checksum, as read back from the files written."""
    path = work_dir(spark, "token-files")
    write_token_files(token_ids(read_corpus_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
