"""Best-fit packing of tokenized documents into sequences of fixed length.

Packing goes in bulk steps.  Pieces are range-sorted by length, longest first,
and numbered; open gaps are kept sorted by size, as runs of sequences with
equal gaps.  Each step takes the next length and sweeps to its successor among
the gaps, the smallest that holds it.  All pieces of a length want that gap, so
rank decides: the r-th piece goes to the r-th sequence of the run.  The gaps
shrink and the next step begins.  A step handles any number of pieces at once,
so the sweep's state depends on the sequence length and not on the corpus; the
sorting, ranking and placing of the pieces themselves run in parallel.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table, slices, stored
from marketlens.llm.tokens import word_encoder
from marketlens.operators.ordering import global_position

SEQUENCE_LENGTH = 2048
END_ID = 0
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH,
                 end_id: int = END_ID) -> DataFrame:
    """The ids of every document with an end id, cut where they exceed ``capacity``.

    Columns: doc_id, piece (from 0), start (ids before it in its document),
    length, ids (little-endian unsigned 32-bit) and piece_id, which tells the
    pieces of repeated rows apart.  Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, "text"):
            rows, pieces, starts, ids = [], [], [], []
            for row, raw in enumerate(encoder.encode(batch.column("text").to_pylist(), end_id)):
                found = np.frombuffer(raw, encoder.dtype).astype("<u4")
                for piece, start in enumerate(range(0, len(found), capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    ids.append(found[start : start + capacity].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")
    return stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces")


def packing_steps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """How best-fit places pieces, longest first: one row per step.

    Columns: rank of its first piece, first sequence, pieces per sequence, offset
    of the first piece in each, and length.  ``counts`` has the pieces per length.
    """
    steps, rank, sequences = [], 0, 0
    gaps: list[int] = []  # sizes with open sequences, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # gap size: (first sequence, sequences)

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                insort(gaps, gap)
            runs.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = gaps[at]
            first, n = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            each = gap // length
            steps.append((rank, first, each, capacity - gap, length))
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            placed = full * each + rest
            left -= placed
            rank += placed
    return np.array(steps, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with sequence_id and offset: a best fit, gapless from offset 0.

    ``pieces`` needs piece_id, doc_id and length (1 to ``capacity``); other columns stay.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    steps = pieces.sparkSession.sparkContext.broadcast(packing_steps(counts, capacity))
    ranked = global_position(pieces, [F.desc("length"), "doc_id", "piece_id"], "_rank")
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_rank, first_sequence, each, offset, length = steps.value.T
        for batch in batches:
            rank = batch.column("_rank").to_numpy() - 1
            step = np.searchsorted(first_rank, rank, side="right") - 1
            sequence, place = np.divmod(rank - first_rank[step], each[step])
            yield pa.RecordBatch.from_arrays(
                [*batch.select(columns).columns, pa.array(first_sequence[step] + sequence),
                 pa.array(offset[step] + place * length[step])], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, tokenizer_path(TOKENIZER))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "piece_id")
    return place_pieces(digests).drop("piece_id")


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The packed corpus: every piece with its ids, sequence and offset."""
    pieces = token_pieces(docs, tokenizer_path(TOKENIZER))
    placed = place_pieces(pieces.select("piece_id", "doc_id", "length")).select("piece_id", "sequence_id", "offset")
    return (pieces.join(placed, "piece_id")
                  .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                          "sequence_id", "offset", "ids"))
