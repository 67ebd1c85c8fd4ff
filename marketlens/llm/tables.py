"""What the corpus jobs share: reading tables, storing steps, and cutting batches.

Steps that later steps read more than once are written as Parquet under the
cluster's shared checkpoint folder, so a lost executor costs a few tasks and
not the lineage behind them.  Python tasks see Arrow batches; ``slices`` cuts
those so that a task works on a few megabytes of text at a time, however long
the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import work_dir
from marketlens.sources.tables import table_path

SLICE_BYTES = 1 << 21


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to shared storage and read back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices with about ``max_bytes`` of ``column``.

    A slice has at least one row, so one very long text stands alone.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size + 64
        if start < batch.num_rows:
            yield batch.slice(start)


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))
