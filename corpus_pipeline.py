"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, stored as Parquet: toxic
documents go, one document of each near-duplicate group stays, live-looking
secrets are redacted, sources are mixed to their target weights, and the result
is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.mixing import mix_corpus
from marketlens.llm.near_duplicates import without_near_duplicates
from marketlens.llm.packing import pack_corpus
from marketlens.llm.secrets import without_secrets
from marketlens.llm.tables import read_corpus_table, stored
from marketlens.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mix_corpus),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
