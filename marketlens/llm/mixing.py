"""Mixing sources to target weights with Sainte-Laguë apportionment.

Blocks of one word each go to the source with the highest quotient of target and
blocks so far, so every quota is a whole number and the quotas add up.  A source lays
its documents end to end in a seeded order and takes its quota from the front,
around once more if the quota exceeds it, so at most one document of a source is
cut.  The order runs through shards, each with a whole-number quota of its own.

Sources stay in distributed tables: there may be millions of them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table, stored
from marketlens.operators.ordering import global_position

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
SHARD_BITS = 12
TRIES = 16
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def fair_share(sources: DataFrame, total: float) -> float:
    """The words per unit of weight at which ``sources`` (weight, cap), none beyond its cap, share ``total``.

    Sources that would get more than their cap are held to it, and what is left is shared
    anew, until no more reach theirs.
    """
    weights, = sources.agg(F.sum("weight")).first()
    level, held = total / weights if weights else 0.0, None
    while True:
        full = F.lit(level) * F.col("weight") >= F.col("cap")
        n, caps, weights = sources.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == held or not weights:
            return level
        held, level = n, (total - (caps or 0)) / weights


def apportion(sources: DataFrame, blocks: int) -> DataFrame:
    """``sources`` (place, target, cap) with ``won``: whole blocks by the highest quotients target / (2 * won + 1).

    No source gets more than its cap, and ties go to the lower place.  The blocks that all
    quotients above a bound give are a rounding of target / divisor.  So the divisor is
    closed in on, several tries at a time, until no source differs by more than one block
    between its bounds; the highest of those last quotients get the blocks left over.
    """
    def given(divisor: float) -> Column:
        return F.least(F.col("cap"), F.floor(F.col("target") / F.lit(divisor) + 0.5)).cast("long")

    n, targets, caps = sources.agg(F.count(F.lit(1)), F.sum("target"), F.sum("cap")).first()
    if not targets or blocks <= 0 or blocks >= caps:
        return sources.withColumn("won", F.when(F.lit(blocks) >= F.lit(caps or 0), F.col("cap")).otherwise(0).cast("long"))
    low, high = 0.0, 4 * targets / blocks  # too many blocks, too few
    tries = [targets / (blocks + n), targets / blocks, targets / max(blocks - n, blocks / 2)]
    while True:
        sums = sources.agg(*[F.sum(given(d)) for d in tries]).first()
        low = max([low, *[d for d, s in zip(tries, sums, strict=True) if s >= blocks]])
        high = min([high, *[d for d, s in zip(tries, sums, strict=True) if s < blocks]])
        if low:
            spread, fewest = sources.agg(F.max(given(low) - given(high)), F.sum(given(high))).first()
            if spread <= 1 or high - low <= 1e-15 * high:
                break
        tries = [low + (high - low) * i / TRIES for i in range(1, TRIES)]
    last = sources.withColumn("won", given(high)).withColumn("more", given(low) > given(high))
    order = [F.desc(F.col("target") / (2 * F.col("won") + 1)), F.asc("place")]
    extra = global_position(last.where("more"), order, "_turn").where(F.col("_turn") <= blocks - fewest).select("place", F.lit(1).alias("_one"))
    return last.join(extra, "place", "left").withColumn("won", F.col("won") + F.coalesce("_one", F.lit(0))).drop("_one", "more")


def mix_sources(sized: DataFrame, source: str = "source", share: float = SHARE, seed: int = SEED) -> DataFrame:
    """``sized`` (doc_id, size, source and any other columns) with source_size, target and taken.

    Sources are weighed 3, 1, 2 and so on in code-point order, null last.  No document
    is taken more than twice, and at most one of each source in part.  Sources without words take nothing.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    name = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    placed = sized.select(F.struct(*sized.columns).alias("doc"), name.alias("name"), F.col("size").alias("n"), order.alias("order"),
                          F.shiftrightunsigned(order, 64 - SHARD_BITS).alias("shard"))
    shards = stored(placed.groupBy("name", "shard").agg(F.sum("n").alias("words")), "source-shards")
    named = global_position(shards.groupBy("name").agg(F.sum("words").alias("source_size")), [F.expr("name = ''"), F.asc("name")], "place")
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = stored(named.select("*", weight.alias("weight"), (MOST_REPEATS * F.col("source_size")).alias("cap")), "sources")
    words = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = fair_share(sources, words)
    goals = sources.withColumn("target", F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight")))
    quotas = stored(apportion(goals, round(words)), "source-quotas")
    # A shard's quota: whole rounds, and its part of what its source takes from the front of its order.
    ahead = F.sum("words").over(Window.partitionBy("name").orderBy("shard")) - F.col("words")
    whole = F.floor(F.col("won") / F.greatest(F.col("source_size"), F.lit(1)))
    plan = shards.select("name", "shard", ahead.alias("ahead")).join(quotas, "name").select(
        "name", "shard", "source_size", "target", whole.alias("rounds"), (F.col("won") - whole * F.col("source_size") - F.col("ahead")).alias("rest"))
    within = Window.partitionBy("name", "shard").orderBy("order", "doc.doc_id", "n")
    before = F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    taken = F.col("rounds") * F.col("n") + F.greatest(F.lit(0), F.least("n", F.col("rest") - F.col("before")))
    return (placed.withColumn("before", before).join(plan, ["name", "shard"])
                  .select("doc.*", "source_size", "target", taken.cast("long").alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def first_words(text: str, n: int) -> str:
    """``text`` up to the end of its ``n``-th word."""
    for i, word in enumerate(re.finditer(WORD, text), 1):
        if i == n:
            return text[: word.end()]
    return text


def mix_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: a row for each time a document is taken, the last one perhaps cut short."""
    @F.pandas_udf("string")
    def cut(text, n):
        return text.combine(n, first_words)

    sized = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*docs.columns).alias("doc"))
    mixed = mix_sources(sized).where("size > 0")
    times = F.floor(F.col("taken") / F.col("size")).cast("int")
    full = mixed.where("taken >= size").select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")
    text = cut("doc.text", F.expr("taken % size"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    part = mixed.where("taken % size > 0").select(*[new.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns])
    return full.unionByName(part)
