"""Secret scans that tell owner-specific credentials from widely copied examples.

One pass over the texts finds candidates and keeps only a digest of each value.
Counting each digest's distinct owners and repositories over the whole corpus
then separates sample keys, which many owners copy, from credentials that look
live because they stay with one or a few.  The counts also decide on bare
random-looking keys, which no assignment or known prefix gives away: those are
reported only where they are owner-specific.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table, slices, stored

KINDS = ("assign", "access", "hex", "key")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LONG_WORD = re.compile(r"[^\x20\x09-\x0D]{24,}")
KEY = re.compile(r"[A-Za-z0-9+/_-]{24,}")
EXAMPLE_OWNERS = 5
REDACTED = "[secret]"
SPAN = "struct<start:int,kind:int,end:int,from:int,digest:string>"


def find_secrets(text: str | None) -> list[tuple[int, int, int, int, str]]:
    """The candidates in one text: (start, kind, end, start of the value, the value).

    Matches of one kind do not overlap; kinds may.  Bare keys need upper case,
    lower case and digits, and a place outside every other candidate.
    """
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), m.start(2), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start(), m[0]) for m in ACCESS.finditer(text)]
    for word in LONG_WORD.finditer(text):
        found += [(m.start(), 2, m.end(), m.start(), m[0]) for m in HEX.finditer(text, *word.span())]
        for m in KEY.finditer(text, *word.span()):
            value = m[0]
            if (re.search("[A-Z]", value) and re.search("[a-z]", value) and len(re.findall("[0-9]", value)) >= 3
                    and not any(s < m.end() and m.start() < e for s, _, e, _, _ in found)):
                found.append((m.start(), 3, m.end(), m.start(), value))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = {"row": [], "owner": [], "repository": [], "start": [], "kind": [], "end": [], "from": [], "digest": []}
        columns = [batch.column(c).to_pylist() for c in ("row", "owner", "repository", "text")]
        for row, owner, repository, text in zip(*columns, strict=True):
            for start, kind, end, value_at, value in find_secrets(text):
                digest = hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()
                for name, x in zip(rows, (row, owner, repository, start, kind, end, value_at, digest), strict=True):
                    rows[name].append(x)
        types = (pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], list(rows))


def _row_key(doc_id: str) -> Column:
    """Tells rows apart by identifier and text; only true copies of a row share it."""
    return F.concat_ws(":", F.col(doc_id).cast("string"), F.hex(F.xxhash64(F.col("text"))))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each digest, counted corpus-wide.

    Duplicates go first, by all three columns together, so a digest that is
    everywhere never meets in one task before it is a count.
    """
    per_owner = (found.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("n"))
                      .groupBy("digest", "owner").agg(F.count("n").alias("repositories")))
    return per_owner.groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Per document with findings: ``row`` key and ``spans``, each with a ``live`` flag.

    A value is an example once ``example_owners`` distinct owners have it, and
    live-looking otherwise.  Null and empty texts have no spans.  A null owner or
    repository counts as one of its own.
    """
    found = stored(docs.select(_row_key(doc_id).alias("row"),
                               F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                               F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), "text")
                       .mapInArrow(_scan, "row string, owner string, repository string, start int, kind int, "
                                          "end int, `from` int, digest string"), "secret-candidates")
    judged = (found.join(ownership(found), "digest")
                   .withColumn("live", F.col("owners") < example_owners)
                   .where((F.col("kind") < KINDS.index("key")) | F.col("live")))
    return judged.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(
        "start", "kind", "end", "from", "live", "owners", "repositories"))).alias("spans"))


def _with_spans(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(doc, spans): each row as a struct, so that its columns clash with none of ours."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _row_key(doc_id).alias("row"))
    return rows.join(scan_secrets(docs, doc_id), "row", "left").select("doc", "spans")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def span_counts(docs: DataFrame) -> DataFrame:
    """Each document's secrets (doc_id, source, text): how many of each kind, where, and how many look live."""
    spans = F.coalesce("spans", F.expr(
        "cast(array() as array<struct<start:int,kind:int,end:int,`from`:int,live:boolean,owners:bigint,repositories:bigint>>)"))
    found = _with_spans(docs.select("doc_id", "source", "text")).select("doc.doc_id", spans.alias("s"))
    base = F.filter("s", lambda s: s["kind"] < KINDS.index("key"))
    count = lambda test: F.size(F.filter("s", test)).cast("long")
    return found.select(
        "doc_id", *[count(_of_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("s")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_example"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document of the corpus."""
    return span_counts(read_corpus_table(spark, data_dir, "documents"))


def redact(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with each stretch that the spans cover replaced by one mark."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, with the values of live-looking secrets redacted; examples stay.

    ``n_chars``, where present, follows the new text.
    """
    @F.pandas_udf("string")
    def redacted(text, spans):
        return text.combine(spans, lambda t, s: redact(t, [(x["from"], x["end"]) for x in s]))

    marked = _with_spans(docs).withColumn("live", F.filter("spans", lambda s: s["live"]))
    has = F.coalesce(F.size("live") > 0, F.lit(False))
    clean = marked.where(~has).select("doc.*")
    text = redacted("doc.text", "live")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    dirty = marked.where(has).select(*[new.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns])
    return clean.unionByName(dirty)
