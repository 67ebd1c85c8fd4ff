"""Secret counts and spans against plain regular expressions; all credentials are made up for the test."""

import hashlib
import re

from marketlens.llm import secrets
from tests.llm.corpus import documents

PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
TEXTS = ["AKIA" + "ABCDEFGHIJKL", "token=abcdefgh1", "my api_key: 'qwertyuiop' and password = zxcvbnm,.", "0123456789abcdef" * 2,
         "nothing here", "", None, "passwd=short", "é token=" + "ab12" * 8 + " AKIA" + "Z9" * 8 + " secret:=x",
         "SECRET=hunter2hunter2 Token:\"" + "c" * 40 + "\"", "AKIA" + "SHORT", "deadbeef" * 5 + "g" + "0" * 31]


def expected(text):
    spans = sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(PATTERNS.values())
                   for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
    listed = ",".join(f"{[*PATTERNS][k]}:{start}:{end}" for start, k, end in spans)
    return [*[sum(k == kind for _, k, _ in spans) for kind in range(3)], hashlib.sha256(listed.encode()).hexdigest()], listed.split(",")


def test_counts_and_spans_of_every_kind(spark):
    docs = documents(spark, [(i, t, "en", f"s{i}", None, "") for i, t in enumerate(TEXTS)])
    for row in secrets.span_counts(docs).collect():
        counts, listed = expected(TEXTS[row.doc_id])
        assert [row.n_assign, row.n_access, row.n_hex, row.base_sha256] == counts
        assert set(listed) - {""} <= set(row.spans.split(","))


def test_columns_named_like_ours_survive(spark):
    docs = documents(spark, [(1, "token=abcdefgh1", "en", "a", 15, "clash"), (2, None, None, None, None, None)])
    odd = docs.withColumnsRenamed({"size": "_spans", "lang": "spans"}).withColumn("live", docs.doc_id).withColumn("row", docs.doc_id)
    found = {r.doc_id: r for r in secrets.without_secrets(spark, odd, "").collect()}
    assert found[1].text == "token=[secret]" and found[1].n_chars == 14 and found[1]["_spans"] == "clash"
    assert (found[1].spans, found[1].live, found[2].row, found[2].text) == ("en", 1, 2, None)
