"""Source divergence, license scans and spelling variants against plain restatements."""

import os
import re
import zlib
from collections import Counter

import duckdb
import pytest

from marketlens.llm import divergence, licences, spelling
from tests.compare import same_rows
from tests.llm.corpus import documents, rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tables(spark, folder):
    found = [(r.doc_id, r.text, r.lang, r.source, None, "") for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()]
    return found, documents(spark, found)


def same_divergence(docs, **settings):
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang", "source").toArrow())
    found = divergence.source_divergence(docs, **settings)
    assert same_rows([tuple(r) for r in found.collect()], con.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall()) is None


@pytest.mark.parametrize("side, columns", [(256, 4096), (3, 50)])
def test_divergence_equals_a_sum_over_all_terms(spark, odd, monkeypatch, side, columns):
    monkeypatch.setattr(divergence, "SIDE", side)
    monkeypatch.setattr(divergence, "COLUMNS", columns)
    same_divergence(tables(spark, odd)[1])


def test_sources_without_common_terms_are_still_compared(spark):
    same_divergence(documents(spark))
    same_divergence(documents(spark, []))


def licence_rows(table):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    out = {}
    for doc_id, text, *_ in table:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        out[doc_id] = (len(words), len(found), min(places, default=None), max(places, default=None),
                       ",".join(sorted({label for _, label in found})))
    return out


def test_phrases_are_found_wherever_they_stand(spark, odd):
    table, docs = tables(spark, odd)
    extra = ["CC BY", "cc, by cc-by_cc by", "general public general public license", "all rights", "reserved all rights reserved",
             "GNU General Public License, version 3. " * 3, "all rights reserved " * 90_000]
    table += [(10**6 + i, text, None, None, None, "") for i, text in enumerate([*extra, *[r[1] for r in rows()]])]
    found = {r.doc_id: r for r in licences.scan_licences(documents(spark, table)).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in found.items()} == licence_rows(table)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found.values())


def test_notices_are_named(spark):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "see the mit license", "a license", None]
    found = {r.doc_id: r for r in licences.scan_licences(documents(spark, [(i, t, None, None, None, "") for i, t in enumerate(texts)])).collect()}
    assert [found[i].labels for i in range(5)] == ["mit", "apache-2.0", "mit", "", ""]
    assert found[0].score == found[1].score == 1 and 0 < found[2].score < 1 and found[3].score == found[4].score == 0


def variants(table):
    total = Counter()
    for doc_id, text, *_ in table:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            total[run if mark % 97 else run[: mark % len(run)] + run[mark % len(run) + 1 :]] += 1
    words = {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}
    holes = {}
    for w in words:  # one edit apart: equal once each lost at most the same letter
        for key in {(w[:i], w[i + 1 :]) for i in range(len(w))} | {(w[:i], w[i:]) for i in range(len(w) + 1)}:
            holes.setdefault(key, set()).add(w)
    near = {w: set() for w in words}
    for group in holes.values():
        for w in group:
            near[w] |= group - {w}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    root = lambda w: w if forms[w] is None else root(forms[w])
    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def test_spelling_variants_equal_a_full_comparison(spark, odd):
    table, docs = tables(spark, odd)
    assert {tuple(r) for r in spelling.spelling_groups(docs).collect()} == variants(table)


def test_short_alphabets_and_long_words_lose_no_variant(spark):
    import random

    rng = random.Random(8)
    text = " ".join("".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(9000))
    text += (" " + "a" * 3000) * 3 + (" " + "a" * 3001) * 7 + " Škoda straße Straße" * 4
    table = [(1, text, None, None, None, ""), (2, None, None, None, None, ""), (3, "", None, None, None, "")]
    assert {tuple(r) for r in spelling.spelling_groups(documents(spark, table)).collect()} == variants(table)
    assert spelling.spelling_groups(documents(spark, [])).count() == 0
