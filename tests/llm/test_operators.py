"""Corpus operators against brute force, on small tables with odd rows."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import exact_search, language, mixing, near_duplicates, nearest, packing, passages, secrets
from marketlens.llm import token_files, toxicity
from tests.llm.corpus import documents, rows

TEXTS = {r[0]: r[1] or "" for r in rows()}


def test_near_duplicates_link_what_full_comparison_links(spark):
    def shingles(text):
        found = text.lower().split()
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets, root = {i: shingles(t) for i, t in TEXTS.items()}, {i: i for i in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(documents(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in TEXTS}


@pytest.mark.parametrize("heavy", [0, 20_000])
def test_repeated_passages_go_byte_for_byte(spark, heavy):
    first, expected = {}, {}
    for i, text in TEXTS.items():
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 49):
            if first.setdefault(raw[p : p + 50], i) < i:
                gone[p : p + 50] = True
        expected[i] = int(gone.sum()), hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()
    found = passages.remove_repeats(documents(spark), heavy).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in found} == expected


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_ids_equal_those_of_whole_texts(spark, name):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_path(name))
    found = {r.doc_id: np.frombuffer(r.ids, f"<u{r.width}").tolist()
             for r in token_files.token_ids(documents(spark), packing.tokenizer_path(name)).collect()}
    assert found == {i: [*whole.encode(t, add_special_tokens=False).ids, 2] for i, t in TEXTS.items()}


def test_token_files_return_what_was_written(spark, tmp_path):
    ids = token_files.token_ids(documents(spark), packing.tokenizer_path(token_files.TOKENIZER))
    token_files.write_token_files(ids, str(tmp_path / "files"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect())
    start = 0
    for row, sent in zip(found, sorted(ids.collect()), strict=True):
        assert (row.doc_id, row.start) == (sent.doc_id, start)
        assert np.array_equal(np.frombuffer(row.ids, "<u4"), np.frombuffer(sent.ids, f"<u{sent.width}"))
        start += row.n_tokens


def test_code_lengths_fill_the_tree_within_the_limit():
    lengths = token_files.code_lengths(np.array([2**i for i in range(20)]), 8)
    assert lengths.max() == 8 and sum(2.0 ** -lengths) == 1


def test_packing_is_gapless_and_tight(spark):
    placed = packing.pack_corpus(spark, documents(spark), "").collect()
    ends = Counter()
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id] and row.ids_crc32 == zlib.crc32(row.ids)
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + 2


def test_mix_meets_its_targets(spark):
    sized = documents(spark).withColumn("size", mixing.word_count())
    found = mixing.mix_sources(sized).collect()
    taken, goal = Counter(), {r.source: r.target for r in found}
    for row in found:
        assert 0 <= row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
    assert sum(goal.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(abs(taken[s] - goal[s]) <= 0.05 * goal[s] + 16 for s in goal)
    assert mixing.mix_corpus(spark, documents(spark), "").columns == documents(spark).columns


@pytest.mark.parametrize("votes, caps, seats, won", [
    ([53.0, 24, 23], [9, 9, 9], 7, [3, 2, 2]), ([53.0, 24, 23], [1, 9, 9], 7, [1, 3, 3]), ([5.0] * 6, [9] * 6, 8, [2, 2, 1, 1, 1, 1]),
    ([1e9, 1, 1, 0], [2**40] * 4, 10**9 + 1, [10**9 - 1, 1, 1, 0]), ([3.0, 2], [3, 2], 9, [3, 2])])
def test_apportionment_follows_the_highest_quotients(spark, votes, caps, seats, won):
    table = spark.createDataFrame(list(zip(range(len(votes)), map(float, votes), caps)), "place long, target double, cap long")
    assert [r.won for r in mixing.apportion(table, seats).orderBy("place").collect()] == won


def test_secrets_are_told_from_examples(spark):
    key, copied = "token=Zx81kfj20dkw", "AKIA" + "EXAMPLE" * 2  # made up for the test
    docs = documents(spark, [(0, f"see {key} now", "en", "a", 0, ""), *[(i, copied, "en", f"s{i}", 0, "") for i in range(1, 7)],
                             (9, None, None, None, None, None)])
    clean = {r.doc_id: r.text for r in secrets.without_secrets(spark, docs, "").collect()}
    assert clean[0] == "see token=[secret] now" and clean[1] == copied and clean[9] is None


@pytest.mark.parametrize("search, k, whole", [(nearest.nearest_neighbours, 20, False), (exact_search.top_products, 10, True)])
def test_searches_equal_brute_force(spark, search, k, whole):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 12)), 3)
    vectors[50:90] = vectors[0]  # ties
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (500, []), (600, [float("nan")] * 12)]
    found = search(spark.createDataFrame(table, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k).collect()
    values = np.floor(vectors * 1024) if whole else vectors
    for query in range(0, 300, 50):
        scores = np.einsum("ij,j->i", values, values[query])
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        order = [i for i in np.lexsort([np.arange(300), -scores.round(9)]) if i != query][:k]
        assert [r.vec_id for r in own] == order


def test_misspelled_stems_match_and_quotation_counts_less():
    matcher = toxicity.StemMatcher(["villain", "rogue"])  # stand-ins for learned stems
    weights = [matcher.weight(w) for w in ("villains", "vilain", "villian", "rogue", "rogua", "village", "vogue", "")]
    assert weights == [1, 0.6, 0.6, 1, 0.6, 0, 0, 0]
    assert toxicity.features('he said "villain" once', matcher)[0] < toxicity.features("you villain", matcher)[0]
    assert toxicity.features(None, matcher) == (0, 0)


def test_language_path_is_the_best_of_all_paths():
    scores = np.random.default_rng(3).normal(size=(3, 7)) * 3
    worth = lambda path: sum(scores[x, i] for i, x in enumerate(path)) - 2 * np.count_nonzero(np.diff(path))
    assert worth(language.best_path(scores, 2)) == pytest.approx(max(map(worth, product(range(3), repeat=7))))


def test_held_out_scores(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    scored = [r for r in toxicity.toxicity_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) >= 0.93 * len(scored)
    docs = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    found = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id] for r in found) >= 0.95 * len(found)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    path = packing.tokenizer_path(packing.TOKENIZER)
    for found in (near_duplicates.near_duplicates(none), passages.remove_repeats(none), secrets.without_secrets(spark, none, ""),
                  mixing.mix_corpus(spark, none, ""), packing.place_pieces(packing.token_pieces(none, path)),
                  language.label_languages(none, language.fit_languages(none))):
        assert found.count() == 0


def test_parities_never_differ_in_more_slots_than_sets_do():
    rng = np.random.default_rng(11)
    pool = near_duplicates.mixed(rng.integers(1, 1 << 62, 4000).astype(np.uint64))
    for n in (1, 40, 900, 4000):
        a, b = (np.unique(rng.choice(pool, n)) for _ in range(2))
        apart = near_duplicates.parities(a) ^ near_duplicates.parities(b)
        assert sum(int(x).bit_count() for x in apart.view(np.uint64)) <= len(np.setxor1d(a, b))
