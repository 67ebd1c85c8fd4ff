"""Near-duplicate groups at the edges: rows without an identifier, very short texts."""

import random

from marketlens.llm import near_duplicates
from tests.llm.corpus import documents, words


def test_rows_without_an_identifier_are_kept(spark):
    table = [(i, t, "en", "a", None, "") for i, t in
             [(1, "a b c d e f"), (2, "a b c d e f"), (None, "g h i j k l"), (None, "a b c d e f"), (None, None)]]
    kept = near_duplicates.without_near_duplicates(spark, documents(spark, table), "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == [
        ("1", "a b c d e f"), ("None", "None"), ("None", "a b c d e f"), ("None", "g h i j k l")]


def test_very_short_texts_are_linked(spark):
    table = []
    for i in (10371, 17687, 26817, 27002):  # pairs that share no band of their signatures
        words = [f"w{i}x{k}" for k in range(8)]
        table += [(2 * i, " ".join(words[:7]), "en", "a", None, ""), (2 * i + 1, " ".join(words), "en", "a", None, "")]
    found = near_duplicates.near_duplicates(documents(spark, table)).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_pages_made_of_common_passages_are_compared_where_it_counts(spark):
    rng = random.Random(4)
    top, pool = words(rng, 60), [words(rng, 12) for _ in range(14)]
    table = [(i, " ".join([top, *rng.sample(pool, 6)]), "en", "a", None, "") for i in range(160)]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, text, *_ in table for w in [text.split()]}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = near_duplicates.near_duplicates(documents(spark, table)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: find(i) for i in sets}
