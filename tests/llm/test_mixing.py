"""Source mixes keep documents whole."""

from collections import Counter

from marketlens.llm import mixing
from tests.llm.corpus import documents


def test_a_source_has_at_most_one_cut_document(spark):
    table = [(100 * s + i, " ".join(["word"] * (5 + i % 17)), "en", f"s{s}", None, "") for s in range(6) for i in range(90)]
    table.append((900, "one two", "en", "tiny", None, ""))
    found = mixing.mix_sources(documents(spark, table).withColumn("size", mixing.word_count())).collect()
    cut = Counter(r.source for r in found if r.taken % r["size"])
    taken, goal = Counter(), {r.source: r.target for r in found}
    for r in found:
        taken[r.source] += r.taken
    assert max(cut.values()) == 1
    assert all(abs(taken[s] - goal[s]) <= 1 for s in goal) and taken["tiny"] > 0
    mixed = Counter(r.text for r in mixing.mix_corpus(spark, documents(spark, table), "").collect())
    assert sum(len(text.split()) * n for text, n in mixed.items()) == sum(taken.values())
