"""Small document tables for the tests; all texts, labels and credentials are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def rows():
    """Copies, near copies, a shared passage, nulls, blanks, a long text and a text with odd white space."""
    rng = random.Random(3)
    base, shared = words(rng, 80), words(rng, 14)
    texts = [base, base, base.replace(" ", " x ", 1), base[: len(base) // 2], None, "", "   ", "one two", "one two",
             words(rng, 6000), f"{words(rng, 30)} {shared} {words(rng, 30)}", f"{shared} {words(rng, 40)}",
             "  Mixed\twhite\n\nspace, é ü 漢字 it's  here ", "Ünïcode straße 'S 123 don't", shared]
    texts += [words(rng, rng.randint(1, 120)) for _ in range(25)]
    return [(i, t, None if i == 3 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "clash") for i, t in
            enumerate(texts)]


def documents(spark, some=None):
    return spark.createDataFrame(rows() if some is None else some, SCHEMA).repartition(3)
