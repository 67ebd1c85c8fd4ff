"""Language labels of short texts and of small languages."""

import random

import numpy as np

from marketlens.llm import language
from tests.llm.corpus import documents, words


def test_two_languages_are_not_labelled_as_a_third():
    scores = np.array([[0.0, -30], [-30, 0], [-10, -10]])
    assert language.best_path(scores, 12).tolist() == [0, 1]


def test_a_small_language_keeps_its_trigrams(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_TRIGRAMS", 40)
    large = words(random.Random(5), 200)
    docs = documents(spark, [*[(i, large, "en", "a", None, "") for i in range(20)], (20, "καλημέρα κόσμε", "el", "a", None, "")])
    model = language.fit_languages(docs)
    assert model.languages == ("el", "en") and len(model.trigrams) == 40
    assert sum(language.script(gram[1]) == "greek" for gram in model.trigrams) == 13
