"""Ids of words with rare Latin letters."""

import numpy as np
import pytest

from marketlens.llm import packing, token_files
from marketlens.llm.tokens import WordEncoder


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_every_latin_letter_gives_the_ids_of_the_whole_text(name):
    encoder = WordEncoder(packing.tokenizer_path(name))
    letters = [chr(c) for c in range(0x80, 0x250) if chr(c).isalpha()]
    texts = ["in İstanbul, DİYARBAKIR İ", *[f"a {x} {x}ka ka{x}le KA{x}. {x}{x}" for x in letters]]
    found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts, 0)]
    assert found == [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]
