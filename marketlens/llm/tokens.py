"""Token ids of whole texts, with each distinct word tokenized once per worker.

The supported tokenizers split text before a single space between two words
and never look across it, so the ids of a text are the ids of its words in a
row.  Texts where that does not hold, such as those with runs of white space,
are tokenized whole.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np

CACHED_WORDS = 1_200_000
SIMPLE_LETTERS = "\u0250"  # Latin letters end here; none of them joins with its neighbours
SPLIT = " "  # no piece has a space


class _Letters(dict):
    """What the model sees for each letter, as ``str.translate`` asks for it; ``SPLIT`` if not exactly one piece."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter, normalizer = chr(code), self.tokenizer.normalizer
        seen = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter) if normalizer else letter)
        self[code] = seen[0][0] if len(seen) == 1 else SPLIT
        return self[code]


class WordEncoder:
    """Encodes texts with a tokenizer file, remembering a bounded number of words."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are parallel already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.dtype = np.dtype("<u4" if self.wide else "<u2")
        self.cached_words = cached_words
        self.words: dict[str, bytes | None] = {}
        [(seen, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        self.mark = seen.removesuffix("a")  # what the model sees in place of the space
        self.letters = _Letters(self.tokenizer)
        self.tails = {"": b""}
        self.packed = [self._pack([i]) for i in range(self.tokenizer.get_vocab_size())]

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [self._pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of words that follow a space; None marks pieces that are not one word."""
        rest, model = [], self.tokenizer.model
        for word in new:
            stem = word.rstrip(string.punctuation)
            simple = stem.isalpha() and (stem.isascii() or max(stem) < SIMPLE_LETTERS)
            seen = stem.translate(self.letters) if simple else SPLIT
            if SPLIT not in seen:  # nothing to split: straight to the model
                tail = word[len(stem):]
                if tail not in self.tails:
                    self.tails[tail] = self._direct([tail])[0]
                found = model.tokenize(self.mark + seen)
                self.words[word] = b"".join([self.packed[token.id] for token in found]) + self.tails[tail]
            elif word and not word[0].isspace() and not word[-1].isspace():
                rest.append(word)
            else:
                self.words[word] = None
        self.words.update(zip(rest, self._direct([" " + w for w in rest]), strict=True))

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """Per text its ids and then ``end_id``, as little-endian integers of ``dtype``."""
        end, ids, known = self._pack([end_id]), [], self.words.__getitem__
        split = [(t or "").split(" ") for t in texts]
        heads = self._direct([s.pop(0) if len(s) == 1 or s[0] and not s[0][-1].isspace() else "" for s in split])
        if len(self.words) > self.cached_words:
            self.words.clear()
        self._learn(set(chain.from_iterable(split)).difference(self.words))
        for text, words, head in zip(texts, split, heads, strict=True):
            try:
                ids.append(head + b"".join(map(known, words)) + end)
            except TypeError:  # white space beyond single spaces
                ids.append(self._direct([text])[0] + end)
        return ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and worker process."""
    return WordEncoder(path)
