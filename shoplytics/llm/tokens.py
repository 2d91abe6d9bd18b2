"""Token ids of whole texts, with a memory of the words seen before.

Encoding a word costs far more than looking it up, and most words of a corpus
come again and again.  The pre-tokenizer of byte-level vocabularies never joins
a word with what follows a single space, so a text's ids are those of its words.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# White space beside a space belongs to more than one word's ids; such texts are encoded whole.
_UNEVEN_SPACES = re.compile(r"^ | $| \s|\s ")
_ID = np.dtype("<u4")


def _uneven(text: str) -> bool:
    if text.replace("\n", "").isprintable():  # then no other white space is left to look for
        return "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
    return _UNEVEN_SPACES.search(text) is not None


def _byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable Latin-1 as it is, the others from character 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class Encoder:
    """Ids as little-endian unsigned 32-bit integers; ``encode(text)`` equals the library's own result.

    ``remembered`` bounds the words kept in memory, at about 150 bytes each.
    """

    def __init__(self, path: str, remembered: int = 1_300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, models, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._by_words = (
            isinstance(self._tokenizer.model, models.BPE)
            and isinstance(self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and not self._tokenizer.pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
        )
        self._model = self._tokenizer.model
        self._characters = _byte_characters()
        self._marks: dict[str, bytes] = {}
        self._remembered = remembered
        self._words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, dtype=_ID).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a space and ``word``."""
        if word.isalpha():
            written = f" {word}".encode().decode("latin-1").translate(self._characters)
            ids = [t.id for t in self._model.tokenize(written)]
            return np.array(ids, dtype=_ID).tobytes()
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            return self._recall(word[:-1]) + self._recall_mark(word[-1])
        return self._whole(" " + word)

    def _recall_mark(self, mark: str) -> bytes:
        if mark not in self._marks:
            self._marks[mark] = self._whole(mark)
        return self._marks[mark]

    def _recall(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._words[word] = self._word(word)
        return ids

    def encode(self, text: str) -> bytes:
        if not self._by_words or _uneven(text) or any(s in text for s in self._special):
            return self._whole(text)
        if len(self._words) > self._remembered:
            self._words.clear()
        first, *words = text.split(" ")
        ids = list(map(self._words.get, words))
        if None in ids:
            ids = list(map(self._recall, words))
        return (self._whole(first) if first else b"") + b"".join(ids)


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = 1_300_000) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path, remembered)
