"""Token ids of whole texts, with each distinct word encoded once.

The tokenizer files used here split texts at white space before anything else,
so the ids of a text are the ids of its white-space separated words in order.
Corpora repeat their words, which makes looking words up several times faster
than encoding whole texts.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

# Words whose ids are remembered.
REMEMBERED = 1_200_000
# Longer words, such as paragraphs of scripts without blanks, are encoded anew each time.
LONGEST_REMEMBERED = 64
PUNCTUATION = string.punctuation.encode()
# Letters that stay single characters in lower case and in composed form.
LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017e]+")
# Byte-level tokenizers write bytes without a printable Latin-1 character as the characters from 256 on.
BYTE_SYMBOLS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space.

    ``encode`` returns little-endian unsigned 32-bit ids as bytes. The texts are
    split at ASCII white space only; the tokenizer handles the rest. The first
    ``remembered`` words stay in memory, which are mostly the frequent ones;
    others are encoded again when they come back.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}

    def _fresh(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of words that are not known. Words of Latin letters, which need no further
        splitting, go straight to the tokenizer's merges; that is several times faster."""
        ids, other, tokenize = {}, [], self.tokenizer.model.tokenize
        for word in words:
            text = word.decode("utf-8")
            if text.isascii() and text.isalpha() or LATIN.fullmatch(text):
                symbols = text.lower()
                if not symbols.isascii():
                    symbols = symbols.encode("utf-8").decode("latin-1").translate(BYTE_SYMBOLS)
                ids[word] = array("I", [t.id for t in tokenize(symbols)]).tobytes()
            else:
                other.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in other], add_special_tokens=False)
        ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, found))
        return ids

    def _learn(self, texts: list[list[bytes]]) -> list[bytes]:
        """Adds the ids of every new word of ``texts``; returns the added words."""
        new = set().union(*texts).difference(self.known)
        parts = {w: _core(w) for w in new}
        known = self.known
        known.update(self._fresh(list({p for pair in parts.values() for p in pair if p}.difference(known))))
        known[b""] = b""
        for word, (core, tail) in parts.items():
            known[word] = known[core] + known[tail]
        return [*new, *(core for core, _ in parts.values())]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text."""
        words = [t.split() for t in texts]
        full = len(self.known) >= self.remembered
        added = self._learn(words)
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for word in added:
            if full or len(word) > LONGEST_REMEMBERED:
                self.known.pop(word, None)
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python process, which keeps the words it knows from task to task."""
    return WordEncoder(path)


def _core(word: bytes) -> tuple[bytes, bytes]:
    """A word in lower case and the ASCII punctuation that ends it, which is always tokenized apart.

    Words that may hold a special token's text are left as they are.
    """
    if b"<|" in word:
        return word, b""
    word = word.lower()
    core = word.rstrip(PUNCTUATION)
    return (core, word[len(core):]) if core[-1:].isalnum() else (word, b"")
