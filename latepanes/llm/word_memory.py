"""A bounded memory of what a tokenizer makes of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordMemory(dict):
    """Word to value; a word that is asked for first is encoded then.

    A memory lives as long as its worker process, so later tasks profit from
    earlier ones.  When full, it starts anew from the ``known`` words.
    """

    def __init__(self, encode: Callable, known: dict | None = None, limit: int = 1_000_000):
        super().__init__(known or {})
        self.encode, self.known, self.limit = encode, known or {}, limit

    def __missing__(self, word):
        value = self[word] = self.encode(word)
        return value

    def values_of(self, words: Iterable) -> Iterable:
        if len(self) > self.limit:
            self.clear()
            self.update(self.known)
        return map(self.__getitem__, words)
