"""Encoding whole texts with a tokenizer file, at the speed of the distinct words.

The tokenizers library spends most of its time on words it has met before.
Byte-pair tokenizers never join pieces across the start of a word, or a letter
and the punctuation after it, so a text is cut there, each distinct word is
encoded once by the library, and the ids are put together again.  The result
equals encoding the whole text.

Most of the time for a new word is the cost of a call, not of its letters.  If a
tokenizer drops white space, words do not touch each other's ids, so many are
encoded in one call with a mark between them.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from functools import lru_cache
from itertools import chain

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# The characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
_MARKS = r"!-/:-@\[-`{-~"
_LATIN = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
# Words, cut once where punctuation follows a letter or digit, so that "word" and "word," share a piece.
_WORD = re.compile(f" ?[^{_SPACE}{_MARKS}]++(?:(?<=[{_LATIN}])|(?![^{_SPACE}]))"
                   f"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

MEMO_WORDS = 400_000
LONGEST_KEPT = 64
CALL_WORDS = 32
MARK = "\0"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer of a file, kept for the life of the Python worker."""
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


class TextEncoder:
    """Token ids of texts, as little-endian unsigned integers of ``dtype``.

    An encoder remembers the words it has met, so a task makes its own and drops
    them when it ends; later tasks of the same Python worker need the room.  Where
    they need the words more, ``shared_encoder`` keeps them.
    """

    def __init__(self, path: str):
        self._tokenizer = _tokenizer(path)
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._memo: dict[str, bytes] = {}
        a, mark, both = self._ids(["a", MARK, f"a {MARK} a"])
        self._mark = mark[0] if len(mark) == 1 and both == a + mark + a else None

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: str | None) -> list[str]:
        """The pieces to encode by themselves; a text with an added token in it stays whole."""
        if not text:
            return []
        return [text] if any(token in text for token in self._added) else _WORD.findall(text)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, packed."""
        if self._mark is not None:
            calls = [f" {MARK} ".join(words[lo:lo + CALL_WORDS]) for lo in range(0, len(words), CALL_WORDS)]
            ids = np.array([*chain.from_iterable([*ids, self._mark] for ids in self._ids(calls))], self.dtype)
            ends = np.flatnonzero(ids == self._mark)
            if len(ends) == len(words):  # otherwise a word holds the mark itself
                packed, size = ids.tobytes(), self.dtype.itemsize
                stops = (ends * size).tolist()
                return [packed[lo:hi] for lo, hi in zip([0, *(stop + size for stop in stops)], stops)]
        return [np.array(ids, self.dtype).tobytes() for ids in self._ids(words)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed; null counts as empty."""
        words = [self._words(text) for text in texts]
        memo = self._memo
        new = sorted(set().union(*words).difference(memo), key=len)
        kept = min(max(MEMO_WORDS - len(memo), 0), bisect_right(new, LONGEST_KEPT, key=len))
        for lo in range(0, len(new), 50_000):
            part = new[lo:lo + 50_000]
            memo.update(zip(part, self._encode_words(part)))
        out = [b"".join([memo[word] for word in text]) for text in words]
        for word in new[kept:]:
            del memo[word]
        return out


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """An encoder that remembers its words for the life of the Python worker, over all its tasks."""
    return TextEncoder(path)
