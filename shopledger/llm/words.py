"""Words of texts as 64-bit hashes that are the same on every machine."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd

_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation; none for NULL."""
    # Lower case comes second: it can change the number of characters, but not of words.
    return " ".join(_WORD.findall(text)).lower().split() if text else []


@cache
def _word_characters() -> np.ndarray:
    """For every code point, whether it can stand in a word; built once per process."""
    table = np.zeros(0x110000, bool)
    for match in _WORD.finditer("".join(map(chr, range(0x110000)))):
        table[slice(*match.span())] = True
    return table


def word_spans(text: str) -> np.ndarray:
    """Where each of ``words_of`` starts and stops in the text, [word, 2]."""
    inside = _word_characters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    return np.flatnonzero(np.diff(inside, prepend=False, append=False)).astype(np.int32).reshape(-1, 2)


def hash_words(words: list[str]) -> np.ndarray:
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, object), categorize=True)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(27))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter, non-empty text is one run."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out * _ODD + hashes[i:len(hashes) - n + 1 + i])
    return out
