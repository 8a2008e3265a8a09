"""Simple measures of each text in a block, taken over the whole text."""

from __future__ import annotations

import numpy as np

from shiptally.llm import words

#: In the order of :func:`measure`'s columns.
MEASURES = ("words", "word_bytes", "short_words", "symbols", "capitals", "repeats", "long_repeats", "lone_marks")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"!\"#$%&*+/<=>?@[\\]^_`{|}~")] = True


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[edges])


def _repeated(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Share of each text's runs of ``length`` words that occurred before in it."""
    runs = words.windows(hashes, length)
    text = np.searchsorted(first, np.arange(len(runs)), side="right") - 1
    inside = np.arange(len(runs)) + length <= first[text + 1] if len(runs) else np.zeros(0, dtype=bool)
    text = text[inside].astype(np.uint64)
    number = np.uint64(0xFFFFFF)
    keys = np.sort(words.mix(runs[inside] ^ text) & ~number | text)
    again = (keys[1:][keys[1:] == keys[:-1]] & number).astype(np.int64)
    n = len(first) - 1
    return np.bincount(again, minlength=n) / np.maximum(1, np.bincount(text.astype(np.int64), minlength=n))


def measure(block: words.Block) -> np.ndarray:
    """A row for each text: number of words; mean bytes of a word; shares of words of at
    most three letters, of symbols among bytes, of capitals among letters, of runs
    of five and of ten words that occurred before in the text, and of words without a letter or digit."""
    data, at, first = block.data, block.text_at, block.first
    n_words = np.diff(first)
    some = np.maximum(1, n_words)
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_LETTER[data] | ((data >= 48) & (data <= 57)), out=letters[1:])
    own = letters[block.ends] - letters[block.starts]
    sizes = block.ends - block.starts
    h = block.hashes()
    return np.column_stack([
        n_words,
        _sums(np.ones(len(data), bool), at) / some,
        _sums((own == sizes) & (sizes <= 3), first) / some,
        _sums(_SYMBOL[data], at) / np.maximum(1, np.diff(at)),
        _sums(_CAPITAL[data], at) / np.maximum(1, _sums(_LETTER[data], at)),
        _repeated(h, first, 5),
        _repeated(h, first, 10),
        _sums(own == 0, first) / some,
    ])
