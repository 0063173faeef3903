"""Token ids of whole texts, looked up once per distinct chunk of text.

Both tokenizers used here never form a token across the start of white space
that follows other text. A text can therefore be cut there, and each distinct
chunk (mostly a word with the space before it) is encoded once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np

MAX_CHUNKS = 200_000
SLICE_CHARS = 1_000_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")


def gather(table: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The runs ``table[starts[p] : starts[p] + sizes[p]]`` of all ``picks``, one after the other."""
    length = sizes[picks]
    before = np.cumsum(length) - length
    return table[np.repeat(starts[picks] - before, length) + np.arange(length.sum())]


def slices(texts: list[str]) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``SLICE_CHARS`` characters, which bounds the working memory."""
    first = chars = 0
    for k, text in enumerate(texts):
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield slice(first, k + 1)
            first, chars = k + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


class _Numbers(dict):
    """Numbers keys in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class ChunkTable:
    """Encodes texts by their chunks.

    ``encode`` turns a list of new chunks into their ids, one after the other,
    and the number of ids of each chunk. ``cut`` is a pattern whose matches are
    the chunks of any text; most texts need only a split at single spaces.
    A key is a chunk without its leading space, or a space and the whole chunk.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], cut) -> None:
        self._encode, self._cut = encode, cut
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.int32)
        self._sizes = np.zeros(0, np.int64)

    def _keys(self, text: str) -> list[str]:
        if _SPACE_AFTER_SPACE.search(text) is None:
            keys = text.split(" ")
            keys[0] = " " + keys[0]
            return keys
        return [c[1:] if c[0] == " " and " " not in c[1:] else " " + c for c in self._cut.findall(text)]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        if len(self._numbers) > MAX_CHUNKS:
            self._clear()
        known, numbers = len(self._numbers), self._numbers
        picks = [np.array([numbers[key] for key in self._keys(text)], np.int64) for text in texts]
        if len(numbers) > known:
            new = list(numbers)[known:]
            ids, sizes = self._encode([key[1:] if key[:1] == " " else " " + key for key in new])
            self._ids = np.concatenate([self._ids, ids])
            self._sizes = np.concatenate([self._sizes, sizes])
        flat = np.concatenate(picks) if picks else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(self._sizes[flat])])
        edges = np.cumsum([0] + [len(p) for p in picks])
        return gather(self._ids, np.cumsum(self._sizes) - self._sizes, self._sizes, flat), np.diff(ends[edges])
