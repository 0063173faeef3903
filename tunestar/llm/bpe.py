"""Byte-level BPE in numpy: texts to token ids and back.

The merges of many words are applied together. All symbols lie in one flat
array; each round finds the rank of every neighbouring pair by binary search
over the sorted pair keys, and merges the lowest-ranked pair of each word.
Words that hold no known pair are finished and leave the array.

The vocabulary file is one of the ``tokenizers`` library (a byte-level BPE
without a normalizer). Ids equal those of the library.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .chunks import ChunkTable, gather, slices
from .tables import add_column

# The split pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = regex.compile(r"\s*\S+|\s+")
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, and the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """The vocabulary and merge table of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._library = tokenizers.Tokenizer.from_file(path).pre_tokenizer
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        letters = byte_letters()
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        pieces = [b""] * self.size
        for piece, number in vocabulary.items():
            pieces[number] = bytes(letters[c] for c in piece)
        for content, number in self.special.items():
            pieces[number] = content.encode()
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self._byte_ids[byte] = vocabulary[letter]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        self._chunks = ChunkTable(self._encode_chunks, CUT)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        place = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[place] == key, self._ranks[place], NO_PAIR)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and the number of ids of each word."""
        symbols = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(symbols), NO_PAIR)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
        done_ids, done_words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            open_ = lowest < NO_PAIR
            if not open_.all():
                done_ids.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, ranks, lowest = symbols[open_], word[open_], ranks[open_], lowest[open_]
            at = np.flatnonzero(ranks == lowest)
            if not len(at):
                break
            # in a run such as "aaaa" the pairs overlap: take every second one, from the left
            first = np.concatenate([[True], np.diff(at) > 1])
            at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            keep, stale = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
            keep[at + 1] = False
            stale[at] = stale[np.maximum(at - 1, 0)] = True
            symbols, word, ranks, stale = symbols[keep], word[keep], ranks[keep], np.flatnonzero(stale[keep])
            ranks[stale] = NO_PAIR
            stale = stale[stale + 1 < len(word)]
            stale = stale[word[stale] == word[stale + 1]]
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
        ids, owner = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(words))

    def _words(self, chunk: str) -> list[str]:
        if chunk.isascii() or not _newer_characters().search(chunk):
            return WORDS.findall(chunk)
        return [chunk[a:b] for _, (a, b) in self._library.pre_tokenize_str(chunk)]

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self._words(chunk) for chunk in chunks]
        numbers: dict[str, int] = {}
        picks = np.array([numbers.setdefault(w, len(numbers)) for words in split for w in words], np.int64)
        ids, sizes = self.merge([w.encode() for w in numbers])
        owner = np.repeat(np.arange(len(chunks)), [len(words) for words in split])
        totals = np.bincount(owner, weights=sizes[picks], minlength=len(chunks)).astype(np.int64)
        return gather(ids, np.cumsum(sizes) - sizes, sizes, picks), totals

    def encode(self, texts: list[str], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text.

        With ``special``, the strings of special tokens inside a text become those tokens.
        """
        if special and any(content in text for text in texts for content in self.special):
            return self._encode_special(texts)
        return self._chunks(texts)

    def _encode_special(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        names = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        parts = [names.split(text) for text in texts]
        ids, sizes = self._chunks([p for text in parts for p in text[::2]])
        runs, edge, number = [], np.concatenate([[0], np.cumsum(sizes)]), 0
        totals = np.zeros(len(texts), np.int64)
        for k, text in enumerate(parts):
            for p, part in enumerate(text):
                run = [self.special[part]] if p % 2 else ids[edge[number] : edge[number + 1]]
                number += 1 - p % 2
                totals[k] += len(run)
                runs.append(run)
        return np.concatenate(runs).astype(np.int32), totals

    def decode(self, ids: np.ndarray) -> str:
        """The text of a run of ids; bytes that are no text become U+FFFD."""
        return gather(self.bytes, self.starts, self.sizes, ids).tobytes().decode("utf-8", "replace")


@cache
def _newer_characters():
    """Characters that this Python does not know yet, whose class may differ between Unicode versions."""
    unknown = [c for c in range(0x80, 0x110000) if unicodedata.category(chr(c)) == "Cn"]
    edges = np.flatnonzero(np.diff(unknown) > 1)
    ranges = zip([unknown[0], *(unknown[k + 1] for k in edges)], [*(unknown[k] for k in edges), unknown[-1]])
    return regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges) + "]")


@cache
def byte_pairs(path: str) -> BytePairs:
    """The tokenizer of a file, read once per process."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as little-endian unsigned 32-bit integers.

    ``tokenizer`` is a file that every executor can open. A null or empty text
    has an empty value. Rows and other columns stay as they are; a column that
    already has the name ``ids_column`` is replaced.
    """
    def convert(column: pa.Array) -> pa.Array:
        model, texts, found = byte_pairs(tokenizer), [text or "" for text in column.to_pylist()], []
        for part in slices(texts):
            ids, sizes = model.encode(texts[part])
            data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(sizes)
            found += [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        return pa.array(found, pa.binary())

    return add_column(docs, text_column, ids_column, T.BinaryType(), convert)


def decode_ids(tokens: DataFrame, tokenizer: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Add the text of each row's ids. Special tokens give their strings, and null ids an empty text.

    A column that already has the name ``text_column`` is replaced.
    """
    def convert(column: pa.Array) -> pa.Array:
        model = byte_pairs(tokenizer)
        return pa.array([model.decode(np.frombuffer(ids or b"", "<u4").astype(np.int64)) for ids in column.to_pylist()], pa.string())

    return add_column(tokens, ids_column, text_column, T.StringType(), convert)
