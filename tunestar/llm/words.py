"""Whole-text word hashing with numpy, shared by the text operators.

A word is a run of bytes other than space and the control characters 9 to 13.
Words become 64-bit hashes in a handful of vectorised passes over the UTF-8
bytes, so the cost of a text is linear in its length and no Python object is
made per word.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"

_rng = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True

BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[IS_SPACE] = 0
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_POSITION_FACTORS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        size = max(size, 2 * len(_powers), 1 << 16)
        factors = np.full(size, _BASE, dtype=np.uint64)
        factors[0] = 1
        inverses = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        inverses[0] = 1
        _powers = np.multiply.accumulate(factors)
        _inverse_powers = np.multiply.accumulate(inverses)
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the words of a UTF-8 text begin."""
    space = IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    return np.flatnonzero(first)


def word_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order.

    ``fold_case`` reads the letters A to Z as a to z. Equal words always have
    equal hashes; different words collide with a chance near 2**-64.
    """
    starts = word_starts(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers, inverse_powers = _power_tables(len(data))
    values = (FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES)[data]
    values *= powers[: len(data)]
    return mix(np.add.reduceat(values, starts) * inverse_powers[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive 64-bit hashes of every run of ``size`` words.

    Fewer words than ``size`` give one hash of the whole sequence; no words
    give none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _POSITION_FACTORS[k % 64]
        if k % 64 == 63:
            total = mix(total)
    return mix(total)


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct word windows of a text, letters A to Z folded."""
    return np.unique(windows(word_hashes(data, fold_case=True), size))
