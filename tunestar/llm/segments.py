"""Segment signatures of shingle sets: similar sets share at least one.

Two sets of at most ``b`` elements whose Jaccard similarity reaches a
threshold differ in at most ``k`` elements, ``k`` growing with ``b``.  Hashing
the universe of elements into segments therefore leaves few differences per
segment, and some segment must be (nearly) the same in both sets:

* Short sets use ``(k + 1) / 2`` segments.  In one of them the two sets differ
  by at most one element, so each segment is indexed together with its
  one-deletion neighbourhood.  Empty segments are indexed too, so this finds
  every pair.  A key that stands for at most one element says little, and many
  unrelated sets would meet under it.  It is therefore combined with each of the
  set's smallest elements, as many as must hold one shared with any similar set.
* Long sets use ``k + 1`` segments, of which at least one, and about 37 in 100,
  is equal in both sets.  Indexing whole segments costs far fewer rows than
  deletions.  Segments of one or no element are left out, because unrelated
  sets share them, and so are those past ``MAX_SEGMENTS``.  As segments come
  from a random hash, a pair at the threshold is missed with a chance of about
  1 in 10**10 at ``MIN_SEGMENTS`` segments, and far less often with more.

Segments depend on the size band of a set.  A set is indexed in its own band
and in each higher band that a similar larger set can fall in.
"""

from __future__ import annotations

import numpy as np

from .words import mix

MIN_SEGMENTS = 32
MAX_SEGMENTS = 80
BAND_RATIO = 1.3


def band_limits(largest: int) -> list[int]:
    """Upper size limits of the bands, up to the one that holds ``largest``."""
    limits, edge = [1], 1.0
    while limits[-1] < largest:
        edge = max(edge * BAND_RATIO, limits[-1] + 1)
        limits.append(int(edge))
    return limits


_LIMITS = np.array(band_limits(1 << 40))


def bands_of(size: int, percent: int) -> range:
    """Bands in which a set of ``size`` elements meets its similar sets of the same or a larger size."""
    first = int(np.searchsorted(_LIMITS, size))
    last = int(np.searchsorted(_LIMITS, size * 100 // percent))
    return range(first, last + 1)


def max_difference(limit: int, percent: int) -> int:
    """Most elements in which two linked sets of up to ``limit`` elements can differ."""
    return 2 * limit * (100 - percent) // (100 + percent)


def _segment_sums(elements: np.ndarray, band: int, segments: int) -> tuple[np.ndarray, ...]:
    """Elements sorted by segment, their segment numbers, and each segment's first row, size and sum."""
    salted = mix(elements + np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    segment = ((salted >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    order = np.argsort(segment, kind="stable")
    segment, salted = segment[order], salted[order]
    starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    sizes = np.diff(np.append(starts, len(segment)))
    return salted, segment, starts, sizes, np.add.reduceat(salted, starts)


def leading_elements(elements: np.ndarray, percent: int) -> np.ndarray:
    """The smallest elements of a sorted set; those of two linked sets have at least one in common."""
    shared = -(-len(elements) * percent // 100)
    return elements[: len(elements) - shared + 1]


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one sorted set of 64-bit elements; linked different sets share a key."""
    if not len(elements):
        return elements
    keys = []
    for band in bands_of(len(elements), percent):
        difference = max_difference(int(_LIMITS[band]), percent)
        if difference == 0:
            continue  # only equal sets link
        seed = np.uint64((band * 2 + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
        if difference + 1 < MIN_SEGMENTS:
            segments = (difference + 2) // 2
            salted, segment, starts, sizes, sums = _segment_sums(elements, band, segments)
            tag = mix(segment + seed)
            missing = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment)
            found = np.concatenate([mix(sums + tag[starts]), mix(np.repeat(sums, sizes) - salted + tag), mix(mix(missing + seed))])
            held = np.concatenate([sizes, np.repeat(sizes, sizes) - 1, np.zeros(len(missing), np.int64)])
            keys.append(found[held > 1])
            keys.append(mix(np.unique(found[held <= 1])[:, None] + mix(leading_elements(elements, percent))).ravel())
        else:
            _, segment, starts, sizes, sums = _segment_sums(elements, band, difference + 1)
            number = segment[starts]
            use = (sizes > 1) & (number < MAX_SEGMENTS)
            keys.append(mix(sums[use] + mix(number[use] + seed)))
    return np.concatenate(keys) if keys else elements[:0]
