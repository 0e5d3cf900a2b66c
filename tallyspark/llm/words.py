"""Word hashes of many texts at once, for matching word sequences."""

from __future__ import annotations

import numpy as np

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C16)


def byte_set(*, letters_and_digits: bool) -> np.ndarray:
    """Which UTF-8 bytes belong to words: all but white space, or only letters and digits.

    Bytes outside ASCII always do.
    """
    inside = np.ones(256, dtype=bool)
    if letters_and_digits:
        inside[:128] = [chr(b).isalnum() for b in range(128)]
    else:
        inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit values over all bits, in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and per text the number of words.

    A word is read eight bytes at a time. Its hash mixes its length with the sum
    of these parts, each mixed with its place. White space is never ``inside``.
    """
    joined = b" ".join([b"", *texts, bytes(8)])
    data = np.frombuffer(joined, dtype=np.uint8)
    word = np.frombuffer(joined.translate(inside.tobytes()), dtype=bool)[:-8]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = _mixed(eight[starts] & _MASKS[np.minimum(lengths, 8)])
    far = np.flatnonzero(lengths > 8)
    if len(far):
        parts = (lengths[far] - 1) // 8
        first = np.cumsum(parts) - parts
        place = 8 * (np.arange(parts.sum()) - np.repeat(first, parts) + 1)
        values = eight[np.repeat(starts[far], parts) + place]
        values &= _MASKS[np.minimum(np.repeat(lengths[far], parts) - place, 8)]
        hashes[far] += np.add.reduceat(_mixed(values + place.astype(np.uint64) * _FACTOR), first)
    hashes = _mixed(hashes + lengths.astype(np.uint64) * _FACTOR)
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    return hashes, np.diff(bounds)
