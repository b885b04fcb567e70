"""Hashed word shingles of whole texts, computed for many documents at once with numpy.

A word is a run of bytes other than space and the five ASCII controls 0x09 to 0x0D; A to Z
count as lower case. Everything runs on the UTF-8 bytes of an Arrow string column, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from qualstar.llm.text_bytes import byte_chunks

# Odd 64-bit multipliers: one for bytes within a word, one per place within a shingle.
_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of `data`, and per document (beginning at `starts`) the
    index of its first word."""
    upper = (data >= 65) & (data <= 90)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    letters = mix((data + upper * np.uint8(32)).astype(np.uint64) + np.uint64(1))
    begins = ~gap
    begins[1:] &= gap[:-1]
    inner = starts[starts < len(data)]
    begins[inner] = ~gap[inner]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    # A byte weighs step**(its place in the word), so equal words have equal sums anywhere.
    place = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(first, prepend=0, append=len(data)))
    longest = int(place.max()) + 1
    powers = np.cumprod(np.full(longest, _BYTE_STEP))
    letters *= powers[place]
    letters[gap] = 0
    return mix(np.add.reduceat(letters, first)), np.searchsorted(first, starts)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingles of `width` words as sorted 64-bit hashes. A text with
    fewer words gives its whole word sequence as one shingle; null or no words give none."""
    for data, offsets in byte_chunks(texts):
        words, first = _word_hashes(data, offsets[:-1])
        grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            grams = grams * _PLACE_STEP + words[k : k + len(grams)]
        grams = mix(grams)
        ends = np.append(first[1:], len(words))
        for a, b in zip(first.tolist(), ends.tolist()):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for w in words[a:b]:
                    short = mix(short * _PLACE_STEP + w)
                yield short
            else:
                yield np.zeros(0, np.uint64)
