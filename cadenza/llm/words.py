"""Vectorised word hashes of whole texts.

A word is a run of characters other than the six ASCII blanks (space, tab to
carriage return). All words of an Arrow batch are found and hashed with a
handful of NumPy passes over its UTF-8 bytes, without a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: An odd multiplier; with random byte values below it gives the polynomial word hash.
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time; small enough for the tables of powers to stay in the processor cache.
_CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each begins; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, and the index of the first word of each text (one more at the end)."""
    letter = np.zeros(len(raw) + 2, dtype=bool)
    letter[1:-1] = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | cut))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each stretch of bytes from `starts` to `ends`; stretches are in order and do not overlap."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    power = powers(int(_BASE), _CHUNK + 1)
    back = powers(pow(int(_BASE), -1, 1 << 64), _CHUNK + 1)
    out = np.zeros(len(starts), dtype=np.uint64)
    begin = 0
    while begin < len(starts):
        # words that fit in one chunk; a longer word is taken alone, piece by piece
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + _CHUNK, "right")))
        at, to = int(starts[begin]), int(ends[end - 1])
        if to - at > _CHUNK:
            h = np.uint64(0)
            for piece in range(at, to, _CHUNK):
                part = raw[piece : min(to, piece + _CHUNK)]
                h = mix(np.array([h + np.sum(values[part] * power[: len(part)], dtype=np.uint64)], dtype=np.uint64))[0]
            out[begin] = h
        else:
            sums = np.zeros(to - at + 1, dtype=np.uint64)
            np.cumsum(values[raw[at:to]] * power[: to - at], dtype=np.uint64, out=sums[1:])
            s, e = starts[begin:end] - at, ends[begin:end] - at
            out[begin:end] = (sums[e] - sums[s]) * back[s]
        begin = end
    return mix(out)


def hash_words(texts: pa.Array, lower: bool = False, strip: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the index of the first word of each text (one more at the end).

    `lower` folds A-Z; bytes of `strip` count as blanks. Equal words have equal
    hashes; two of a billion different words collide with a chance below 3 %.
    """
    raw, offsets = text_bytes(texts)
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    fold[list(strip)] = 32
    if lower or strip:
        raw = fold[raw]
    starts, ends, first = word_spans(raw, offsets)
    return hash_spans(raw, starts, ends), first


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` words, at its first word; runs may cross texts, which callers mask."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        h = h * _BASE + words[k : k + n]
    return mix(h)


def text_of(first: np.ndarray) -> np.ndarray:
    """The text number of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
