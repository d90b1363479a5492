"""Word shingles of many texts at once, as 64-bit hashes in arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SEGMENT = 1 << 20

# A random 64-bit value for each byte; A-Z have those of a-z.
BYTE_VALUES = np.random.default_rng(20_11).integers(0, 1 << 64, 256, dtype=np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
PLACE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """``PLACE`` to the power of 0 to n - 1, modulo 2^64."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), PLACE)]).astype(np.uint64))


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in ``data`` (UTF-8 bytes), in segments of bounded memory."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + SEGMENT
        while end < len(data) and not IS_SPACE[data[end]]:  # segments end at a space
            ahead = np.flatnonzero(IS_SPACE[data[end : end + 4096]])
            end = end + int(ahead[0]) if len(ahead) else end + 4096
        part = data[at:end]
        inside = ~IS_SPACE[part]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        first, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(first):
            offset = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            place = np.arange(int(lengths.sum())) - np.repeat(offset, lengths)
            values = BYTE_VALUES[part[inside]] * powers(int(lengths.max()))[place]
            hashes.append(mix(np.add.reduceat(values, offset)))
            starts.append(first + at)
        at = end
    empty = np.zeros(0, dtype=np.int64)
    return np.concatenate([empty.astype(np.uint64), *hashes]), np.concatenate([empty, *starts])


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, as ascending hashes.

    A text of fewer words than a shingle has has its whole word sequence as one; a text without
    words has none."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    words, starts = hash_words(np.frombuffer(b"\n".join(encoded), dtype=np.uint8))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    last = np.searchsorted(starts, ends)
    weight = powers(SHINGLE_WORDS + 1)[1:]
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled += words[k : k + count] * weight[k]
    rolled = mix(rolled)
    sets, first = [], 0
    for end in last.tolist():
        if end - first >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[first : end - SHINGLE_WORDS + 1]))
        elif end > first:
            short = (words[first:end] * weight[: end - first]).sum(dtype=np.uint64) + np.uint64(end - first)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(words[:0])
        first = end
    return sets
