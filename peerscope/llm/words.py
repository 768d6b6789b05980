"""Words of UTF-8 texts as numpy arrays: where they stand, and a 64-bit hash of each."""

from __future__ import annotations

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# The six ASCII white-space characters.
GAPS = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
# Bytes of a text handled at a time.
SLICE = 1 << 20
_rng = np.random.default_rng(7)
_BYTES, _PLACES = _rng.integers(0, 2 ** 64, (2, 1 << 16), np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def words(text: bytes, gaps: np.ndarray = GAPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of each run of bytes that are no ``gaps``."""
    data, found, done = np.frombuffer(text, np.uint8), [], 0
    while done < len(data):
        end = min(len(data), done + SLICE)
        while end < len(data) and not gaps[data[end]]:  # no word is cut
            step = gaps[data[end:end + SLICE]]
            end += int(step.argmax()) if step.any() else len(step)
        part = data[done:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~gaps[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        if len(first):
            size = last - first
            letters = part[inside[1:-1]]
            begin = np.cumsum(size) - size
            place = np.arange(len(letters)) - np.repeat(begin, size)
            sums = np.add.reduceat((_BYTES[letters] * _PLACES[place & 0xFFFF]), begin)
            found.append((first + done, last + done, mixed(sums + size.astype(np.uint64))))
        done = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def joined(columns: list[np.ndarray]) -> np.ndarray:
    """A hash of each row of word hashes, given as columns in the words' order."""
    out = columns[0]
    for column in columns[1:]:
        out = mixed(out) + column
    return mixed(out)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    places = max(0, len(hashes) - size + 1)
    return joined([hashes[shift:shift + places] for shift in range(size)])
