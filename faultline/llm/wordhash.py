"""Hashing the words of many texts at once, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
BYTES_AT_ONCE = 1 << 20

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
BYTE_NUMBERS = np.random.default_rng(9).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * MIX
    return numbers ^ (numbers >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    run = np.full(n, base, np.uint64)
    run[:1] = 1
    return np.cumprod(run, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of words, the same in every process.

    A word's bytes are the digits of a number to an odd base; prefix sums over
    the whole buffer give the numbers of all words in a few array operations.
    """

    def __init__(self) -> None:
        self._up = self._down = np.ones(0, np.uint64)

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word in one piece of text that cuts no word."""
        if len(self._up) < len(data):
            self._up, self._down = powers(BASE, len(data)), powers(pow(BASE, -1, 2**64), len(data))
        edge = np.diff(IS_SPACE[data], prepend=True, append=True)
        starts, ends = np.flatnonzero(edge).reshape(-1, 2).T
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_NUMBERS[data] * self._up[:len(data)], out=sums[1:])
        return starts, mixed((sums[ends] - sums[starts]) * self._down[starts])

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words of ``texts`` in order, and the number at which each text begins and ends."""
        joined = b" ".join(texts)
        data = np.frombuffer(joined, np.uint8)
        at, starts, hashes = 0, [], []
        while at < len(data):
            end = min(len(data), at + BYTES_AT_ONCE)
            while end < len(data) and not IS_SPACE[data[end]]:
                end += 1
            found, numbers = self._piece(data[at:end])
            starts.append(found + at)
            hashes.append(numbers)
            at = end
        borders = np.cumsum([0, *(len(t) + 1 for t in texts)])
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), borders)


def chunks(texts: list[bytes | None], size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``size`` bytes together, with the number of the first; null is empty."""
    first, chunk, held = 0, [], 0
    for n, text in enumerate(texts):
        chunk.append(text or b"")
        held += len(chunk[-1])
        if held >= size or n == len(texts) - 1:
            yield first, chunk
            first, chunk, held = n + 1, [], 0
