"""Hashes of words and of runs of words, computed in tasks over whole texts at once."""

from __future__ import annotations

import numpy as np
import xxhash


def numbers(name: str, count: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(f"{name} {i}") for i in range(count)], dtype=np.uint64)


# ASCII capitals become small letters, and all ASCII blanks spaces.
FOLDED = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
BYTES = numbers("byte", 256)
# One odd factor for each word of a run makes its hash depend on the order.
FACTORS = numbers("factor", 32) | np.uint64(1)
BASE = int(FACTORS[28])
BLOCK = 1 << 20


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, as many as texts have needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, count: int) -> None:
        while len(self.up) < count:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(BASE, -size, 1 << 64))])


POWERS = Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * FACTORS[30]
    return (x ^ (x >> np.uint64(29))) * FACTORS[31]


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words between ASCII blanks, without ASCII case.

    A word's hash is a polynomial of its bytes, taken from sums over the text;
    long texts are read in blocks that end at a blank.
    """
    text = (text or b"").translate(FOLDED)
    found, at = [np.empty(0, dtype=np.uint64)], 0
    while at < len(text):
        end = len(text)
        if end - at > BLOCK:
            end = text.rfind(b" ", at, at + BLOCK) + 1 or text.find(b" ", at + BLOCK) + 1 or len(text)
        found.append(_block_hashes(np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)))
        at = end
    return np.concatenate(found)


def _block_hashes(text: np.ndarray) -> np.ndarray:
    POWERS.reach(len(text) + 1)
    blank = np.ones(len(text) + 2, dtype=np.int8)
    blank[1:-1] = text == 32
    edges = np.flatnonzero(np.diff(blank))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(BYTES[text] * POWERS.up[:len(text)], out=sums[1:])
    return mixed((sums[edges[1::2]] - sums[edges[::2]]) * POWERS.down[edges[::2]])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole, if there are fewer words, and none without words."""
    if len(words) < size:
        return mixed((words * FACTORS[:len(words)]).sum(keepdims=True) + FACTORS[29]) if len(words) else words
    runs = words[:len(words) - size + 1] * FACTORS[0]
    for i in range(1, size):
        runs = runs + words[i:len(words) - size + 1 + i] * FACTORS[i]
    return mixed(runs)
