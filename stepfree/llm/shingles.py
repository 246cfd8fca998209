"""Sets of word shingles as numbers, and keys that near-equal sets must share."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, A-Z in lower case, as sorted 64-bit hashes.

    A text with fewer words is one shingle of all its words; without words the set is empty.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        out = mix(out * _MULTIPLY + hashes[k : k + n])
    return np.unique(out)


class SizeClasses:
    """Keys of which two sets share one at least if their Jaccard similarity reaches ``least``.

    Sizes are cut into classes so that similar sets lie in one class or in neighbours; a set
    gets keys for its own class and the next. In a class whose largest pair can differ in k
    shingles, a hash deals the shingles into k + 1 + e parts: e + 1 parts at least are equal in
    both sets, and a part's content, hashed, is a key. A part with few shingles says little about
    its set, so each set leaves out its e smallest parts, the first of equally small ones first.
    Equal parts stand in the same order in both sets. So what both leave out of them is the
    beginning of one list, e parts at most, and the last of the list remains as a key.
    """

    def __init__(self, least: tuple[int, int]) -> None:
        self.top, self.bottom = least
        self.ends = [1]

    def _class_of(self, size: int) -> int:
        while self.ends[-1] < size:
            self.end(len(self.ends))
        return int(np.searchsorted(self.ends, size))

    def differences(self, largest: int) -> int:
        """The most shingles in which two similar sets of up to that size differ."""
        return 2 * largest * (self.bottom - self.top) // (self.bottom + self.top)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        if not n:
            return np.zeros(0, np.int64)
        own = self._class_of(n)
        out = []
        for c in (own, own + 1):
            k = self.differences(self.end(c))
            if not k:
                continue
            spare = 2 + k // 6
            parts = k + 1 + spare
            part = (mix(shingles + np.uint64(c)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            part = part.astype(np.int64)
            order = np.argsort(part, kind="stable")
            sums = np.zeros(parts, np.uint64)
            filled, starts, sizes = np.unique(part[order], return_index=True, return_counts=True)
            sums[filled] = np.add.reduceat(mix(shingles[order] ^ _MULTIPLY), starts)
            content = np.zeros(parts, np.int64)
            content[filled] = sizes
            chosen = np.argsort(content, kind="stable")[spare:]
            keys = mix(sums[chosen] * _MULTIPLY + mix(np.uint64(c << 32) + chosen.astype(np.uint64)))
            out.append(keys & ~np.uint64(255) | np.uint64(c))
        return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)

    def allowance(self, key: int) -> int:
        """The most shingles in which similar sets that share this key differ."""
        return self.differences(self.end(key & 255))

    def smallest(self, key: int) -> int:
        """The size of the smallest set that can have this key."""
        return self.end((key & 255) - 2) + 1 if key & 255 > 1 else 1

    def end(self, c: int) -> int:
        while len(self.ends) <= c:
            self.ends.append(max(self.ends[-1] + 1, (self.ends[-1] + 1) * self.bottom // self.top))
        return self.ends[c]


def parities(shingles: np.ndarray, bits: int) -> bytes:
    """For each of ``bits`` hash values, whether an odd number of shingles has it.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()
