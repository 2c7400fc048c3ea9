"""Context-tree weighting over bytes: a language model that mixes all context lengths.

Each byte is eight binary decisions. For every context of up to ``depth`` bytes
and every decision, a Krichevsky-Trofimov estimate predicts the bit. The
weighting gives each context the chance, given all training counts, that longer
contexts add nothing to it, and a prediction mixes the estimates by these chances.

The tree comes in parts, so that its size has no limit. All contexts that end in
the same three bytes are a branch, which is weighed alone. The trunk has the
contexts of up to two bytes: at most 2 ** 24 decisions for the longest of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes of context that the strings of one branch share.
NEAR = 3
_LN_PI = float(np.log(np.pi))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for i in range(6):
        shift *= x + i
    y = x + 6
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


@dataclass
class Level:
    """The decisions seen after contexts of one length: context and the byte's bits so far, estimate, weight."""

    keys: np.ndarray
    estimate: np.ndarray
    stop: np.ndarray


@dataclass
class Seen:
    """How often each decision was zero and one, and the log probability that longer contexts give to them."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray | None = None


def _decisions(grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    byte = grams & np.uint64(255)
    node = (grams & ~np.uint64(255)) | ((byte | np.uint64(256)) >> np.uint64(8 - bit))
    return node, (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1


def _within(keys: np.ndarray, length: int) -> np.ndarray:
    """The decisions with their contexts cut to the last ``length`` bytes."""
    return keys & np.uint64((1 << (8 * (length + 1))) - 1)


def add_up(seen: Seen) -> Seen:
    """Equal decisions as one."""
    keys, inverse = np.unique(seen.keys, return_inverse=True)
    values = [None if v is None else np.bincount(inverse, v, len(keys)) for v in (seen.zeros, seen.ones, seen.longer)]
    return Seen(keys, *values)


def _climb(seen: Seen, longest: int, shortest: int) -> tuple[list[Level], Seen]:
    """Weigh contexts from the longest to the shortest, and what the next shorter ones start from."""
    levels = []
    for length in range(longest, shortest - 1, -1):
        zeros, ones = seen.zeros, seen.ones
        weighted = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - _LN_PI
        stop = np.ones(len(seen.keys))
        if seen.longer is not None:
            own = weighted - np.log(2)
            weighted = np.logaddexp(own, seen.longer - np.log(2))
            stop = np.exp(own - weighted)
        levels.append(Level(seen.keys, (ones + 0.5) / (zeros + ones + 1), stop))
        if length:
            seen = add_up(Seen(_within(seen.keys, length - 1), zeros, ones, weighted))
    return levels, seen


class Branches:
    """All contexts of three bytes and more, for the given strings.

    ``grams`` are distinct strings of ``depth`` + 1 bytes, big-endian, so the last byte is
    the lowest and the one predicted. Of each branch they hold all strings or none.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int) -> None:
        self.levels, rest = [], []
        for bit in range(8):
            node, one = _decisions(grams, bit)
            levels, above = _climb(add_up(Seen(node, counts * ~one, counts * one)), depth, NEAR)
            self.levels.append(levels)
            rest.append(above)
        fields = [[getattr(r, f) for r in rest] for f in ("keys", "zeros", "ones", "longer")]
        self.above = Seen(*map(np.concatenate, fields))


class Trunk:
    """The contexts of up to two bytes, from what all branches leave above them."""

    def __init__(self, above: Seen) -> None:
        self.levels = _climb(add_up(above), NEAR - 1, 0)[0]


def log10_chance(grams: np.ndarray, branches: Branches, trunk: Trunk) -> np.ndarray:
    """Base-10 logarithm of the probability of each string's last byte after the bytes before it."""
    total = np.zeros(len(grams))
    for bit in range(8):
        node, one = _decisions(grams, bit)
        p, seen = np.full(len(grams), 0.5), np.zeros(len(grams), bool)
        levels = branches.levels[bit] + trunk.levels
        for length, level in zip(range(len(levels) - 1, -1, -1), levels, strict=True):
            if not len(level.keys):
                continue
            key = _within(node, length)
            at = np.minimum(np.searchsorted(level.keys, key), len(level.keys) - 1)
            found = level.keys[at] == key
            mixed = np.where(seen, level.stop[at] * level.estimate[at] + (1 - level.stop[at]) * p, level.estimate[at])
            p = np.where(found, mixed, p)
            seen |= found
        total += np.log10(np.where(one, p, 1 - p))
    return total


class Table:
    """A hash table from strings of bytes to numbers. The few that find no free place are left out."""

    def __init__(self, grams: np.ndarray, values: np.ndarray) -> None:
        bits = max(8, int(2 * len(grams)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + 8, np.iinfo(np.uint64).max)
        self.values = np.zeros(len(self.keys))
        slot, left = self._slot(grams), np.arange(len(grams))
        for probe in range(8):
            free = left[self.keys[slot[left] + probe] == np.iinfo(np.uint64).max]
            self.keys[slot[free] + probe] = grams[free]
            done = self.keys[slot[left] + probe] == grams[left]
            self.values[slot[left[done]] + probe] = values[left[done]]
            left = left[~done]

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each string's number, zero where there is none, and whether there is one."""
        slot = self._slot(grams)
        found = self.keys[slot] == grams
        out = np.where(found, self.values[slot], 0.0)
        left = np.flatnonzero(~found)
        for probe in range(1, 8):
            at = slot[left] + probe
            hit = self.keys[at] == grams[left]
            out[left[hit]] = self.values[at[hit]]
            found[left[hit]] = True
            left = left[~hit]
        return out, found
