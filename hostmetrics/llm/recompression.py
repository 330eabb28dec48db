"""Longest common extensions in a sequence, by a run-length grammar that recompression builds.

Rounds alternate between replacing blocks of one repeated symbol and replacing pairs of neighbours, where a symbol's hash
says whether it may be the left or the right half.  Equal stretches are thus replaced alike but for a
symbol or block at their edges, so two positions can be compared by climbing over what is equal and stepping down to
the first difference: a few steps in each of the levels, whose number grows with the logarithm of the length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Level:
    """Symbols before a replacement and the phrases that it makes of them.

    ``first`` has the place of each phrase's first symbol and the number of symbols at its end; ``phrase`` the phrase
    of every symbol.  ``blocks`` tells blocks from pairs.
    """

    symbols: np.ndarray
    first: np.ndarray
    phrase: np.ndarray
    blocks: bool

    def steps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from ``a`` and ``b`` on that the next phrases have in common, given one equal symbol."""
        if not self.blocks:
            return np.ones(len(a), np.int64)
        return np.minimum(self.first[self.phrase[a] + 1] - a, self.first[self.phrase[b] + 1] - b)


def _named(keys: np.ndarray, top: int) -> tuple[np.ndarray, int]:
    names, which = np.unique(keys, return_inverse=True)
    return top + which, top + len(names)


class Grammar:
    """The levels of a sequence of numbers below ``top``, whose last one occurs nowhere else."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels: list[Level] = []
        symbols, blocks, turn = symbols.astype(np.int64), True, 0
        while np.bincount(symbols).max() > 1:
            starts = np.ones(len(symbols), bool)
            if blocks:
                starts[1:] = symbols[1:] != symbols[:-1]
            else:
                turn += 1
                right = (symbols.astype(np.uint64) * ODD + np.uint64(turn)) * ODD >> np.uint64(63) == 1
                starts[1:] = right[:-1] | ~right[1:]
            first = np.append(np.flatnonzero(starts), len(symbols))
            sizes = np.diff(first)
            if (long := sizes > 1).any():
                self.levels.append(Level(symbols, first, np.cumsum(starts) - 1, blocks))
                left = symbols[first[:-1]]
                keys = left[long] * (int(sizes.max()) + 1) + sizes[long] if blocks else left[long] * top + symbols[first[:-1][long] + 1]
                left[long], top = _named(keys, top)
                symbols = left
            blocks = not blocks

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are equal from positions ``a`` and ``b`` on, for arrays of different positions."""
        p, q = a.copy(), b.copy()
        height = np.full(len(p), len(self.levels))  # level of the difference
        up = np.arange(len(p))
        for number, level in enumerate(self.levels):
            x, y = p[up], q[up]
            inside = (level.first[level.phrase[x]] != x) | (level.first[level.phrase[y]] != y)
            equal = level.symbols[x] == level.symbols[y]
            at = np.flatnonzero(inside & equal)
            step = level.steps(x[at], y[at])
            x[at] += step
            y[at] += step
            # a block that ends earlier than the other one leaves a difference
            differs = inside & (~equal | (level.first[level.phrase[x]] != x) | (level.first[level.phrase[y]] != y))
            height[up[differs]] = number
            p[up], q[up] = np.where(differs, x, level.phrase[x]), np.where(differs, y, level.phrase[y])
            up = up[~differs]
        for number in reversed(range(len(self.levels))):
            level, down = self.levels[number], np.flatnonzero(height > number)
            x, y = level.first[p[down]], level.first[q[down]]
            at = np.flatnonzero(level.symbols[x] == level.symbols[y])
            step = level.steps(x[at], y[at])
            x[at] += step
            y[at] += step
            p[down], q[down] = x, y
        return p - a
