"""A tree as a row of balanced parentheses: each node opens, holds its children, and closes."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """Finds the closing parenthesis of any opening one.

    The excess at a place is the number of nodes still open there.  The smallest excess of
    every block, of every two blocks, of every four and so on tells which blocks a search
    can pass over.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        padded = np.full(-(-len(opens) // BLOCK) * BLOCK, len(opens) + 1)
        padded[:len(opens)] = self.excess
        self.levels = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            below = np.append(below, [len(opens) + 1] * (len(below) % 2))
            self.levels.append(below.reshape(-1, 2).min(axis=1))
        sizes = [len(level) for level in self.levels]
        self.first = np.cumsum([0, *sizes])[:-1]
        self.smallest = np.concatenate(self.levels)

    def _scan(self, at: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place from ``at`` to the end of its block with the ``target`` excess, or that end."""
        at = at.copy()
        end = np.minimum((at // BLOCK + 1) * BLOCK, len(self.excess))
        left = np.flatnonzero(at < end)
        while len(left):
            left = left[self.excess[at[left]] > target[left]]
            at[left] += 1
            left = left[at[left] < end[left]]
        return at

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """For each opening place of ``at``, where it closes."""
        target = self.excess[at] - 1
        found = self._scan(at, target)
        open_still = np.flatnonzero(found % BLOCK == 0)  # reached the end of their block
        block, level = found[open_still] // BLOCK, np.zeros(len(open_still), np.int64)
        goal, left = target[open_still], np.arange(len(open_still))
        while len(left):
            fits = self.smallest[self.first[level[left]] + block[left]] <= goal[left]
            down, on = left[fits & (level[left] > 0)], left[~fits]
            level[down] -= 1
            block[down] *= 2
            block[on] += 1
            up = on[(block[on] % 2 == 0) & (level[on] < len(self.levels) - 1)]
            level[up] += 1
            block[up] //= 2
            left = np.concatenate([down, on])
        found[open_still] = self._scan(block * BLOCK, goal)
        return found
