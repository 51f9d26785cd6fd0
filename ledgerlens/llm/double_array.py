"""A double-array trie that many walkers go down at once.

Every state is a slot.  The child of state ``s`` for a symbol lies at ``base[s] + symbol``, and ``check`` holds the
slot of its parent, so one step of any number of walkers is two array look-ups.
"""

from __future__ import annotations

import numpy as np

# States with more children look for a free place one by one, in this many places at once.
MANY, TRIES = 12, 256


def _longer(used: np.ndarray, size: int) -> np.ndarray:
    """At least ``size`` places, those added being free."""
    return used if len(used) >= size else np.concatenate((used, np.zeros(max(size - len(used), len(used)), bool)))


class DoubleArray:
    """Built from rows of symbols below ``radix``, filled up with -1; ``ends`` has the state each row leads to."""

    def __init__(self, rows: np.ndarray, radix: int):
        node, parents, symbols, nodes = np.zeros(len(rows), np.int64), [], [], 1
        for column in rows.T.astype(np.int64):
            going = column >= 0
            keys, which = np.unique(node[going] * radix + column[going], return_inverse=True)
            parents.append(keys // radix)
            symbols.append(keys % radix)
            node[going] = nodes + which
            nodes += len(keys)
        self._place(np.concatenate(parents), np.concatenate(symbols), nodes, radix)
        self.ends = self.slots[node]
        del self.slots

    def _place(self, parents: np.ndarray, symbols: np.ndarray, nodes: int, radix: int) -> None:
        """Give each parent a base where the slots of all its children are free; ``parents`` ascends."""
        pick = np.random.default_rng(11)
        owners, firsts, counts = np.unique(parents, return_index=True, return_counts=True)
        bases, top = np.zeros(nodes, np.int64), 2 * nodes + radix
        used = np.zeros(top + radix, bool)
        for i in np.argsort(-counts, kind="stable")[:(counts > MANY).sum()].tolist():
            mine = symbols[firsts[i]:firsts[i] + counts[i]]
            tried = pick.integers(1, top, TRIES)
            free = np.flatnonzero(~used[tried[:, None] + mine].any(axis=1))
            if len(free):
                base = tried[free[0]]
            else:
                base, top = top, top + radix
                used = _longer(used, top + radix)
            bases[owners[i]] = base
            used[base + mine] = True
        waiting = np.flatnonzero(counts <= MANY)
        while len(waiting):
            n = counts[waiting]
            tried = pick.integers(1, top, len(waiting))
            edges = np.repeat(firsts[waiting] - np.cumsum(n) + n, n) + np.arange(n.sum())
            slots = np.repeat(tried, n) + symbols[edges]
            # A slot that two parents want goes to neither in this round.
            _, which, wanted = np.unique(slots, return_inverse=True, return_counts=True)
            free = ~np.logical_or.reduceat(used[slots] | (wanted[which] > 1), np.cumsum(n) - n)
            bases[owners[waiting[free]]] = tried[free]
            used[slots[np.repeat(free, n)]] = True
            waiting = waiting[~free]
            if not free.any():  # the room left may be in too small pieces
                top += radix
                used = _longer(used, top + radix)
        self.slots = np.concatenate(([0], bases[parents] + symbols))
        self.base = np.zeros(top + radix, np.int32)
        self.base[self.slots] = bases
        self.check = np.full(top + radix, -1, np.int32)
        self.check[self.slots[1:]] = self.slots[parents]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states reached, and which walkers found a way on."""
        reached = self.base[states] + symbols
        found = self.check[reached] == states
        return reached[found], found
