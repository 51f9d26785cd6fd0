"""Deep-shallow suffix sorting, as far as a given depth.

Suffixes are first ordered on their leading bytes, eight at a time, by
multikey quicksort: a group is split around a pivot and only the part equal to
it moves on to the next eight.  Groups that still agree after ``SHALLOW``
bytes have long common prefixes.  Each goes into a blind trie, which stores
only the places where suffixes branch, so a suffix is compared in full once.
Families of suffixes are sorted side by side and never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHALLOW = 16


class BlindTrie:
    """Equal-length strings by their branching places; equal strings share a leaf."""

    def __init__(self, text: bytes, length: int):
        self.text, self.length, self.root = text, length, None

    def add(self, start: int) -> None:
        if self.root is None:
            self.root = [start]
            return
        node = self.root
        while isinstance(node, dict):  # down to any leaf, looking at branching bytes alone
            branch = self.text[start + node[-1]]
            node = node[branch] if branch in node else next(child for byte, child in node.items() if byte >= 0)
        other = node[0]
        mine = self.text[start:start + self.length]
        differing = int.from_bytes(mine) ^ int.from_bytes(self.text[other:other + self.length])
        if not differing:
            node.append(start)
            return
        place = self.length - (differing.bit_length() + 7) // 8
        parent, byte, node = None, 0, self.root
        while isinstance(node, dict) and node[-1] < place:
            parent, byte = node, mine[node[-1]]
            node = node[byte]
        if isinstance(node, dict) and node[-1] == place:
            node[mine[place]] = [start]
            return
        split = {-1: place, self.text[other + place]: node, mine[place]: [start]}
        if parent is None:
            self.root = split
        else:
            parent[byte] = split

    def leaves(self) -> Iterator[list[int]]:
        """Groups of equal strings in byte order."""
        waiting = [self.root] if self.root is not None else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, dict):
                waiting += [node[byte] for byte in sorted(node, reverse=True) if byte >= 0]
            else:
                yield node


def sort_shallow(text: bytes, starts: np.ndarray, families: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes within each family by their first SHALLOW bytes.

    ``families`` ascends.  Returns the order, and the edges (first, end) of each group in it that agrees on them all.
    The parts of all groups are split around their pivots together, one pass over the suffixes at a time.
    """
    data = np.frombuffer(text, np.uint8)
    words = np.zeros((SHALLOW // 8, len(starts)), np.uint64)
    for word in range(len(words)):
        for i in range(8 * word, 8 * word + 8):
            words[word] = (words[word] << np.uint64(8)) | data[starts + i]
    result, groups = np.arange(len(starts)), []
    order = np.arange(len(starts))
    at = np.concatenate(([0], np.flatnonzero(np.diff(families)) + 1)) if len(starts) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(at, len(starts)))
    depth = np.zeros(len(at), np.int64)
    while len(at):
        deep, ended = depth == len(words), (depth == len(words)) | (sizes == 1)
        gone = np.repeat(ended, sizes)
        result[np.repeat(at - np.cumsum(sizes) + sizes, sizes)[gone] + np.flatnonzero(gone)] = order[gone]
        groups.append(np.column_stack((at, at + sizes))[deep & (sizes > 1)])
        order, at, sizes, depth = order[~gone], at[~ended], sizes[~ended], depth[~ended]
        firsts = np.cumsum(sizes) - sizes
        keys = words[np.repeat(depth, sizes), order]
        pivots = np.repeat(keys[firsts + sizes // 2], sizes)
        side = (keys >= pivots).astype(np.int64) + (keys > pivots)
        counts = np.bincount(3 * np.repeat(np.arange(len(at)), sizes) + side, minlength=3 * len(at))
        begins = np.cumsum(counts) - counts
        split = np.empty_like(order)
        for part in range(3):
            mine, n = np.flatnonzero(side == part), counts[part::3]
            split[np.repeat(begins[part::3] - np.cumsum(n) + n, n) + np.arange(len(mine))] = order[mine]
        used = counts > 0
        at = (np.repeat(at - firsts, 3) + begins)[used]
        order, sizes, depth = split, counts[used], (np.repeat(depth, 3) + np.tile([0, 1, 0], len(depth)))[used]
    return result, np.concatenate(groups) if groups else np.zeros((0, 2), np.int64)


def equal_suffixes(text: bytes, starts: np.ndarray, families: np.ndarray, owners: np.ndarray,
                   length: int) -> Iterator[list[int]]:
    """The places in ``starts`` of suffixes of one family that agree on ``length`` bytes, if they have several owners.

    ``length`` is at least SHALLOW, and every suffix has that many bytes.
    """
    order, groups = sort_shallow(text, starts, families)
    if not len(groups):
        return
    # One more at the end, so that the last group may end there.
    held, edges = owners[np.append(order, order[-1])], groups.ravel()
    several = np.minimum.reduceat(held, edges)[::2] != np.maximum.reduceat(held, edges)[::2]
    for first, end in groups[several].tolist():
        members = order[first:end].tolist()
        trie, places = BlindTrie(text, length), {}
        for member, start in zip(members, starts[order[first:end]].tolist()):
            trie.add(start)
            places[start] = member
        for leaf in trie.leaves():
            if len(leaf) > 1:
                yield [places[start] for start in leaf]
