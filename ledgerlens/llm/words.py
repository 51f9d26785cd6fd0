"""Vectorised 64-bit hashing of the words of a text.

Words are runs of bytes between ASCII white space (space and 0x09 to 0x0D).
Every hash depends on the bytes alone, never on the process or machine, so
hashes made by different tasks can be compared.
"""

from __future__ import annotations

import numpy as np

_U64 = np.uint64
_WHITE = b" \t\n\v\f\r"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
# Kind of each byte: 0 white space, 1 word.
_WORD = bytes(b not in _WHITE for b in range(256))
# Kind of each byte: 0 white space, 1 ASCII punctuation, 2 everything else.
_KIND = bytes(0 if b in _WHITE else 1 if b in _MARKS else 2 for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_FOLD = _U64(0xBF58476D1CE4E5B9)
_tables = (np.ones(1, _U64), np.ones(1, _U64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first ``n`` powers of the hash base and of its inverse."""
    global _tables
    if len(_tables[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, 1 << 16), base, _U64)
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        _tables = tuple(made)
    return _tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    x ^= x >> 32
    x *= _FOLD
    x ^= x >> 29
    x *= _FOLD
    x ^= x >> 32
    return x


def _runs(body: bytes, kinds: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes of one kind other than 0."""
    kind = np.frombuffer(body.translate(kinds), np.uint8)
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts = np.concatenate(([0], edges))
    ends = np.concatenate((edges, [len(kind)]))
    used = kind[starts] > 0
    return starts[used], ends[used]


def _hash_runs(body: bytes, kinds: bytes) -> np.ndarray:
    """Polynomial hashes of byte runs, read off one running sum over the whole text."""
    if not body:
        return np.empty(0, _U64)
    starts, ends = _runs(body, kinds)
    power, inverse = _powers(len(body))
    total = np.empty(len(body) + 1, _U64)
    total[0] = 0
    terms = np.frombuffer(body, np.uint8) * power[:len(body)]
    np.add.accumulate(terms, out=total[1:])
    hashes = total[ends]
    hashes -= total[starts]
    hashes *= inverse[starts]
    return mix(hashes)


def word_hashes(body: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    return _hash_runs(body, _WORD)


def token_hashes(body: bytes) -> np.ndarray:
    """Hashes of the runs of letters or digits and the runs of punctuation, in text order."""
    return _hash_runs(body, _KIND)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` neighbours; of the whole sequence when it is shorter."""
    k = min(k, len(hashes))
    if not k:
        return hashes
    n = len(hashes) - k + 1
    total = np.full(n, k, _U64)
    for i in range(k):
        total += hashes[i:i + n]
        total *= _BASE
    return mix(total)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of the given bytes can be read."""
    power, _ = _powers(len(data))
    total = np.empty(len(data) + 1, _U64)
    total[0] = 0
    np.add.accumulate(data * power[:len(data)], out=total[1:])
    return total


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes; there are at least that many."""
    _, inverse = _powers(len(sums))
    hashes = sums[size:] - sums[:-size]
    hashes *= inverse[:len(hashes)]
    return mix(hashes)


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of the given runs of bytes."""
    _, inverse = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])
