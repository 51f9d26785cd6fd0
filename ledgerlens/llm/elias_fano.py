"""Elias-Fano coding of rising offsets: about 2 + log2(range / count) bits each.

The low bits of every value are packed side by side.  The high bits are
written in unary into a bit string whose i-th one stands at ``high(i) + i``.
A directory holds the place of every 256th one, so one value is found by
counting ones from the nearest directory entry.
"""

from __future__ import annotations

import numpy as np

_STEP = 256
_HEADER = np.dtype([("count", "<u8"), ("low_bits", "<u8")])


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing array of non-negative integers."""
    values = np.asarray(values, np.int64)
    n = len(values)
    if not n:
        return np.zeros(1, _HEADER).tobytes()
    low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1)
    low = (values[:, None] >> np.arange(low_bits)) & 1
    places = (values >> low_bits) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    header = np.array([(n, low_bits)], _HEADER)
    return b"".join((header.tobytes(), places[::_STEP].astype("<u4").tobytes(),
                     np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes()))


class EliasFano:
    """Reads coded offsets by position."""

    def __init__(self, data: bytes):
        header = np.frombuffer(data, _HEADER, 1)[0]
        self.count, self.low_bits = int(header["count"]), int(header["low_bits"])
        at = _HEADER.itemsize
        entries = -(-self.count // _STEP)
        self.directory = np.frombuffer(data, "<u4", entries, at)
        at += 4 * entries
        low_bytes = -(-self.count * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, offset=at + low_bytes)

    def __len__(self) -> int:
        return self.count

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self.directory[i // _STEP])
        rest, byte = i % _STEP, start // 8
        word = int(self.high[byte]) & (0xFF >> start % 8)
        while word.bit_count() <= rest:
            rest -= word.bit_count()
            byte += 1
            word = int(self.high[byte])
        place = next(p for p in range(8) if word >> (7 - p) & 1 and (word >> (7 - p)).bit_count() == rest + 1)
        first = i * self.low_bits
        low = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8])[first % 8:][:self.low_bits]
        return (8 * byte + place - i << self.low_bits) + sum(int(b) << k for k, b in enumerate(low))

    def values(self) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(self.high))[:self.count]
        bits = np.unpackbits(self.low)[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((places - np.arange(self.count)) << self.low_bits) + low
