"""A bounded memory of computed values, kept by a worker between texts."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Computes the value of a missing key, and starts afresh when it has grown past ``limit``."""

    def __init__(self, compute: Callable, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
