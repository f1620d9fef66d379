"""Memoization with bounded memory use."""

from collections.abc import Callable, Sized

MAX_ENTRIES = 500_000
MAX_KEY_LENGTH = 40


class BoundedCache(dict):
    """A dict that computes missing values, caches only short keys, and clears itself when full.

    A cache hit is a plain dict lookup, which matters when every word of a corpus is looked up.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(key) <= MAX_KEY_LENGTH:
            if len(self) >= MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value
