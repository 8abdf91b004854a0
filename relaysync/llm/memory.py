"""What a Python worker keeps from one task to the next.

Spark gives a worker tasks of many stages, and what each of them remembers would
pile up.  So a worker keeps the tables of one operator, and forgets them when
another one starts.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}
# Python's own share of a small key, its value and their place in a dictionary.
ENTRY_BYTES = 170


def remembered(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` gave for ``key`` in this worker; everything else is forgotten."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Free what earlier operators remember, for one that keeps nothing itself."""
    _kept.clear()


class Cache(dict):
    """Byte strings or texts by key, about ``most`` bytes of them between two batches."""

    def __init__(self, most: int):
        self.most, self.held = most, 0

    def put(self, key: bytes | str, value: bytes) -> None:
        self[key] = value
        self.held += ENTRY_BYTES + len(key) + len(value)

    def trim(self, wanted: Iterable[bytes | str]) -> None:
        """If the cache is full, keep only what the next batch wants."""
        if self.held > self.most:
            kept = [(k, self[k]) for k in wanted if k in self]
            self.clear()
            self.held = 0
            for key, value in kept:
                self.put(key, value)
