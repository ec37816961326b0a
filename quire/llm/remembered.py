"""A table of computed values with bounded memory, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Remembered(dict):
    """Computes a value when its key is first asked for, and keeps the recent ones.

    Holds at most ``2 * size`` entries: when ``size`` new ones have come, they
    become the older half, and the previous older half goes.  Keys longer than
    ``longest`` are computed each time.
    """

    def __init__(self, compute: Callable[[Any], Any], size: int = 150_000, longest: int = 64):
        super().__init__()
        self._compute, self._size, self._longest = compute, size, longest
        self._older: dict = {}

    def __missing__(self, key: Any) -> Any:
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(key) <= self._longest:
            if len(self) >= self._size:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value
