"""A cache of short units of text, such as words, for work that Python workers repeat.

Spark reuses its Python workers, so what a stage keeps would stay while later
stages run.  A worker therefore holds the cache of one purpose at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable
from itertools import chain

import pyarrow as pa

#: Characters that libraries disagree on as white space; texts with them are encoded whole.
UNSURE = re.compile("[\x1c-\x1f]")


class UnitCache(dict):
    """Encoded units of one worker process; ``encode`` maps new units to values.

    It keeps two generations of at most ``limit`` units each: when the younger one
    is full it becomes the older one, and units still in use move on.  So memory
    stays bounded and frequent units are encoded once.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.encode, self.limit, self.longest, self.older = encode, limit, longest, {}

    def values_of(self, texts: list[list[str]]) -> list[list]:
        """The value of each unit of each text, in order."""
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        # Not difference(self), which walks through the whole cache for subclasses of dict.
        new = {u for u in set(chain.from_iterable(texts)) if u not in self}
        if self.older:
            kept = {u: self.older[u] for u in new if u in self.older}
            self.update(kept)
            new.difference_update(kept)
        new = list(new)
        if new:
            self.update(zip(new, self.encode(new)))
        found = [list(map(self.__getitem__, units)) for units in texts]
        for unit in new:
            if len(unit) > self.longest:
                del self[unit]
        return found


_held: dict[Hashable, UnitCache] = {}


def free_caches() -> None:
    """Forget what earlier stages kept in this worker process, and give back the memory that Arrow keeps."""
    _held.clear()
    pa.default_memory_pool().release_unused()


def only_cache(purpose: Hashable, encode: Callable[[list[str]], Iterable]) -> UnitCache:
    """This process's cache for a purpose; starting another one frees the last."""
    if purpose not in _held:
        free_caches()
        _held[purpose] = UnitCache(encode)
    return _held[purpose]
