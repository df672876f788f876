"""Objects that a Python worker builds once and reuses for later batches and tasks."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable

KEPT = 4
_objects: OrderedDict[str, object] = OrderedDict()


def built_once(key: str, build: Callable[[], object]):
    """The object under ``key``, built at its first use. A worker keeps the last few it used."""
    if key not in _objects:
        while len(_objects) >= KEPT:
            _objects.popitem(last=False)
        _objects[key] = build()
    _objects.move_to_end(key)
    return _objects[key]
