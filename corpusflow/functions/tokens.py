"""Byte-level token ids and fixed-shape array operations as Spark Column expressions.

The default tokenizer maps each UTF-8 byte of a text to the id equal to its value (0-255).
It is computed inside the JVM: the UTF-8 bytes are re-read as ISO-8859-1, whose characters
are exactly the byte values, and ``ascii`` returns each character's code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_byte_ids(text: Column | str, max_len: int | None = None) -> Column:
    """ids of the UTF-8 bytes of ``text`` (optionally only the first ``max_len``)."""
    raw = F.encode(_col(text), "UTF-8")
    if max_len is not None:
        raw = F.substring(raw, 1, max_len)
    chars = F.decode(raw, "ISO-8859-1")
    ids = F.transform(F.split(chars, ""), lambda c: F.ascii(c))
    return F.when(chars == "", F.array().cast("array<int>")).otherwise(ids)


def cut(ids: Column | str, max_len: int) -> Column:
    """The first ``max_len`` ids."""
    return F.slice(_col(ids), 1, max_len)


def right_pad(ids: Column | str, length: Column | int, pad_id: int) -> Column:
    """``ids`` followed by ``pad_id`` up to ``length`` (never truncates)."""
    ids = _col(ids)
    n = F.lit(length) if isinstance(length, int) else length
    return F.concat(ids, F.array_repeat(F.lit(pad_id), F.greatest(n - F.size(ids), F.lit(0))))


def pad_fixed(ids: Column | str, max_len: int, pad_id: int) -> Column:
    """Truncate to ``max_len`` then right-pad with ``pad_id`` to exactly ``max_len``."""
    return right_pad(cut(ids, max_len), max_len, pad_id)


def real_mask(n_real: Column, length: Column) -> Column:
    """1 for each of the first ``n_real`` positions, 0 for the rest up to ``length``."""
    return F.concat(
        F.array_repeat(F.lit(1), n_real), F.array_repeat(F.lit(0), F.greatest(length - n_real, F.lit(0)))
    )


def drop_last(arr: Column | str) -> Column:
    a = _col(arr)
    return F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0)))


def drop_first(arr: Column | str) -> Column:
    a = _col(arr)
    return F.slice(a, 2, F.greatest(F.size(a) - 1, F.lit(0)))
