"""Tables of hashes on disk against plain dictionaries."""

from __future__ import annotations

import numpy as np
import pytest

from corpusflow.llm.hash_tables import HashTable, distinct_rows, save_table
from corpusflow.llm.language_model import OPEN_FILES, Tables


@pytest.mark.parametrize("size", [0, 1, 7, 5000, 100_000])
def test_known_keys_give_their_rows(tmp_path, size):
    draw = np.random.default_rng(size)
    keys = np.unique(draw.integers(0, 2**64, size, "u8", endpoint=False))
    columns = [draw.integers(0, high, len(keys)).astype("u8") for high in (3, 70_000)]
    save_table(str(tmp_path), "table", keys, *distinct_rows(*columns))
    table = HashTable(str(tmp_path), "table")
    asked = draw.permutation(np.concatenate([keys, draw.integers(0, 2**64, 1000, "u8", endpoint=False)]))
    known, codes = table.find(asked)
    want = dict(zip(keys.tolist(), zip(*(c.tolist() for c in columns))))
    assert {int(asked[k]): tuple(row) for k, row in zip(known, table.rows[codes].tolist())} == want


def test_few_tables_are_open_at_a_time(tmp_path):
    groups = OPEN_FILES + 50
    keys = np.arange(groups, dtype="u8") + np.uint64(groups) * np.uint64(10**15)
    for key in keys[:-1]:
        save_table(str(tmp_path), f"words-{key % np.uint64(groups)}", np.array([key]), np.zeros(1, "i8"), np.array([[5]]))
    tables = Tables(str(tmp_path), groups)
    numbers, counts = tables.words(keys)
    assert counts.tolist() == [5] * (groups - 1) + [0] and len(set(numbers.tolist())) == groups
    assert tables.table.cache_info().currsize == OPEN_FILES
