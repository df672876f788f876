"""Small steps over Arrow batches, so that a task holds the results of few rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

ROWS = 500


def few_rows(batches: Iterator[pd.DataFrame | pd.Series], rows: int = ROWS) -> Iterator[pd.DataFrame | pd.Series]:
    """The same rows in order, ``rows`` at a time; an empty batch gives nothing."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def few_values(batches: Iterator[pa.Array], rows: int = ROWS) -> Iterator[pd.Series]:
    """The values of Arrow arrays in order, ``rows`` at a time; only these become Python objects."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield pd.Series(batch.slice(at, rows).to_pylist(), dtype=object)
