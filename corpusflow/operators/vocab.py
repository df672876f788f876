"""Helpers for the sub-word vocabulary table (token_id, token, special)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAD, UNK, CLS, SEP, MASK, BOS = "[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "[BOS]"
SPECIALS = [PAD, UNK, CLS, SEP, MASK, BOS]


def special_id(vocab: DataFrame, token: str) -> int:
    """The id of one special token (a one-row lookup); ValueError if the vocabulary lacks it."""
    rows = vocab.filter(F.col("token") == token).select("token_id").limit(2).collect()
    if not rows:
        raise ValueError(f"the vocabulary has no {token} token")
    return int(rows[0][0])
