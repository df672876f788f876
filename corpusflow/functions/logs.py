"""Patterns of the trainer's console lines, as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusflow.functions.text import NON_WHITESPACE

_FIELD = f"({NON_WHITESPACE}+)"
# A step line: `epoch E step S loss L lr = R time = T` anywhere in the line (first match).
STEP_LINE = f"epoch ([0-9]+) step ([0-9]+) loss {_FIELD} lr = {_FIELD} time = {_FIELD}"
# Summary lines, matched against the whole line after removing one trailing CR. `\z` is the very end;
# `$` would also match before a last line break.
TOKENS_LINE = r"^Tokens/step = ([0-9]+)\z"
EPOCH_TIME_LINE = f"^Epoch time: {_FIELD}\\z"
FINAL_LINE = f"^Training done\\.  Final loss: {_FIELD}\\z"

# A decimal number as the trainer prints it.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(s: Column) -> Column:
    """A printed float: decimal notation, or nan / inf / infinity (any case, optional sign).

    Anything else is null.
    """
    low = F.lower(s)
    return (
        F.when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )


def without_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")
