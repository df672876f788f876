"""Text rules of the corpus cleaner and the training gate, as Spark Column expressions.

All patterns are Java regular expressions evaluated by Spark; lengths count Unicode code
points (Spark's ``length``), byte sizes count UTF-8 bytes (``octet_length``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set of the cleaner: the 29 code points Python's str.isspace() accepts.
# U+200B (zero-width space) and other format characters are deliberately not in it.
WHITESPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WHITESPACE = "[^" + WHITESPACE[1:]

# Markup rule of the gate, case-sensitive: an html open/close tag, an http(s) link, or a
# brace group on one line. Only LF ends a line, so [^\n] (Java's '.' would also stop at CR).
MARKUP = r"<html>|</html>|https?://|\{[^\n]+\}"

# Gate defaults: minimum length in code points and minimum share of ASCII code points.
MIN_CHARS = 200
MIN_ASCII_RATIO = 0.95

KEEP, TOO_SHORT, MARKUP_VERDICT, NON_ASCII = "keep", "too_short", "markup", "non_ascii"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse every whitespace run (newlines included) to one space and trim the ends.

    Null stays null; whitespace-only text becomes ''. Idempotent.
    """
    collapsed = F.regexp_replace(_col(text), WHITESPACE + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def strip_whitespace(text: Column | str) -> Column:
    """Remove whitespace from both ends only; inner spacing is kept."""
    return F.regexp_replace(_col(text), "^" + WHITESPACE + "+|" + WHITESPACE + "+$", "")


def ascii_chars(text: Column | str) -> Column:
    """Number of code points below 128."""
    t = _col(text)
    return F.length(t) - F.length(F.regexp_replace(t, r"[\x00-\x7F]+", ""))


def ascii_ratio(text: Column | str) -> Column:
    """Share of code points below 128, as a double; null for null or empty text."""
    t = _col(text)
    return F.try_divide(ascii_chars(t).cast("double"), F.length(t).cast("double"))


def has_markup(text: Column | str) -> Column:
    return _col(text).rlike(MARKUP)


def gate_verdict(
    text: Column | str, min_chars: int = MIN_CHARS, min_ratio: float = MIN_ASCII_RATIO
) -> Column:
    """The training gate: the first failing rule in the order length, markup, ASCII share.

    Returns 'too_short', 'markup', 'non_ascii' or 'keep'; null for null text.
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.length(t) < min_chars, TOO_SHORT)
        .when(has_markup(t), MARKUP_VERDICT)
        .when(~(ascii_ratio(t) >= F.lit(min_ratio)), NON_ASCII)
        .otherwise(KEEP)
    )
