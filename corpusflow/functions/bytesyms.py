"""The byte-level symbol alphabet of the sub-word vocabulary.

Each of the 256 byte values has a one-character symbol: printable bytes ('!'..'~',
U+00A1..U+00AC, U+00AE..U+00FF) stand for themselves, and the other 68 bytes map, in
byte order, to consecutive code points starting at U+0100.
"""

from __future__ import annotations


def _printable(b: int) -> bool:
    return 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF


def byte_symbols() -> list[str]:
    """Symbol of each byte value 0..255."""
    out, extra = [], 0
    for b in range(256):
        if _printable(b):
            out.append(chr(b))
        else:
            out.append(chr(0x100 + extra))
            extra += 1
    return out


SYMBOL_OF_BYTE = byte_symbols()
BYTE_OF_SYMBOL = {s: b for b, s in enumerate(SYMBOL_OF_BYTE)}
SPACE_SYMBOL = SYMBOL_OF_BYTE[0x20]  # U+0120

# Pre-tokeniser: contractions, letter runs, digit runs, other-symbol runs (each with an
# optional leading space), whitespace not followed by non-whitespace, other whitespace.
# Evaluated with Unicode semantics (\s = the Unicode White_Space property).
PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
