"""Token ids of whole texts as the tokenizers library gives them, at a higher speed.

A byte-level sub-word tokenizer normalises a text, splits it into words and merges each word's
bytes. The encoder here reads these steps and the vocabulary from the tokenizer's own file. It
runs the merges in tiktoken, which takes a vocabulary in merge order and is several times faster.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken

# How byte-level tokenizers split text: with the white space before a word, or without any.
SPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BARE_WORD = regex.compile(BARE_WORDS)
_MARKS = regex.compile(r"\p{N}|[^\s\p{L}\p{N}]+")
# White space 0, letters 1, digits 2 and other characters 3, for texts within Latin-1.
_KINDS = np.array([
    0 if regex.match(r"\s", chr(c)) else 1 if regex.match(r"\p{L}", chr(c)) else 2 if regex.match(r"\p{N}", chr(c)) else 3
    for c in range(256)
], "u1")
# Contractions may join marks and letters, and only str.split() takes these controls for white space.
_UNUSUAL = re.compile(r"['\x1c-\x1f]")


def load_tokenizer(path: str):
    """The tokenizer saved at ``path``, with truncation and padding switched off."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _symbol_bytes() -> dict[int, str]:
    """Translation of the symbols of byte-level vocabularies to bytes, read as Latin-1: printable
    bytes stand for themselves, the others count up from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {0x100 + i: chr(b) for i, b in enumerate(others)}


def _spaced_words(text: str) -> str:
    """The words of a text that has no contractions, each with one space after it."""
    try:
        codes = np.frombuffer(text.encode("latin-1"), "u1")
    except UnicodeEncodeError:
        return " ".join([*_MARKS.sub(r" \g<0> ", text).split(), ""])
    kinds = _KINDS[codes]
    solid = kinds != 0
    # A word ends where the kind changes, and digits stand alone.
    ends = solid.copy()
    ends[:-1] &= (kinds[1:] != kinds[:-1]) | (kinds[:-1] == 2)
    place = np.cumsum(solid.view("u1") + ends.view("u1"), dtype="i4") - ends.view("u1")
    out = np.full(place[-1] + ends[-1] if len(codes) else 0, 32, "u1")
    out[place[solid] - 1] = codes[solid]
    return out.tobytes().decode("latin-1")


class PieceEncoder:
    """Encodes texts with a byte-level BPE ``tokenizer``; ids equal those of its own ``encode``.

    Texts that hold the string of an added token, and tokenizers with other steps than those
    known here, go through the library.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        spec = json.loads(tokenizer.to_str())
        added = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._added = re.compile("|".join(added)) if added else None
        self._bare = self._bare_words(spec)
        self._merger = None if self._bare is None else self._read_merger(spec)

    @staticmethod
    def _bare_words(spec: dict) -> bool | None:
        """Whether words come without white space, lower-cased and marked at their end; None if unknown."""
        pre, suffix = spec["pre_tokenizer"] or {}, spec["model"].get("end_of_word_suffix")
        steps = [n.get("type") for n in (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"] or {}])]
        if steps == [None] and not suffix and pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]:
            return False
        split = (pre.get("pretokenizers") or [{}])[0]
        if steps == ["NFC", "Replace", "Lowercase"] and suffix and split.get("pattern") == {"Regex": BARE_WORDS}:
            return True
        return None

    def _read_merger(self, spec: dict) -> tiktoken.Encoding:
        special = {t["content"] for t in spec["added_tokens"]}
        symbols, suffix = _symbol_bytes(), spec["model"].get("end_of_word_suffix") or ""
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                # A space, which no bare word holds, marks the end of a word.
                end = bool(suffix) and token.endswith(suffix)
                text = token.removesuffix(suffix) if end else token
                ranks[text.translate(symbols).encode("latin-1") + b" " * end] = rank
        pattern = "[^ ]+ " if self._bare else SPACED_WORDS
        return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text as unsigned 32-bit integers; none for a null or empty text."""
        text = text or ""
        if self._merger is None or (self._added and self._added.search(text)):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if self._bare:
            # A capital sigma becomes the same small one at a word's end as elsewhere.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            text = " ".join([*_BARE_WORD.findall(text), ""]) if _UNUSUAL.search(text) else _spaced_words(text)
        return np.frombuffer(array("I", self._merger.encode_ordinary(text)), "u4")


_encoders: dict[str, PieceEncoder] = {}


def worker_encoder(path: str) -> PieceEncoder:
    """This worker's encoder for the tokenizer at ``path``; only the last one is kept."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = PieceEncoder(load_tokenizer(path))
    return _encoders[path]
