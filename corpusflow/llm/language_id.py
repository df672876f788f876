"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is bound into one
vector: the letters' vectors, rotated by their place in the run, multiplied component by
component. The sum of a text's run vectors is its profile, and a language's prototype is the sum
of the profiles of its texts, each scaled to length one. A text has the language whose prototype
has the highest cosine with its profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.workspace import ensure_importable, read_table

DIMENSIONS = 1024
SYMBOLS = 256
#: Different texts that a language is learned from.
TRAIN_TEXTS = 5_000
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
#: Run vectors that are added up at once.
PIECE_RUNS = 4096


class Profiler:
    """Profiles of texts. Run vectors are kept until there are ``max_runs`` (below 2**15), then made anew."""

    def __init__(self, dimensions: int = DIMENSIONS, max_runs: int = 20_000):
        signs = np.random.default_rng(11).integers(0, 2, (SYMBOLS, dimensions)) * 2 - 1
        self.letters = signs.astype("f4")
        self.max_runs = max_runs
        self._slots = np.full(SYMBOLS**3, -1, "i2")
        self._vectors = np.empty((0, dimensions), "f4")
        self._used = 0

    def _rows(self, runs: np.ndarray) -> np.ndarray:
        new = runs[self._slots[runs] < 0]
        if len(new):
            if self._used + len(new) > self.max_runs:
                self._slots[:], self._used, new = -1, 0, runs
            a, b, c = new // SYMBOLS**2, new // SYMBOLS % SYMBOLS, new % SYMBOLS
            bound = np.roll(self.letters[a], 2, axis=1) * np.roll(self.letters[b], 1, axis=1) * self.letters[c]
            if self._used + len(new) > len(self._vectors):
                more = np.empty((max(1024, len(self._vectors), len(new)), self.letters.shape[1]), "f4")
                self._vectors = np.concatenate([self._vectors[: self._used], more])
            self._vectors[self._used : self._used + len(new)] = bound
            self._slots[new] = np.arange(self._used, self._used + len(new))
            self._used += len(new)
        return self._vectors[self._slots[runs]]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The text's profile scaled to length one; None if the text is null or has no letter."""
        words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
        if not words.replace(" ", "").isalpha():
            # Signs such as ½ and ② count as word characters, but they are numbers.
            words = " ".join("".join(c if c.isalpha() else " " for c in words).split())
        if not words:
            return None
        # Letters share SYMBOLS vectors by their code; those of one alphabet keep apart.
        codes = np.frombuffer(f" {words} ".encode("utf-32-le"), "u4").astype("i8") % SYMBOLS
        runs, counts = np.unique((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], return_counts=True)
        # A long text can have more different runs than are kept; whole numbers add up alike in any pieces.
        pieces = range(0, len(runs), PIECE_RUNS)
        total = sum(counts[i : i + PIECE_RUNS].astype("f4") @ self._rows(runs[i : i + PIECE_RUNS]) for i in pieces)
        return total / max(np.linalg.norm(total), 1e-9)


def train_prototypes(labelled: DataFrame, train_texts: int = TRAIN_TEXTS) -> dict[str, np.ndarray]:
    """A prototype for each ``lang`` of ``labelled`` (``text, lang``); rows lacking either are left out.

    Each language is learned from about ``train_texts`` different texts drawn by their hash, or from
    all if it has fewer, so a rare language is known however large the table is. Copies of a text
    count once. The result has one vector for each language.
    """
    ensure_importable(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    texts = labelled.select("lang", "hash").distinct().groupBy("lang").count()  # one row for each language
    shares = texts.select("lang", (F.lit(float(train_texts)) / F.col("count")).alias("share"))
    chosen = F.pmod("hash", F.lit(1 << 40)) < F.col("share") * float(1 << 40)
    drawn = labelled.join(F.broadcast(shares), "lang").where(chosen).dropDuplicates(["lang", "hash"]).select("text", "lang")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        profiler = Profiler()  # one for each task, so that its memory is freed with it
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (profile := profiler.profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + profile.astype("f8")
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(len(total)), "value": total})

    parts = drawn.mapInPandas(bundle, "lang string, place int, value double")
    # Sorted by language and place, so that a rerun sums to the same prototypes up to rounding.
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["lang", "place"])
    return {lang: (v := s["value"].to_numpy()) / max(np.linalg.norm(v), 1e-9) for lang, s in sums.groupby("lang")}


def predict_language(df: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    Null texts, texts without letters and all texts when there are no prototypes get ``und`` and
    0. Ties go to the first language in alphabetical order. Other columns are kept.
    """
    ensure_importable(df.sparkSession)
    langs = sorted(prototypes)
    matrix = np.array([prototypes[x] for x in langs], "f4")

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            rows = []
            for text in texts:
                profile = profiler.profile(text) if langs else None
                if profile is None:
                    rows.append((UNKNOWN, 0.0))
                else:
                    cosines = matrix @ profile
                    best = int(np.argmax(cosines))
                    rows.append((langs[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Otherwise a later filter on the language would predict every text a second time.
    found = df.withColumn("_found", predict.asNondeterministic()(F.col(text_col)))
    return found.select(*[F.col(f"`{c}`") for c in df.columns], "_found.lang_pred", "_found.score")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths of ``documents``."""
    docs = read_table(spark, folder, "documents")
    prototypes = train_prototypes(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), prototypes).drop("text")
