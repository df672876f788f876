"""Operators on texts against plain versions of what they compute."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.llm import language_id, language_model, simhash_groups, suffix_dedup, version_sketch
from corpusflow.llm.chunked_encoding import ChunkEncoder, encode_documents
from corpusflow.llm.piece_encoder import PieceEncoder, load_tokenizer
from pyspark.sql import functions as F

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def texts_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def in_order(rows):
    return sorted(rows, key=repr)


def covered(texts: list[bytes], length: int = 200) -> list[np.ndarray]:
    """Bytes of each text under a string that starts more than once anywhere."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    masks = []
    for t in texts:
        mask = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                mask[i : i + length] = True
        masks.append(mask)
    return masks


def test_repeated_passages_match_all_pairs_of_strings(odd_docs, no_docs):
    rows = [(i, (t or "").encode()) for i, t in texts_of(odd_docs)]
    want = []
    for (doc_id, text), mask in zip(rows, covered([t for _, t in rows])):
        spans = int(np.sum(np.diff(mask.astype(int), prepend=0) == 1))
        want.append((doc_id, len(text), int(mask.sum()), spans, np.frombuffer(text, "u1")[~mask].tobytes()))
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in suffix_dedup.remove_repeats(odd_docs).collect()]
    assert in_order(got) == in_order(want)
    assert sum(w[2] for w in want) > 1000
    assert suffix_dedup.remove_repeats(no_docs, keep=["lang"]).count() == 0


def test_passages_in_many_different_texts_are_found_without_one_large_sort(spark, odd_docs):
    passage = " ".join(f"common{i}" for i in range(50))
    texts = [f"{'left' * (i % 7)} {i * i} {passage} {i} {'right' * (i % 5)}" for i in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    rows = [(i, (t or "").encode()) for i, t in texts_of(docs)]
    want = [(i, np.frombuffer(t, "u1")[~mask].tobytes()) for (i, t), mask in zip(rows, covered([t for _, t in rows]))]
    for sorted_runs in (1, 10):
        got = suffix_dedup.remove_repeats(docs, sorted_runs=sorted_runs).select("doc_id", "kept").collect()
        assert in_order((r[0], bytes(r[1])) for r in got) == in_order(want)


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 3))
def test_suffix_sort_finds_equal_prefixes(seed, letters):
    draw = np.random.default_rng(seed)
    block = draw.integers(97, 97 + letters, 260).astype("u1")
    text = np.concatenate([block, draw.integers(97, 97 + letters, 150).astype("u1"), block])
    text[draw.integers(0, len(text), 2)] = 65
    starts = np.arange(len(text) - 199)
    seen = Counter(text[i : i + 200].tobytes() for i in starts)
    want = [seen[text[i : i + 200].tobytes()] > 1 for i in starts]
    assert suffix_dedup.repeated_suffixes(text, starts, np.zeros(len(starts), "i8")).tolist() == want


def test_near_duplicate_groups_match_pairwise_comparison(spark, odd_docs, no_docs):
    rows = [(i, simhash_groups.fingerprint(t)) for i, t in texts_of(odd_docs)]
    got = {(r["doc_id"], r["simhash"] % 2**64): r["component_id"] for r in simhash_groups.near_duplicate_groups(odd_docs).collect()}
    for doc_id, value in rows:
        near = {value}
        while more := {b for _, b in rows if any((a ^ b).bit_count() <= 2 for a in near)} - near:
            near |= more
        assert got[doc_id, value] == min((i for i, b in rows if b in near and i is not None), default=None)
    assert simhash_groups.near_duplicate_groups(no_docs).count() == 0
    kept = [r["doc_id"] for r in simhash_groups.drop_near_duplicates(odd_docs).collect()]
    assert kept.count(8) == 0 and kept.count(6) == 1 and kept.count(None) == 2


def test_near_duplicates_are_joined_without_the_driver(odd_docs):
    for step in (simhash_groups.near_duplicate_groups, simhash_groups.drop_near_duplicates):
        found = step(odd_docs)
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_large_groups_of_close_fingerprints_stay_linked(spark):
    # Every value differs from zero in two bits of the upper half: more than are compared in pairs.
    values = [0, *((1 << a | 1 << b) - (1 << 64) * (b == 63) for a in range(40, 63) for b in range(a + 1, 64))]
    links = simhash_groups.close_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"))
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= 2 for r in links.collect())
    roots = simhash_groups.components(links)
    assert (roots.count(), roots.select("root").distinct().count()) == (len(values), 1)


@pytest.mark.parametrize("file", FILES)
def test_ids_equal_the_library(tokenizer_dir, odd_docs, file):
    tokenizer = load_tokenizer(f"{tokenizer_dir}/{file}")
    plain = PieceEncoder(tokenizer)
    chunked = ChunkEncoder(plain)
    for _, text in texts_of(odd_docs):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert plain.encode(text).tolist() == want
        assert chunked.encode(text).tolist() == want

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet="abEé'ßΣ.,-1½ \n\t\x1d\x85\xa0中😀́_", max_size=60))
    def same(text):
        assert plain.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    same()


@pytest.mark.parametrize("file", FILES)
def test_long_texts_with_control_characters_encode_as_the_library(tokenizer_dir, file):
    tokenizer = load_tokenizer(f"{tokenizer_dir}/{file}")
    chunked = ChunkEncoder(PieceEncoder(tokenizer))
    letters = [*map(chr, range(0x180)), *"some words, 12 marks! " * 30, *"中é́\u3000\u200b😀Σς"]
    draw = np.random.default_rng(4)
    for size in draw.integers(1500, 6000, 200):
        text = "".join(draw.choice(letters, size))
        assert chunked.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoded_documents_decode_as_the_library(tokenizer_dir, odd_docs, no_docs):
    path = f"{tokenizer_dir}/{FILES[1]}"
    tokenizer = load_tokenizer(path)
    want = []
    for doc_id, text in texts_of(odd_docs):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    got = [(r[0], r[1], bytes(r[2]), r[3]) for r in encode_documents(odd_docs, path).collect()]
    assert in_order(got) == in_order(want)
    assert encode_documents(no_docs, path).count() == 0


def test_languages_of_held_out_texts(spark, data_dir, odd_docs, no_docs):
    found = language_id.identify_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    langs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = found.join(langs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    prototypes = language_id.train_prototypes(odd_docs)
    rows = language_id.predict_language(odd_docs, prototypes).collect()
    assert len(rows) == 14
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {2, 3, 4, 11, None}
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language_id.train_prototypes(no_docs) == {}
    assert {r["lang_pred"] for r in language_id.predict_language(odd_docs, {}).collect()} == {"und"}


def test_profiles_equal_plain_sums():
    draw = np.random.default_rng(2)
    profiler = language_id.Profiler(dimensions=64)
    long_text = "".join(map(chr, draw.integers(0x4E00, 0x9FA5, 100_000)))
    for text in ("abc", "Ein kurzer Satz.", long_text, "½ ② ¾", "12 !", "一 二"):
        letters = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        profile = profiler.profile(text)
        if not letters:
            assert profile is None
            continue
        codes = np.array([ord(c) % 256 for c in f" {' '.join(letters)} "])
        v = profiler.letters.astype(int)
        total = np.zeros(64, int)
        for i in range(0, len(codes) - 2, 10_000):
            a, b, c = (v[codes[i + k : min(i + 10_000, len(codes) - 2) + k]] for k in range(3))
            total += (np.roll(a, 2, axis=1) * np.roll(b, 1, axis=1) * c).sum(axis=0)
        assert np.allclose(profile, total / np.linalg.norm(total), atol=1e-5)
    assert profiler._used <= profiler.max_runs


def test_texts_are_predicted_once_when_filtered_by_language(odd_docs, capsys):
    found = language_id.predict_language(odd_docs, language_id.train_prototypes(odd_docs))
    found.where("lang_pred != 'und'").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_rare_languages_are_learned_from_large_tables(spark):
    common = [(f"the common words of text number {'abcdefghij'[i % 10] * (i // 10 + 1)}", "en") for i in range(400)]
    rare = [(f"zwölf größere Füchse {x}", "de") for x in ("über", "für")]
    learn = lambda rows, n: language_id.train_prototypes(spark.createDataFrame(rows, "text string, lang string"), n)
    assert set(learn(common + rare, 10)) == {"en", "de"}
    once, copied = learn(common + rare, 1000), learn(common + rare + [rare[0]] * 300, 1000)
    assert all(np.allclose(once[x], copied[x]) for x in ("en", "de"))


def test_model_probabilities_sum_to_one(spark, no_docs):
    docs = spark.createDataFrame([("a b a b c",), ("a c a b",), ("D d",), (None,)], "text string")
    model = language_model.train(docs)
    reader = language_model.ModelReader(model)
    for before in ("a", "d", "neverseen"):
        follow = [reader.chances([f"{before} {word}"])[1] for word in ("a", "b", "c", "d", "neverseen")]
        end = reader.chances([before])[1]
        assert math.isclose(sum(follow) + end, 1, rel_tol=1e-9)
    assert (model.train_tokens, model.words) == (15, 5)
    empty = language_model.score_texts(docs, language_model.train(no_docs)).collect()
    assert len(empty) == 4 and all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in empty)


def test_model_uses_more_than_one_word_before(spark):
    docs = spark.createDataFrame([("x b c",), ("y b d",)] * 5, "text string").repartition(3)
    reader = language_model.ModelReader(language_model.train(docs))
    after = lambda before: {w: reader.chances([f"{before} {w}"])[2] for w in ("x", "y", "b", "c", "d", "neverseen")}
    for before, likely, other in (("x b", "c", "d"), ("y b", "d", "c")):
        assert after(before)[likely] > 5 * after(before)[other]
        assert math.isclose(sum(after(before).values()) + reader.chances([before])[2], 1, rel_tol=1e-9)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_model_matches_plain_counts(spark, order):
    texts = ["the cat sat on the mat", "the cat ran", "a cat sat on the hat", "the the the cat", "", "on the mat the cat sat"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), order=order)
    counts = [Counter() for _ in range(order + 1)]
    for text in texts:
        words = ["<s>"] * (order - 1) + text.split() + ["</s>"]
        counts[order].update(tuple(words[i : i + order]) for i in range(len(words) - order + 1))
    for n in range(order, 1, -1):
        for words, times in counts[n].items():
            counts[n - 1][words[1:]] += times if words[1] == "<s>" else 1
    off = [None] + [language_model.discounts([sum(c == r for c in counts[n].values()) for r in (1, 2, 3, 4)]) for n in range(1, order + 1)]

    def chance(words):
        n = len(words)
        if not n:
            return 1 / (len(counts[1]) + 1)
        seen = {w: c for w, c in counts[n].items() if w[:-1] == words[:-1]}
        if not seen:
            return chance(words[1:])
        cut = lambda c: off[n][min(c, 3)]
        own = seen.get(words, 0)
        return (own - cut(own) + sum(map(cut, seen.values())) * chance(words[1:])) / sum(seen.values())

    for text in [*texts, "a cat ran on the new mat"]:
        words = ["<s>"] * (order - 1) + text.split() + ["</s>"]
        want = [chance(tuple(words[i : i + order])) for i in range(len(words) - order + 1)]
        assert np.allclose(language_model.ModelReader(model).chances([text]), want, rtol=1e-9)


def test_sequences_of_a_common_word_are_spread_over_all_groups(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BYTES", 4000)
    docs = spark.createDataFrame([(" ".join(f"w{i}x{j} common" for j in range(50)),) for i in range(60)], "text string")
    model = language_model.train(docs)
    reader = language_model.ModelReader(model)
    assert model.groups > 5
    for length in (2, 3):
        sizes = [reader.tables.table(f"sequences-{length}", g).size for g in range(model.groups)]
        assert sum(sizes) > 5900 and max(sizes) < 1.5 * sum(sizes) / model.groups


def test_held_out_texts_score_above_word_frequencies(spark, data_dir):
    scores = language_model.score_documents(spark, f"{data_dir}/sf0.01")
    held, base = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held > base


def test_version_sketches_recover_the_differing_paragraphs(spark):
    lines = [f"line {i}" for i in range(300)]
    pairs = [
        ("a\nb\nc", "a\nc\nd"), ("same\ntext", "same\ntext"), (None, ""), (None, "x"), ("a\na\nb", "b\na"),
        ("\n".join(lines), "\n".join(lines[150:] + ["new"])), ("\n".join(lines), "other"),
    ]
    df = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], "id int, old string, new string, digest string")
    digest = {r["line"]: r["d"] for r in spark.createDataFrame(
        [(x,) for p in pairs for t in p for x in (t or "").split("\n")], "line string"
    ).selectExpr("line", "xxhash64('paragraph', line) as d").collect()}
    for row in version_sketch.compare_versions(df, "old", "new").collect():
        old, new = ({x for x in (t or "").split("\n") if x} for t in pairs[row["id"]])
        want = {(1, digest[x]) for x in old - new} | {(-1, digest[x]) for x in new - old}
        assert {(d["n"], d["digest"]) for d in row["differing"]} == want and len(row["differing"]) == len(want)
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
        if old == new:
            assert row["old_fingerprint"] == row["new_fingerprint"]
    assert version_sketch.compare_versions(df.limit(0), "old", "new").count() == 0
