"""Corpus operations against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from provisio.llm import fingerprints, jobs, language, licenses, line_dedup, line_parts, near_copies, near_vectors, packing, segmentation, sharding, token_counts, tokens
from provisio.llm.hilbert import hilbert_index
from provisio.llm.probminhash import probminhash
from provisio.llm.shingles import mixed

DOCS = "doc_id long, text string, lang string, kept string, slot string, shard string, row string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, very long and repeated texts, repeated and null keys, columns named like results."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(6)]
    passage = "first shared line\nsecond shared line\nthird shared line"
    texts = [*base, base[0], base[1] + " and more", None, "", "  ", "123 456", f"intro\n{passage}\nend", f"{passage}\nother end",
             "word " * 50_000, "x" * 200_000, base[2]]
    rows = [(i, text, "en", "k", "s", "h", "r") for i, text in enumerate(texts)]
    rows += [rows[0], (None, base[3], None, None, None, None, None), (5, "same key, other text", "de", "k", "s", "h", "r")]
    return spark.createDataFrame(rows, DOCS)


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    sets = [{int(k): int(rng.integers(1, 5)) for k in rng.choice(60, 40, False)} for _ in range(2)]
    a, b = sets
    exact = sum(1 / sum(max(a.get(y, 0) / a[x], b.get(y, 0) / b[x]) for y in a.keys() | b.keys()) for x in a.keys() & b.keys())
    elements = mixed(np.array([*a, *b], dtype=np.uint64))
    signature = probminhash(elements, np.array([*a.values(), *b.values()], float), np.repeat([0, 1], [len(a), len(b)]), 2, 20_000)
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.02


def test_near_copies(odd):
    rows = near_copies.near_copies(odd).collect()
    assert len(rows) == odd.count()
    group = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] not in (None, 5)}
    assert group[6] == group[0] == 0 and group[7] == 1 and group[16] == 2 and group[12] != group[13]
    assert next(r["component_id"] for r in rows if r["doc_id"] is None) == 3
    kept = Counter(r["component_id"] for r in rows if r["kept"])
    assert set(kept) == {r["component_id"] for r in rows} and sum(kept.values()) == len(kept) + 1  # two documents share key 5
    assert near_copies.near_copies(odd.limit(0)).count() == 0


def test_near_copies_may_repeat_a_passage(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        words = [f"w{n}" for n in rng.integers(0, 10**9, 220)]
        passage, rest, end = words[:55], words[55:180], words[180:]
        rows += [(2 * i, " ".join(passage * 30 + rest + end[:14])), (2 * i + 1, " ".join(passage + rest + end[20:34]))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_repeated_passages_go_once(odd):
    rows = {(r["doc_id"], r["lines_removed"]): r["text"] for r in line_dedup.remove_repeated_lines(odd).collect()}
    assert rows[13, 3] == "other end" and rows[12, 0].startswith("intro\nfirst") and rows[8, 0] is None
    texts, removed = line_dedup.without_windows(["a\n\nb\nc\nd\ne", "", "f\n g \n\nh"], [[0, 1], [], []])
    assert texts == ["e", "", "f\n g \n\nh"] and removed.tolist() == [4, 0, 0]
    assert line_dedup.remove_repeated_lines(odd.limit(0)).count() == 0


def test_long_lines_go_in_parts(spark):
    rng = np.random.default_rng(6)
    line, before, after = (" ".join(f"w{n}" for n in rng.integers(0, 10**9, 50)) + "." for _ in range(3))
    chinese = "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 60)))
    texts = [line, line, f"x\n{line}\ny", f"{before} {line} {after}", chinese, chinese]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).sort("doc_id").collect()
    assert [r["text"] for r in rows[:3]] == [line, "", "x\ny"] and [r["text"] for r in rows[4:]] == [chinese, ""]
    left = rows[3]["text"]
    assert left.startswith(before) and left.endswith(after) and len(left) < len(texts[3]) - len(line) / 2
    parts = line_parts.cut_lines([f"  {text} " for text in texts])
    assert line_parts.without_parts(parts, np.zeros(len(parts.texts), bool))[0] == [f"  {text} " for text in texts]


def test_later_windows_go_as_in_a_plain_search(spark):
    rng = np.random.default_rng(9)
    sentences = [" ".join(f"w{n}" for n in rng.integers(0, 10**6, int(rng.integers(1, 40)))) + rng.choice([".", "!\"", ""]) for _ in range(60)]
    texts = ["".join(sentence + str(rng.choice(["\n", "\n\n", " ", "\n  "])) for sentence in rng.choice(sentences, 12)) for _ in range(80)]
    seen, wanted = set(), []
    for text in texts:
        parts = line_parts.cut_lines([text])
        found = ["".join(map(chr, parts.characters[low:high])) for low, high in zip(parts.starts, parts.ends, strict=True)]
        covered = np.zeros(len(found), bool)
        for at in range(len(found) - 2):
            window = tuple(found[at : at + 3])
            covered[at : at + 3] |= window in seen
            seen.add(window)
        wanted.append(line_parts.without_parts(parts, covered)[0][0])
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).sort("doc_id").collect()
    assert [r["text"] for r in rows] == wanted and sum(map(len, wanted)) < 0.8 * sum(map(len, texts))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((150, 16))
    vectors = np.concatenate([base, base[:80] + 0.1 * rng.standard_normal((80, 16)), base[:3]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows) and all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(900, 904))
    found, wanted = sum(got[i]["n_links"] for i in range(len(vectors))), near.sum() - len(vectors)
    assert 0.98 * wanted <= found <= wanted


def test_packing_keeps_every_id(odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd.where("doc_id > 5")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in docs.collect():
        ids = [i for _, part in sorted(pieces[r["doc_id"]]) for i in part]
        assert ids == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_added_tokens_have_their_own_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "end <|endoftext|> next<|endoftext|>  \n<|endoftext"
    ids = np.frombuffer(tokens.word_ids(tokens.tokenizer_file()).of(text), "<u2").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids and ids.count(50256) == 2


def test_token_histogram_answers_every_limit(odd):
    lengths = [r["doc_tokens"] - 1 for r in packing.pack(odd.where("doc_id > 5")).where("start = 0").collect()]
    histogram = token_counts.length_histogram(odd.where("doc_id > 5"))
    assert Counter(lengths) == {r["length"]: r["documents"] for r in histogram.collect()}
    for limit in (0, 3, 150, 10**6):
        assert token_counts.truncated_total(histogram, limit).first()[0] == sum(min(n, limit) for n in lengths)


def test_shards_are_even(odd):
    rows = sharding.hilbert_shards(odd, {"lang": F.col("lang"), "size": F.length("text")}, "doc_id", 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 4 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_order_strings_by_their_whole_value(spark):
    """A long common prefix beside an empty value doesn't merge values: they stay in ranges of their own."""
    names = ["", *(f"common-crawl-{year}" for year in range(2015, 2022))]
    rows = [(i, names[i % 8]) for i in range(800)] + [(800, None)]
    got = sharding.hilbert_shards(spark.createDataFrame(rows, "doc_id long, source string"), {"source": F.col("source")}, "doc_id", 8).collect()
    found = defaultdict(set)
    for r in got:
        found[r["source"]].add(r["shard"])
    assert all(len(shards) <= 2 for shards in found.values())
    assert [min(found[name]) for name in names] == sorted(min(found[name]) for name in names) and found[None] == {0}


def test_sequences_have_little_padding(spark, odd):
    """Also where Spark shuffles into many partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        lengths = [r["n"] for r in packing.pack(odd).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(n < 1024 for n in lengths) <= 1 and packing.pack(odd.limit(0)).count() == 0


def test_empty_tables_give_no_rows(odd):
    none = odd.limit(0)
    assert sharding.hilbert_shards(none, {"lang": F.col("lang"), "size": F.length("text")}, "doc_id", 4).count() == 0
    assert fingerprints.spliced_fingerprints(none).count() == 0 and token_counts.length_histogram(none).count() == 0
    assert segmentation.sample_segmentations(none).count() == 0 and licenses.scan_licenses(none.withColumn("path", F.lit("a"))).count() == 0
    assert near_vectors.near_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))).count() == 0


def test_pipeline_stages_keep_columns(spark, odd):
    """Also columns named like results, with or without n_chars."""
    docs = odd.withColumns({"score": F.lit(5), "component_id": F.lit("c"), "lang": F.lit("en")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").dtypes == docs.dtypes
    left = corpus_pipeline.without_repeated_lines(spark, docs.withColumn("n_chars", F.lit(-1)), "").collect()
    assert all(r["score"] == 5 and r["component_id"] == "c" and r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in left)
    assert all(r["kept"] in ("k", None) for r in corpus_pipeline.without_near_copies(spark, docs, "").collect())


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, every = found.where("lang = lang_pred").count(), found.where("lang is not null").count()
    assert every > 100 and right / every > 0.97


def test_languages_match_plain_counts(spark):
    """Posterior probabilities equal those of a loop over unhashed n-grams."""
    rng = np.random.default_rng(2)
    letters = {"a": "abcdefg", "b": "cdefghi", "c": "efghijk"}
    draw = lambda lang, n: " ".join("".join(rng.choice(list(letters[lang]), 3)) for _ in range(n))
    rows = [(lang, draw(lang, 20)) for lang in "aabbbc" for _ in range(5)]
    asked = [draw(lang, n) for lang in "abc" for n in (1, 2, 3)] + ["", "zz 7", None]
    grams = lambda text: [f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)]
    counts = {lang: Counter(gram for name, text in rows if name == lang for gram in grams(text)) for lang in "abc"}
    model = language.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    found = language.predict_languages(model, asked)
    for text, name, score in zip(asked, found["lang"], found["score"], strict=True):
        if not text:
            assert (name, score) == ("und", 0)
            continue
        text = text.replace("7", "").rstrip()
        logs = {lang: np.log(sum(n == lang for n, _ in rows)) + sum(np.log((1 + c[g]) / (2**16 + c.total())) for g in grams(text)) for lang, c in counts.items()}
        wanted = 1 / sum(np.exp(value - max(logs.values())) for value in logs.values())
        assert name == max(logs, key=logs.get) and abs(score - wanted) < 1e-6


def test_language_of_odd_texts(odd):
    rows = {r["doc_id"]: r for r in language.identify_languages(odd, language.fit_languages(odd)).collect()}
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (8, 9, 10, 11))
    nothing = language.fit_languages(odd.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(odd, nothing).collect()} == {"und"}


def test_fingerprints(odd):
    rows = [r for r in fingerprints.spliced_fingerprints(odd, slice_chars=50_000).collect() if r["doc_id"] != 5]
    own = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert len(rows) == odd.where("doc_id is null or doc_id <> 5").count()
    assert own[0] == own[6] and own[2] == own[16] and own[8] == own[9] and own[0] != own[1]
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)


def test_edited_texts_match_a_plain_loop(spark):
    """Also where keys lie unevenly, one key holds a third of the rows, and slices are many."""
    rng = np.random.default_rng(12)
    keys = [*range(200), *(10**12 + 7 * rng.permutation(10**6)[:200]).tolist(), -(2**62), 2**62, None] + [50] * 200
    rows = [(key, " ".join(f"w{n}" for n in rng.integers(0, 50, int(rng.integers(0, 30))))) for key in dict.fromkeys(keys)]
    rows += [(50, f"again {i}") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    version = {(r["doc_id"], r["text"]): r["v"] for r in table.select("*", F.xxhash64("text").alias("v")).collect()}
    falling = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, version[row]), reverse=True)
    wanted = Counter()
    for (key, text), (_, following) in zip(falling, falling[1:] + falling[:1], strict=True):
        half = len(text) // 2
        wanted[key, len(text), sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()] += 1
    for chars in (200, 10**6):
        found = fingerprints.spliced_fingerprints(table, slice_chars=chars).collect()
        assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in found) == wanted


def test_fingerprints_of_short_texts_survive_edits(spark):
    rng = np.random.default_rng(8)
    short = [" ".join(f"w{n}" for n in rng.integers(0, 10**9, 14)) for _ in range(100)]
    chinese = ["".join(map(chr, rng.integers(0x4E00, 0x9FFF, 40))) for _ in range(100)]
    for texts in (short, chinese):
        rows = fingerprints.spliced_fingerprints(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
        assert sum(r["near_edited"] > 0 for r in rows) > 85 and sum(r["near_next"] for r in rows) < 1


def test_segmentations_decode_to_the_text(odd):
    texts = {r["doc_id"]: r["text"] for r in odd.where("doc_id > 5").collect()}
    found = defaultdict(list)
    for r in segmentation.decode_ids(segmentation.sample_segmentations(odd.where("doc_id > 5"), samples=3)).collect():
        assert r["text"] == (texts[r["doc_id"]] or "") and -np.inf < r["log_inclusion"] <= 0
        found[r["doc_id"]].append(tuple(r["ids"]))
    assert set(found) == set(texts) and all(len(set(ids)) == len(ids) for ids in found.values()) and len(found[6]) == 3


def test_segmentations_are_drawn_by_their_probability():
    table = segmentation.pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).lattices(["▁the"])

    def paths(node):
        if node < 0:
            return {(): 1.0}
        edges = range(table.first[node], table.first[node + 1])
        return {(edge, *rest): table.chance[edge] * chance for edge in edges for rest, chance in paths(table.following[edge]).items()}

    chances, draws = paths(table.starts[0]), 20_000
    found = segmentation.sampled_paths([table.starts] * draws, mixed(np.arange(draws, dtype=np.uint64)), table, 2)
    taken = [Counter(tuple(row[turn][0].tolist()) for row in found) for turn in range(2)]
    for path, chance in chances.items():
        second = sum(other * chance / (1 - other) for name, other in chances.items() if name != path)
        assert abs(taken[0][path] / draws - chance) < 0.015 and abs(taken[1][path] / draws - second) < 0.015


def test_licenses_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "text"), ("a/b/d/NOTICE", "All rights reserved"), ("a/b/d/e", None),
        ("own.txt", "x\nLicensed under CC BY 4.0"), ("none.txt", ""), (None, "text"), ("a/b/c.txt", "text")], "path string, text string")
    got = Counter((r["path"], r["license"], r["license_from"]) for r in licenses.scan_licenses(files).collect())
    assert got == Counter([("a/LICENSE", "MIT", "file"), ("a/b/c.txt", "MIT", "a"), ("a/b/c.txt", "MIT", "a"), ("a/b/d/NOTICE", "all-rights-reserved", "file"),
                           ("a/b/d/e", "all-rights-reserved", "a/b/d"), ("own.txt", "CC-BY-4.0", "file"), ("none.txt", None, None), (None, None, None)])


def test_licenses_by_full_text_header_and_tag(spark):
    texts = licenses.license_texts()
    header = "\n".join(["# This program is free software: you can redistribute it and/or modify", "# it under the terms of the GNU General Public License as published by",
                        "# the Free Software Foundation, either version 3 of the License, or", "# (at your option) any later version.", "#", "# More.", "import os"])
    cases = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Name\nAll rights reserved.\n\n{text}", name) for name, text in texts.items()]
    cases += [("a.py", header, "GPL-3.0"), ("b.c", "// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("c.txt", "Licensed under the MIT license.", "MIT"),
              ("d/LICENSE", texts["GPL-3.0"][:3000], "GPL-3.0"), ("e.c", "".join(f" * {line}\n" for line in texts["BSD-2-Clause"].split("\n")) + "int x;", "BSD-2-Clause"),
              ("MIT/x.py", "import os", "MIT")]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame([c[:2] for c in cases], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in cases}
