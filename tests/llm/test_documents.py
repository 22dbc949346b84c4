"""Corpus operators against brute-force versions on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageflow.llm import bpe, jobs, topk
from pageflow.llm.components import connected_components
from pageflow.llm.lattice import Pieces, score_documents
from pageflow.llm.licenses import scan_licenses
from pageflow.llm.near_duplicates import near_duplicates, trie_components
from pageflow.llm.packing import assemble_sequences, hilbert_key, pack_documents
from pageflow.llm.passages import remove_repeated_passages
from pageflow.llm.quality import judge_quality
from pageflow.llm.token_files import read_token_files, write_token_files
from pageflow.llm.tokens import decode_documents, encode_documents, load_tokenizer
from pageflow.llm.toxicity import judge_toxicity, labelled_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, row string, quality int, measures string"
ODD = [None, "", " \n ", "one", "a  b   c\n\n d ", "x \n y", "don't DON'T", "aaaaaaa aaaa", "İstanbul! ΑΣ e\u0301x",
       "<|endoftext|> a <|endoftext|>", "日本語 😀😃 12345", "\t\tif x:\r\n", "ab" * 3000, "\u00a0 a\u3000b",
       "a\x1cb <| c\x1f", "<|endoftext|>\x1d d\x0be"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(n))
    texts = [prose(rng.randint(1, 200)) for _ in range(60)]
    base, passage = prose(150), prose(80)
    for k in range(12):  # near copies, and one passage in many documents
        copy = base.split(" ")
        for _ in range(k % 5):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts += [" ".join(copy), f"{prose(60)}. {passage} {prose(60)}"]
    texts += ODD + [texts[0], texts[0]]
    out = [(i * 3, t, "clash", 1, "clash") for i, t in enumerate(texts)]
    return out + [out[5], (None, texts[1], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ordered(found):
    return sorted(found, key=lambda r: tuple((v is not None, v) for v in r))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizer_and_decodes(spark, docs, rows, name):
    path = jobs.tokenizer_file(name)
    own, ours = Tokenizer.from_file(path), load_tokenizer(spark, path)
    want = [(r[0], own.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    found = decode_documents(encode_documents(docs, ours), ours).collect()
    assert ordered((r.doc_id, r.ids) for r in found) == ordered(want)
    if name.startswith("byte"):
        assert ordered((r.doc_id, r.text) for r in found) == ordered((r[0], r[1] or "") for r in rows)


def test_token_files_give_back_every_document_in_order(spark, docs, rows, tmp_path):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    write_token_files(docs, load_tokenizer(spark, path), f"file://{tmp_path}/files", end_id=0)
    found = sorted(read_token_files(spark, f"file://{tmp_path}/files").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    start = 0
    for r in found:
        assert (r.start, r.n_tokens * 4) == (start, len(r.ids))
        start += r.n_tokens
    want = [(r[0], own.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows]
    assert ordered((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == ordered(want)


def test_packing_places_each_token_once(spark, docs, rows):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    pieces = pack_documents(docs, load_tokenizer(spark, path), length=64).cache()
    want = sum(len(own.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    sequences = {r.sequence_id: len(r.ids) // 4 for r in assemble_sequences(pieces).collect()}
    assert sum(sequences.values()) == want
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(n == 64 for s, n in sequences.items() if s < len(sequences) - 1)


def test_hilbert_neighbours_touch():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_key(cells, bits=3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_quality_measures_and_clashing_columns(spark, docs, rows):
    def measured(text):
        text = text or ""
        words, lines, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in lines
            lines.add(line)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        cover = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(cover))

    judged = judge_quality(docs)
    assert set(docs.columns) <= set(judged.columns)
    found = judged.select("doc_id", *(f"measures.{m}" for m in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))).collect()
    assert ordered(map(tuple, found)) == ordered((r[0], *measured(r[1])) for r in rows)
    assert judge_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", [10, 900])
def test_documents_without_a_bad_vote_are_kept(spark, tables):
    rng = random.Random(5)
    made_up = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    numbers = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    texts = [made_up(80) for _ in range(600)] + [made_up(64) + numbers(16) for _ in range(tables)]
    for _ in range(30):  # invented junk that one rule each finds
        texts += [made_up(40) + numbers(40), made_up(40) + [w.upper() for w in made_up(40)],
                  made_up(40) + [f"{w}#" for w in made_up(40)], ["".join(made_up(4)) for _ in range(80)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    judged = judge_quality(docs).select("doc_id", "kept").collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(600 + tables))


def reference_groups(rows, size, percent):
    sets = []
    for r in rows:
        words = WORD.findall((r[1] or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    least = defaultdict(lambda: None)
    for r, g in zip(rows, group, strict=True):
        if r[0] is not None and (least[g] is None or r[0] < least[g]):
            least[g] = r[0]
    return [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_near_duplicates_equal_comparing_all_pairs(docs, rows, size, percent):
    found = near_duplicates(docs, words=size, percent=percent).cache()
    assert ordered((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == ordered(
        reference_groups(rows, size, percent))
    named = found.where("n_shingles > 0").groupBy("component_id").agg(F.sum(F.col("leads").cast("int")).alias("n"))
    assert {r.n for r in named.where("component_id is not null").collect()} == {1}


def test_results_do_not_depend_on_the_number_of_cores(spark, rows, tmp_path):
    """Spark splits files by the cores it has, which may change during a run."""
    spark.createDataFrame(rows, SCHEMA).repartition(9).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    with_number = docs.withColumnRenamed("row", "_row")
    setting = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(setting, 2)
        groups, left = near_duplicates(with_number, words=4, percent=85), remove_repeated_passages(with_number)
        before = ordered(left.collect())
        spark.conf.set(setting, 20)
        assert ordered((r.doc_id, r.n_shingles, r.component_id) for r in groups.collect()) == ordered(
            reference_groups(rows, 4, 85))
        assert ordered(left.where("true").collect()) == before
        assert {r._row for r in groups.collect()} == {"clash", None}
    finally:
        spark.conf.unset(setting)


def test_trie_finds_all_links():
    rng = np.random.default_rng(3)
    base = rng.choice(1000, 60, replace=False)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(45, 60), replace=False), rng.choice(1000, 3)))
            for _ in range(60)]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert trie_components(sets, 80).tolist() == group


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id a", "id + 1 b").union(spark.sql("select 100L, 200L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}


def test_shared_passage_stays_once(docs, rows):
    left = {r.doc_id: r for r in remove_repeated_passages(docs).where("doc_id is not null").collect()}
    long = Counter(tuple(w[i:i + 40]) for r in left.values() for w in [WORD.findall(r.text or "")]
                   for i in range(len(w) - 39))
    assert max(long.values()) == 1
    texts = {r[0]: r[1] for r in rows}
    assert all(left[i].text == texts[i] for i in list(texts)[1:60] if i not in (None, 15))
    assert left[60 * 3].row == "clash"


def test_shared_passages_without_punctuation_are_found(spark, tmp_path):
    rng = random.Random(11)
    made_up = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
    passages = [made_up(51) for _ in range(200)]
    texts = [f"{made_up(30)} {p} {made_up(30)}" for p in passages] + [f"{made_up(9)} {p}" for p in passages]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents")
    left = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/documents")).collect()
    removed = {r.doc_id: r.removed_words for r in left}
    assert all(removed[i] == 0 and 20 <= removed[i + 200] <= 51 for i in range(200))


def test_lattice_scores_and_base(docs, rows):
    found = score_documents(docs, F.col("doc_id") % 7 == 2,
                            load_tokenizer(docs.sparkSession, jobs.tokenizer_file("word_bpe_49k.json"))).collect()
    tokens = lambda t: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) + [None]
    held = lambda i: i is not None and i % 7 == 2
    seen = Counter(w for r in rows if not held(r[0]) for w in tokens(r[1]))
    total, kinds = sum(seen.values()), len(seen)
    want = [(r[0], held(r[0]), len(tokens(r[1])), sum(seen[w] > 0 for w in tokens(r[1])), total,
             round(sum(np.log10((seen[w] + 1) / (total + kinds + 1)) for w in tokens(r[1])), 3)) for r in rows]
    assert ordered((*tuple(r)[:5], round(r.base_score, 3)) for r in found) == ordered(want)
    assert all(-np.inf < r.score < 0 for r in found)


def test_lattice_sums_over_all_segmentations():
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        v = bpe.vocabulary(f.read())
    counts = np.random.default_rng(3).integers(0, 50, (v.size, 2)).astype(float)
    pieces = Pieces(v, counts)
    known = {p: i for i, p in enumerate(v.token_bytes) if p and p.decode("latin-1") not in v.special}
    words = ["a", "the", "nothing", "İş", "日本", "x" * 11, "don't", "the", "9" * 700]

    def ways(rest, z):
        if not rest:
            return [1.0]
        return [np.exp(pieces.logs[known[rest[:n]], z]) * w
                for n in range(1, len(rest) + 1) if rest[:n] in known for w in ways(rest[n:], z)]

    found = pieces.log_probabilities(pa.array(words))
    assert found.shape == (9, 2) and np.isfinite(found).all()
    for word, scores in zip(words[:-1], found, strict=False):
        assert scores == pytest.approx([np.log(sum(ways(f"{word} ".encode(), z))) for z in (0, 1)])
    assert pieces.log_probabilities(pa.array([], pa.string())).shape == (0, 2)


def test_lattice_predicts_new_documents_better_than_word_counts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    found = score_documents(docs, F.col("doc_id") % 7 == 2, load_tokenizer(spark, jobs.tokenizer_file("word_bpe_49k.json")))
    new = found.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert new[0] > new[1] and new[0] / new[2] > -4.1


def test_lattice_of_empty_and_untrained_tables(spark):
    tokenizer = load_tokenizer(spark, jobs.tokenizer_file("word_bpe_49k.json"))
    docs = spark.createDataFrame([(1, "one two", "en"), (2, None, None)], "doc_id bigint, text string, lang string")
    assert score_documents(docs.limit(0), F.lit(False), tokenizer).collect() == []
    assert all(-np.inf < r.score < 0 and r.n_known == 0 for r in score_documents(docs, F.lit(True), tokenizer).collect())


def test_toxic_words_are_learnt(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40) + (["Zork!", "blarg"] if i % 5 == 0 else []))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0 and i % 5 == 0), int(i % 5 == 0)) for i in range(200)],
                                   "doc_id bigint, mild int, toxic int")
    found = {r.doc_id: r.toxic for r in judge_toxicity(docs, labels, ["mild", "toxic"]).collect()}
    assert found == {**{i: i % 5 == 0 for i in range(400)}, None: False, 1000: False}
    assert judge_toxicity(docs, labels.limit(0), ["mild", "toxic"]).where("toxic").count() == 0


def test_many_rows_of_one_labelled_id_are_bounded(spark):
    texts = [(1, f"word{i}") for i in range(300)] + [(2, "same words")] * 300
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, toxic int")
    assert labelled_rows(docs, labels, ["toxic"], sample=50).count() == 50
    assert labelled_rows(docs, labels, ["toxic"]).where("doc_id = 2").count() == 1


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 150)
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=(500, 6)), 1)
    values[20:60] = values[20]  # ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(values)]
    odd = [(1001, None), (1002, [None] * 6), (1003, [float("nan")] * 6), (1004, [float("inf")] * 6)]
    found = topk.nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"),
                         F.col("vec_id") % 10 == 0, k=7).collect()
    whole, want = np.floor(values * 1024), []
    for q in range(0, 500, 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(500), -score)) if i != q][:7]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want


@pytest.mark.parametrize("n", [1, 2, 5, 8])
def test_top_k_of_few_large_vectors_is_exact(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, [float(x) for x in rng.integers(-100_000, 100_000, 5)]) for i in range(n)] + [(100, [])]
    found = topk.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") >= 0, k=3)
    whole = {i: [int(x) * 1024 for x in v] or [0] * 5 for i, v in rows}
    want = []
    for q, v in whole.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_queries_of_a_block_share_one_reading_of_its_lists(monkeypatch):
    rng = np.random.default_rng(9)
    vectors = rng.integers(-50, 50, (900, 5))
    vectors[100:400] = vectors[100]  # ties
    ids, rows = rng.permutation(900), np.arange(900) + 7
    depths, stretches = [], topk.stretches

    def counted(lists):
        for read in stretches(lists):
            depths.append(read[0])
            yield read

    monkeypatch.setattr(topk, "stretches", counted)
    asked = np.arange(0, 900, 3)
    found = {q: (near.tolist(), score.tolist())
             for q, near, score in topk.best_of_block(vectors[asked], rows[asked], vectors, rows, ids, 4)}
    assert 0 < len(depths) <= topk.STEPS and depths == sorted(set(depths))
    for q, row in enumerate(asked):
        score = vectors @ vectors[row]
        best = [i for i in np.lexsort((ids, -score)) if i != row][:4]
        assert found[q] == (ids[best].tolist(), score[best].tolist())


def test_licences_and_inheritance(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "MIT\n\nReleased under the MIT License."), ("a/b/x.py", "print(1)"), ("a/b/c/COPYING.txt", None),
        ("a/b/d/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/d/e/y.py", ""),
        ("z.py", "# Licensed under CC BY-NC 4.0\nx = 1"), ("q.py", "license"), (None, "x")], "path string, text string")
    found = {r.path: (r.license, r.inherited) for r in scan_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", False), "a/b/x.py": ("MIT", True), "a/b/c/COPYING.txt": ("MIT", True),
                     "a/b/d/LICENSE": ("Apache-2.0", False), "a/b/d/e/y.py": ("Apache-2.0", True),
                     "z.py": ("CC-BY-NC-4.0", False), "q.py": (None, False), None: (None, False)}


def test_licence_scan_keeps_columns_of_any_name(spark):
    rows = [("a/LICENSE", "MIT License", 1, 2, 3, 4, "x"), ("a/b.py", None, 5, 6, 7, 8, "y")]
    names = ["path", "text", "directory", "own", "given", "above", "License"]
    found = scan_licenses(spark.createDataFrame(rows, names))
    assert found.columns == [*names[:-1], "license", "similarity", "inherited"]
    assert ordered(tuple(r)[:7] for r in found.collect()) == [(*r[:6], "MIT") for r in rows]
    assert scan_licenses(spark.createDataFrame(rows, names).limit(0)).collect() == []


def test_licence_headers_texts_and_identifiers(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}"
              "General Public License as published by\n# the Free Software Foundation, either version 3 of the License,"
              " or\n# (at your option) any later version.\nx = 1")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions\nare met:\n1. Redistributions of source code must retain the above notice.\n")
    third = ("3. Neither the name of the University nor the names of its contributors\n   may be used to endorse or promote "
             "products derived from this software\n   without specific prior written permission.\n")
    want = {
        "gpl.py": (header.format(""), "GPL-3.0-or-later"), "lgpl.py": (header.format("Lesser "), "LGPL-3.0-or-later"),
        "spdx.c": ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */\nint x;", "MIT OR Apache-2.0"),
        "title.txt": ("MIT License\n\nCopyright (c) 2020 Somebody", "MIT"),
        "same_line.txt": ("Released under the MIT License. Copyright 2020 by Somebody Else, all of it.", "MIT"),
        "notice.txt": ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0-only"),
        "two.txt": (bsd, "BSD-2-Clause"), "three.txt": (bsd + third, "BSD-3-Clause"),
        "copying.md": ("  GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright (C) 1989, 1991", "GPL-2.0-only"),
        "plain.txt": ("Nothing is said here about the terms of use of the MIT library.", None),
        "top/LICENSE": ("Released under the MIT License", "MIT"), "top/a.py": ("x = 1", "MIT"),
        "top/own/LICENSE": ("Ask the owner before any use.", None), "top/own/b.py": ("x = 1", None)}
    files = spark.createDataFrame([(f"{i}/{p}" if "/" not in p else p, t) for i, (p, (t, _)) in enumerate(want.items())],
                                  "path string, text string")
    found = {r.path: r.license for r in scan_licenses(files).collect()}
    assert found == {f"{i}/{p}" if "/" not in p else p: name for i, (p, (_, name)) in enumerate(want.items())}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline_runs_and_keeps_columns(spark, tables):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert corpus_pipeline.run(spark, root).count() > 0
