"""Operators on small hand-made rows, checked against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pageflow.operators.counting import count_distinct_values
from pageflow.operators.integrity import duplicate_keys, insert_ignore, missing_references
from pageflow.operators.numbering import number_rows
from pageflow.operators.ranking import top_k, top_k_per_group


def test_number_rows_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, i int")
    want = {i: n + 101 for n, (k, i) in enumerate(sorted(rows))}
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), ["k", "i"], start=100, name="n", partitions=parts)
        assert {r["i"]: r["n"] for r in got.collect()} == want


def test_number_rows_descending_order_and_empty_input(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    got = number_rows(df, [F.desc("k")], name="pos").orderBy("pos").collect()
    assert [(r["k"], r["pos"]) for r in got] == [(3, 1), (2, 2), (1, 3)]
    assert number_rows(df.limit(0), ["k"]).count() == 0


def test_distinct_counts_anonymous_rule(spark):
    # One page with users 10, 10, NULL, NULL; another with NULL only.
    df = spark.createDataFrame([(1, 10), (1, 10), (1, None), (1, None), (2, None)],
                               "page_id int, user_id int")
    legacy = {r[0]: r[1] for r in count_distinct_values(df, ["page_id"], "user_id", "n", False).collect()}
    star = {r[0]: r[1] for r in count_distinct_values(df, ["page_id"], "user_id", "n", True).collect()}
    assert legacy == {1: 1, 2: 0}
    assert star == {1: 2, 2: 1}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(p, 3) for p in range(7, 0, -1)], "page_id int, n int")
    got = top_k(df, 5, [F.desc("n"), F.asc("page_id")]).orderBy("rank").collect()
    assert [(r["page_id"], r["rank"]) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_top_k_per_group_keeps_k_of_each_group_with_a_hot_group(spark):
    rows = [("A", p, p % 13) for p in range(3000)] + [("B", p, p) for p in range(3)]
    df = spark.createDataFrame(rows, "g string, page_id int, n int")
    got = top_k_per_group(df, ["g"], 2, [F.desc("n"), F.asc("page_id")]).collect()
    assert sorted((r["g"], r["page_id"], r["rank"]) for r in got) == [
        ("A", 12, 1), ("A", 25, 2), ("B", 1, 2), ("B", 2, 1)]


def _greedy(existing, candidates):
    ids, names = {i for i, _ in existing}, {n for _, n in existing}
    out = []
    for i, n in candidates:
        if i not in ids and n not in names:
            out.append((i, n))
            ids.add(i)
            names.add(n)
    return out


def test_insert_ignore_matches_sequential_rule(spark):
    existing = [(1, "desktop"), (2, "mobile"), (3, "tablet"), (4, "other")]
    table = spark.createDataFrame(existing, "id int, name string")
    cases = [
        [(1, "tv"), (5, "mobile"), (6, "tv")],
        [(5, "x"), (6, "x"), (6, "z")],          # collisions chaining over both keys
        [(7, "a"), (7, "b"), (8, "b"), (8, "c"), (9, "c")],
        [(10, "Desktop"), (10, "desktop"), (11, "q")],
    ]
    rng = random.Random(3)
    cases.append([(rng.randint(1, 12), rng.choice("abcdefg")) for _ in range(25)])
    for cands in cases:
        rows = spark.createDataFrame([(i, n, s) for s, (i, n) in enumerate(cands)],
                                     "id int, name string, seq int")
        got = sorted((r["id"], r["name"]) for r in insert_ignore(table, rows, ["id", "name"], "seq")
                     .collect())
        assert got == sorted(_greedy(existing, cands)), cands


def test_duplicate_keys_and_missing_references(spark):
    child = spark.createDataFrame([(1, 10), (1, 10), (2, 99), (3, None), (4, 11)], "id int, page_id int")
    parent = spark.createDataFrame([(10,), (11,)], "id int")
    assert [(r["id"], r["copies"]) for r in duplicate_keys(child, "id").collect()] == [(1, 2)]
    assert [r["id"] for r in missing_references(child, "page_id", parent, "id").collect()] == [2]
