"""Merges, surrogate keys, numbering and running sums against brute force."""

import random

from pyspark.sql import functions as F

from touchline.operators import keys
from touchline.operators.keys import assign_surrogate_keys, dense_number, running_sum
from touchline.operators.merge import ACTION, action_counts, insert_missing, upsert, upsert_changed


def test_upsert_source_null_overwrites_and_target_only_key_stays(spark):
    target = spark.createDataFrame([(1, 10, "keep"), (2, 20, "keep")], "k int, v int, extra string")
    source = spark.createDataFrame([(1, None), (3, 30)], "k int, v int")
    out = {r["k"]: (r["v"], r["extra"]) for r in upsert(target, source, ["k"], columns=["v"]).collect()}
    assert out == {1: (None, "keep"), 2: (20, "keep"), 3: (30, None)}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, 10)], "k int, v int")
    source = spark.createDataFrame([(1, 11), (2, 20)], "k int, v int")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_changed_null_safe_actions(spark):
    target = spark.createDataFrame([(1, None), (2, None), (3, 5), (4, 7)], "k int, v int")
    source = spark.createDataFrame([(1, None), (2, 1), (3, 5), (5, 9)], "k int, v int")
    merged = upsert_changed(target, source, ["k"])
    actions = {r["k"]: (r[ACTION], r["v"]) for r in merged.collect()}
    assert actions == {1: ("unchanged", None), 2: ("update", 1), 3: ("unchanged", 5), 4: ("kept", 7), 5: ("insert", 9)}
    assert action_counts(merged) == {"insert": 1, "update": 1, "unchanged": 2, "kept": 1}


def test_insert_missing(spark):
    target = spark.createDataFrame([("a",), ("b",)], "name string")
    source = spark.createDataFrame([("b",), ("c",), ("C",)], "name string")
    assert sorted(r["name"] for r in insert_missing(target, source, ["name"]).collect()) == ["C", "c"]


def test_dense_number_matches_sorted_order(spark):
    random.seed(7)
    values = random.sample(range(100000), 500)
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    got = {r["v"]: r["n"] for r in dense_number(df, ["v"], "n", start=10, partitions=7).collect()}
    assert got == {v: i + 10 for i, v in enumerate(sorted(values))}


def test_running_sum_matches_prefix_sums(spark):
    random.seed(3)
    weights = [random.randint(1, 9) for _ in range(300)]
    df = spark.createDataFrame([(i + 1, w) for i, w in enumerate(weights)], "rank int, w int")
    got = {r["rank"]: r["cum"] for r in running_sum(df, ["rank"], "w", "cum", partitions=6).collect()}
    acc = 0
    for i, w in enumerate(weights, start=1):
        acc += w
        assert got[i] == acc


def test_surrogate_keys_survive_reloads(spark):
    first = spark.createDataFrame([(i,) for i in range(1, 200, 2)], "player_id int")
    second = spark.createDataFrame([(i,) for i in range(1, 200)], "player_id int")
    k1 = assign_surrogate_keys(None, first, ["player_id"], "player_key").checkpoint()
    k2 = assign_surrogate_keys(k1, second, ["player_id"], "player_key").checkpoint()
    k3 = assign_surrogate_keys(k2, second, ["player_id"], "player_key")
    a = {r["player_id"]: r["player_key"] for r in k1.collect()}
    b = {r["player_id"]: r["player_key"] for r in k2.collect()}
    c = {r["player_id"]: r["player_key"] for r in k3.collect()}
    assert all(b[p] == k for p, k in a.items())
    assert len(set(b.values())) == len(b) == 199 and None not in b.values()
    assert c == b


def test_first_rows_numbers_only_the_groups_it_needs(spark, monkeypatch):
    df = spark.range(1000).select((F.col("id") % 10).alias("a"), (-F.col("id")).alias("b"))
    sorted_rows, number = [], keys.dense_number
    monkeypatch.setattr(keys, "dense_number", lambda rows, *a, **k: sorted_rows.append(rows.count()) or number(rows, *a, **k))
    rows = {(r["a"], r["b"]) for r in keys.first_rows(df, ["a", "b"], 150).collect()}
    assert rows == set(sorted((i % 10, -i) for i in range(1000))[:150])
    assert sorted_rows == [200]
    assert keys.first_rows(df, ["a", "b"], 5000).count() == 1000
