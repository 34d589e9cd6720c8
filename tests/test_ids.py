from pyspark.sql import functions as F

from ledgerline.operators.ids import with_bounded_ids, with_ids_within, with_sequential_ids


def test_sequential_ids_follow_order_and_have_no_gaps(spark):
    rows = [(f"f{i % 7}", i // 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "f string, r long, v long").repartition(5)
    out = with_sequential_ids(df, ["f", "r"], "id").orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(1, 501))
    keys = [(r["f"], r["r"]) for r in out]
    assert keys == sorted(keys)


def test_sequential_ids_split_a_hot_key_and_ignore_partition_count(spark):
    # one key holds most rows, as a hot product or a group of repeated rows would
    rows = [("hot", 0)] * 300 + [(f"k{i:03d}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v long")
    a = with_sequential_ids(df, ["k"], "id", num_partitions=3)
    b = with_sequential_ids(df.repartition(7), ["k"], "id", num_partitions=11)
    assert sorted(r["id"] for r in a.collect()) == list(range(1, 351))
    hot_a = sorted(r["id"] for r in a.where("k = 'hot'").collect())
    hot_b = sorted(r["id"] for r in b.where("k = 'hot'").collect())
    assert hot_a == hot_b == list(range(1, 301))
    per_key = a.where("k <> 'hot'").orderBy("k").select("id").collect()
    assert [r[0] for r in per_key] == list(range(301, 351))


def test_nulls_sort_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "x long")
    out = with_sequential_ids(df, ["x"], "id").orderBy("id").collect()
    assert [r["x"] for r in out] == [1, 2, None]
    out2 = with_bounded_ids(df, ["x"], "id").orderBy("id").collect()
    assert [r["x"] for r in out2] == [1, 2, None]


def test_running_sum_is_an_exclusive_prefix_sum(spark):
    from ledgerline.operators.ids import with_running_sum

    rows = [(i, (i * 7) % 5 + 1) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(3)
    got = {r["k"]: r["before"] for r in with_running_sum(df, ["k"], "w", "before", num_partitions=6).collect()}
    total = 0
    for k, w in rows:
        assert got[k] == total
        total += w


def test_numbers_restart_with_each_key_and_a_hot_key_is_split(spark):
    rows = [(None, i) for i in range(200)] + [("a", i) for i in range(3)] + [("b", 5), ("b", 5), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    got = with_ids_within(df, ["k"], ["v"], "n").orderBy("k", "n").collect()
    assert [r.n for r in got] == [*range(1, 201), 1, 2, 3, 1, 2, 3]
    assert [r.v for r in got] == [*range(200), 0, 1, 2, 5, 5, None]
