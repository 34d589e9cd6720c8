"""Weighted draws: shares follow weights, and only changed branches move rows."""

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.shards import Shard, even_tree, place, shard_of


def shards(spark, *trees, keys=20000):
    columns = [shard_of(F.col("id"), tree).alias(f"t{i}") for i, tree in enumerate(trees)]
    return spark.range(keys).select(*columns).collect()


@pytest.mark.parametrize("count", [1, 7, 16, 18])
def test_one_more_shard_takes_rows_only_into_itself(spark, count):
    rows = shards(spark, even_tree(count), even_tree(count + 1, planned=count), even_tree(count + 2, planned=count))
    assert all(r.t1 in (r.t0, count) and r.t2 in (r.t1, count + 1) for r in rows)
    moved = sum(r.t1 == count for r in rows) / len(rows)
    assert moved == pytest.approx(1 / (count + 1), rel=0.15)


def test_shares_follow_weights_and_a_heavier_branch_only_gains(spark):
    tree = [Shard("a", "a1", 0, 1.0), Shard("a", "a2", 1, 3.0), Shard("b", "b1", 2, 4.0), Shard("b", "b1", 3, 0.0)]
    heavier = [*tree[:2], Shard("b", "b1", 2, 8.0), tree[3]]
    rows = shards(spark, tree, heavier)
    for shard, share in enumerate((1 / 8, 3 / 8, 4 / 8, 0)):
        assert sum(r.t0 == shard for r in rows) / len(rows) == pytest.approx(share, abs=0.02)
    assert all(r.t1 in (r.t0, 2) for r in rows)


def test_slots_are_gapless_in_key_order(spark):
    keys = [None, 5, 5, *range(10, 300)]
    df = spark.createDataFrame([(k, "x", 1) for k in keys], "doc_id long, text string, region int").repartition(3)
    rows = place(df, even_tree(4)).collect()
    assert len(rows) == len(keys) and {r.region for r in rows} == {1}
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    for shard in range(4):
        mine = sorted((r.slot, r.doc_id or -1) for r in rows if r.shard == shard)
        assert [s for s, _ in mine] == list(range(len(mine))) and [k for _, k in mine] == sorted(k for _, k in mine)
    assert place(df.limit(0), even_tree(4)).count() == 0


def test_a_tree_without_weight_is_refused(spark):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [Shard("a", "a", 0, 0.0)])
