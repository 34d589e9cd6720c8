"""Gap-free surrogate keys 1..N in a stated order.

A global ``row_number()`` moves the whole table into one partition, which only
suits tables whose size is bounded by the business (calendar days, sale types,
regions).  Tables that grow with the data use :func:`with_sequential_ids`:

1. range-partition on the order (plus a tie-breaker, so a group of identical
   keys – repeated rows, a hot product – is split across partitions),
2. sort within partitions and note each row's position,
3. materialise to the checkpoint folder, because range boundaries are
   sampled and must not change between the two passes below (positions
   are stored as columns, so the read-back may split files freely),
4. count rows per partition (one tiny row per partition) and add the running
   total of the earlier partitions to each row's position.

Nothing but the per-partition counts is combined in one place, and those are
bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize, shuffle_partitions

_PID = "__part"
_POS = "__pos"
_TIE = "__tie"


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_sequential_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    num_partitions: int | None = None,
    stored: bool = False,
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..N following ``order`` (strings mean ascending with
    nulls last).  Rows that tie on the whole order are numbered in an
    arbitrary but fixed order.  The numbered rows are materialised in the
    checkpoint folder.

    ``stored`` says that ``df`` comes from stored rows by cheap steps: it is then
    read twice instead of being kept in memory.  ``then`` is costly row-by-row work,
    done once as the placed rows are written; it returns a row for each row and
    passes on the columns it doesn't know."""
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    orders = _order_cols(order) + [F.col(_TIE).asc()]
    # Range partitioning reads its input twice (sample, then shuffle); keep
    # the input so upstream work is done once.
    source = df if stored else df.persist(StorageLevel.MEMORY_AND_DISK)
    placed = (
        source.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *orders)
        .sortWithinPartitions(*orders)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_TIE)
    )
    placed = materialize(then(placed) if then else placed, id_col)
    if not stored:
        source.unpersist()
    sizes = placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__base"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, "__base", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")
    )
    numbered = placed.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.col("__offset") + F.col(_POS) - F.col("__base") + 1).cast("bigint")
    )
    return numbered.drop(_PID, _POS, "__base", "__offset")


def with_ids_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], id_col: str) -> DataFrame:
    """Add ``id_col`` = 1..n within each combination of ``keys`` (nulls are
    equal), following ``order``.

    The whole table is numbered by keys and order, so a key that holds a large
    share of all rows is spread over many tasks; the number at which each key
    begins, one row a key, is then taken off.
    """
    numbered = with_sequential_ids(df, [*(F.col(k).asc_nulls_first() for k in keys), *order], id_col)
    starts = numbered.groupBy(*(F.col(k).alias(f"__key_{k}") for k in keys)).agg((F.min(id_col) - 1).alias("__start"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys))
    placed = numbered.join(starts, same).withColumn(id_col, F.col(id_col) - F.col("__start"))
    return placed.select(*df.columns, id_col)


def with_bounded_ids(df: DataFrame, order: Sequence[Column | str], id_col: str) -> DataFrame:
    """1..N by a global window, for calendar days: a table whose size is
    bounded, so its rows fit in one task."""
    w = Window.orderBy(*_order_cols(order))
    return df.withColumn(id_col, F.row_number().over(w).cast("bigint"))


def first_column(df: DataFrame, id_col: str) -> DataFrame:
    """Move ``id_col`` to the front."""
    return df.select(id_col, *[c for c in df.columns if c != id_col])


def with_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    weight_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over all rows strictly before
    each row in ``order`` (an exclusive prefix sum), without moving the
    table to one partition: rows are range-partitioned as for
    :func:`with_sequential_ids`, summed within each partition, and shifted by
    the totals of the earlier partitions (one row per partition)."""
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    orders = _order_cols(order) + [F.col(_TIE).asc()]
    placed = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *orders)
        .sortWithinPartitions(*orders)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    placed = materialize(placed, out_col)
    within = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("__local", F.coalesce(F.sum(weight_col).over(within), F.lit(0)))
    totals = placed.groupBy(_PID).agg(F.sum(weight_col).alias("__part_total"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, F.coalesce(F.sum("__part_total").over(earlier), F.lit(0)).alias("__part_offset"))
    out = local.join(F.broadcast(offsets), _PID).withColumn(out_col, F.col("__part_offset") + F.col("__local"))
    return out.drop(_PID, _POS, _TIE, "__local", "__part_offset")
