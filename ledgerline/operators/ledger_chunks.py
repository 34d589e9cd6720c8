"""Long product histories, costed in chunks by many tasks.

Whether a sale is accepted depends on the stock that all earlier events left, so
a chunk of a history can only be costed once its starting state is known.  The
states are found without reading the history in one piece:

1. every chunk gets a guessed starting stock (purchases less sales so far),
2. all chunks are tried in parallel from their guess.  Each reports where its
   stock ends, the range of starting stocks for which it would decide every sale
   alike, and how it turns the stock value and unit cost at its start into those
   at its end – a linear map, once the decisions stand,
3. the reports, one row a chunk, are chained from the start of the history.  A
   chunk whose true start lies outside its range is tried again from there.

The first wrong chunk is right after the next pass, and errors rarely reach far:
a stock that is ample decides alike from any start, one that runs out forgets it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ledger_walk import column_values
from ledgerline.session import materialize

CHUNK_EVENTS = 1 << 18
REPORT = (
    "product_code string, __chunk long, guess_q double, guess_costed boolean, end_q double, end_costed boolean, least double, below double,"
    " vv double, vc double, v1 double, cv double, cc double, c1 double"
)
STATE = "product_code string, __chunk long, __init_q double, __init_costed boolean, __init_v double, __init_c double, settled boolean"


def _buckets(size: int) -> list[Column]:
    """Parts of a history that follow its order and hold ``size`` events at most."""
    return [
        F.coalesce(F.unix_date("date"), F.lit(2**31 - 1)).alias("__day"),
        F.col("__prio").alias("__kind"),
        F.floor(F.col("__line") / size).alias("__lines"),
    ]


def with_chunks(events: DataFrame, long_products: DataFrame, size: int = CHUNK_EVENTS) -> DataFrame:
    """Add ``__chunk``, from 0 in the order of each product's history, and
    ``__init_seq``, the number of its events in earlier chunks.  Products that
    are not in ``long_products`` have a single chunk."""
    keys = ["product_code", "__day", "__kind", "__lines"]
    placed = events.withColumns({name: column for name, column in zip(keys[1:], _buckets(size), strict=True)})
    counts = placed.join(long_products.select("product_code"), "product_code", "left_semi").groupBy(*keys).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("product_code").orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("__chunk", F.floor(F.col("before") / size))
    first = F.min("before").over(Window.partitionBy("product_code", "__chunk"))
    chunks = materialize(before.select(*keys, "__chunk", first.alias("__init_seq")), "history-chunks")
    return placed.join(chunks, keys, "left").fillna(0, ["__chunk", "__init_seq"]).drop(*keys[1:])


def _try_chunks(parts: Iterator[pa.RecordBatch], tolerance: float) -> Iterator[pa.RecordBatch]:
    """One report for each chunk; rows come sorted by product, chunk and order."""
    names = [field.split()[0] for field in REPORT.split(", ")]
    key, done = None, []
    for part in parts:
        columns = [column_values(part.column(c)) for c in ("product_code", "__chunk", "__is_purchase", "__q", "__value", "__counts", "__init_q", "__init_costed")]
        for code, chunk, bought, q, value, counts, start_q, start_costed in zip(*columns, strict=True):
            if (code, chunk) != key:
                if key:
                    done.append((*key, *guess, stock, costed, guess[0] - room, guess[0] + gap, vv, vc, v1, cv, cc, c1))
                key, guess, stock, costed, room, gap = (code, chunk), (start_q, start_costed), start_q, start_costed, math.inf, math.inf
                vv, vc, v1, cv, cc, c1 = 1.0, 0.0, 0.0, 0.0, 1.0, 0.0
            if not counts:
                continue
            if bought:
                stock, v1 = stock + q, v1 + value
                costed = stock > 0
                if costed:
                    room = min(room, stock)
                    cv, cc, c1 = vv / stock, vc / stock, v1 / stock
                else:
                    gap = min(gap, -stock)
            elif q > stock + tolerance:
                gap = min(gap, q - stock - tolerance)
            elif costed:
                room = min(room, stock + tolerance - q)
                stock, vv, vc, v1 = stock - q, vv - q * cv, vc - q * cc, v1 - q * c1
        if len(done) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
            done = []
    if key:
        done.append((*key, *guess, stock, costed, guess[0] - room, guess[0] + gap, vv, vc, v1, cv, cc, c1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)


def _chain(reports: pd.DataFrame) -> pd.DataFrame:
    """The state at the start of each chunk of one product, as far as the reports tell."""
    stock, costed, value, cost, rows = 0.0, False, 0.0, 0.0, []
    for r in reports.sort_values("__chunk").itertuples(index=False):
        code, chunk, guess, guess_costed, end, end_costed, least, below, vv, vc, v1, cv, cc, c1 = r
        close = abs(stock - guess) <= 1e-9 * max(1.0, abs(stock))
        settled = close and costed == guess_costed
        rows.append((code, chunk, guess if settled else stock, costed, value, cost if costed else None, settled))
        known = costed == guess_costed and least <= stock < below
        stock = end if settled or not known else stock + end - guess
        value, cost, costed = vv * value + vc * cost + v1, cv * value + cc * cost + c1, end_costed
    return pd.DataFrame(rows, columns=[field.split()[0] for field in STATE.split(", ")])


def starting_states(events: DataFrame, tolerance: float) -> DataFrame:
    """Stock, stock value and unit cost at the start of every chunk.

    ``events`` are those of long histories with ``__chunk`` and the columns of the
    walk; events that fail the checks of their own line change no state."""
    keys = ["product_code", "__chunk"]
    counts = F.col("__pre_error").isNull().alias("__counts")
    events = materialize(events.select(*keys, "__nodate", "date", "__prio", "__line", "__is_purchase", "__q", "__value", counts), "long-histories")
    earlier = Window.partitionBy("product_code").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    bought = F.col("__is_purchase") & F.col("__counts")
    moved = F.when(bought, F.col("__q")).when(F.col("__counts"), -F.col("__q")).otherwise(0.0)
    flow = events.groupBy(*keys).agg(F.sum(moved).alias("net"), F.max(bought).alias("bought"))
    starts = flow.select(
        *keys, F.greatest(F.lit(0.0), F.coalesce(F.sum("net").over(earlier), F.lit(0.0))).alias("__init_q"),
        F.coalesce(F.max("bought").over(earlier), F.lit(False)).alias("__init_costed"),
    )
    reports = None
    while True:
        tried = events.join(starts.select(*keys, "__init_q", "__init_costed"), keys).repartition(*keys)
        tried = tried.sortWithinPartitions(*keys, "__nodate", "date", "__prio", "__line")
        fresh = tried.mapInArrow(lambda parts: _try_chunks(parts, tolerance), REPORT)
        if reports is not None:
            fresh = reports.join(starts, keys, "left_anti").unionByName(fresh)
        reports = materialize(fresh, "chunk-reports")
        states = materialize(reports.groupBy("product_code").applyInPandas(_chain, STATE), "chunk-states")
        starts = states.where("NOT settled")
        if starts.isEmpty():
            return states.select(*keys, "__init_q", "__init_v", "__init_c")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
