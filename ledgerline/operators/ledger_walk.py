"""The sequential part of the inventory ledger, run inside Spark tasks.

Spark sorts each product's events into one partition; :func:`ledger_walk`
receives that partition as Arrow batches and carries the running state.
Workers receive this module by value, so they need not have the package
installed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

WALK_OUTPUT = [
    ("event_sequence", pa.int64()),
    ("stock_qty_before", pa.float64()),
    ("stock_qty_after", pa.float64()),
    ("stock_value_before", pa.float64()),
    ("stock_value_after", pa.float64()),
    ("ppm_unit_cost_before", pa.float64()),
    ("ppm_unit_cost_after", pa.float64()),
    ("cost_of_goods_sold", pa.float64()),
    ("__state_error", pa.string()),
    ("valid_for_margin", pa.bool_()),
]


def _nan_to_null(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.float64(), mask=np.isnan(values))


def column_values(column: pa.Array) -> list:
    """Python values of a column; by way of numpy this is several times faster
    than ``to_pylist``.  A missing number comes out as NaN."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _optional(batch, name: str, fill: float) -> np.ndarray | None:
    if name not in batch.schema.names:
        return None
    col = batch.column(name).cast(pa.float64()).fill_null(fill)
    return np.asarray(col.to_numpy(zero_copy_only=False), dtype=float)


def ledger_walk(batches, tolerance: float):
    """Walk sorted events, carrying (stock qty, stock value, unit cost) per
    product code across Arrow batches.  Rows already rejected by a line-level
    check leave the state unchanged.

    A product starts from nothing (0, 0, no cost) unless the rows carry a
    starting state (``__init_q``, ``__init_v``, ``__init_c``, ``__init_seq``):
    an incremental refresh resumes a product's history after its last
    unchanged event, and each chunk of a long history (``__chunk``) has its own."""
    current = None
    qty_on_hand = value_on_hand = 0.0
    unit_cost = math.nan
    seq = 0
    for batch in batches:
        n = batch.num_rows
        # plain Python lists: element access on them is far cheaper than on
        # numpy arrays inside a per-event loop
        codes = column_values(batch.column("product_code"))
        if "__chunk" in batch.schema.names:
            codes = list(zip(codes, column_values(batch.column("__chunk")), strict=True))
        is_purchase = column_values(batch.column("__is_purchase"))
        q = column_values(batch.column("__q"))
        value = column_values(batch.column("__value"))
        pre_error = column_values(batch.column("__pre_error").is_valid())
        init_q = _optional(batch, "__init_q", 0.0)
        init_v = _optional(batch, "__init_v", 0.0)
        init_c = _optional(batch, "__init_c", math.nan)
        init_seq = _optional(batch, "__init_seq", 0.0)
        out_seq = [0] * n
        qb = [0.0] * n
        qa = [0.0] * n
        vb = [0.0] * n
        va = [0.0] * n
        cb = [math.nan] * n
        ca = [math.nan] * n
        cogs = [math.nan] * n
        valid = [False] * n
        state_err: list[str | None] = [None] * n
        for i in range(n):
            code = codes[i]
            if code != current:
                current = code
                if init_q is None:
                    qty_on_hand = value_on_hand = 0.0
                    unit_cost = math.nan
                    seq = 0
                else:
                    qty_on_hand, value_on_hand, unit_cost = float(init_q[i]), float(init_v[i]), float(init_c[i])
                    seq = int(init_seq[i])
            seq += 1
            out_seq[i] = seq
            qb[i] = qty_on_hand
            vb[i] = value_on_hand
            cb[i] = unit_cost
            if not pre_error[i]:
                qi = q[i]
                if is_purchase[i]:
                    qty_on_hand = qty_on_hand + qi
                    value_on_hand = value_on_hand + value[i]
                    unit_cost = value_on_hand / qty_on_hand if qty_on_hand > 0 else math.nan
                elif qi > qty_on_hand + tolerance:
                    state_err[i] = "INSUFFICIENT_STOCK"
                elif unit_cost != unit_cost:
                    state_err[i] = "MISSING_PMP"
                else:
                    cost = qi * unit_cost
                    cogs[i] = cost
                    qty_on_hand = qty_on_hand - qi
                    value_on_hand = value_on_hand - cost
                    valid[i] = True
            qa[i] = qty_on_hand
            va[i] = value_on_hand
            ca[i] = unit_cost
        cb, ca, cogs = np.array(cb), np.array(ca), np.array(cogs)
        arrays = [
            pa.array(out_seq, type=pa.int64()),
            pa.array(qb, type=pa.float64()),
            pa.array(qa, type=pa.float64()),
            pa.array(vb, type=pa.float64()),
            pa.array(va, type=pa.float64()),
            _nan_to_null(cb),
            _nan_to_null(ca),
            _nan_to_null(cogs),
            pa.array(state_err, type=pa.string()),
            pa.array(valid, type=pa.bool_()),
        ]
        names = batch.schema.names + [name for name, _ in WALK_OUTPUT]
        yield pa.RecordBatch.from_arrays(batch.columns + arrays, names=names)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
