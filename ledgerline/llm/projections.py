"""Hashing for Euclidean distance: quantised random projections.

A projection on a Gaussian direction keeps close vectors close (Gaussian
variables are 2-stable), so cutting it into steps of equal width puts close
vectors into the same step more often than distant ones.  Several steps
together name a bucket; several tables of buckets make up for near misses.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import mix

DISTANCES = np.arange(1, 57) / 40  # between unit vectors up to a right angle
NORMAL = np.vectorize(lambda x: (1 + math.erf(x / math.sqrt(2))) / 2, otypes=[float])


class Tables:
    def __init__(self, size: int, tables: int, directions: int, width: float, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        self.tables, self.directions = tables, directions
        self.axes = random.normal(size=(size, tables * directions)) / width
        self.offsets = random.random(tables * directions)
        self.width = width

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors fall, in steps: (vectors, tables, directions)."""
        return (vectors @ self.axes + self.offsets).reshape(len(vectors), self.tables, self.directions)

    def codes(self, steps: np.ndarray) -> np.ndarray:
        """One number for each bucket (the last axis), different in every table."""
        code = np.broadcast_to(np.arange(1, self.tables + 1, dtype=np.uint64)[: steps.shape[-2], None][:, 0], steps.shape[:-1])
        for i in range(self.directions):
            code = mix(code * np.uint64(31) + steps[..., i].astype(np.int64).view(np.uint64))
        return code.view(np.int64)

    def probes(self, place: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` buckets of one table likeliest to hold neighbours, as steps.

        Moving to a neighbouring step costs the squared distance to its border;
        sets of moves come in order of total cost from a heap that grows each
        set by its next move or swaps its last move for the next.
        """
        home = np.floor(place)
        inside = place - home
        costs = np.concatenate((inside**2, (1 - inside) ** 2))
        order = np.argsort(costs)
        cost, axis = costs[order].tolist(), (order % self.directions).tolist()
        move = np.where(order < self.directions, -1, 1).tolist()
        found, heap = [home], [(cost[0], (0,))]
        while heap and len(found) < count:
            total, chosen = heappop(heap)
            if len({axis[i] for i in chosen}) == len(chosen):
                steps = home.copy()
                for i in chosen:
                    steps[axis[i]] += move[i]
                found.append(steps)
            last = chosen[-1] + 1
            if last < len(cost):
                heappush(heap, (total + cost[last], (*chosen, last)))
                heappush(heap, (total - cost[last - 1] + cost[last], (*chosen[:-1], last)))
        return np.array(found)

    def reach(self, place: np.ndarray, steps: np.ndarray, recall: float) -> float:
        """The largest distance at which a vector is found with a chance of ``recall``.

        ``steps`` are the buckets visited: (tables, probes, directions).  Seen from
        the query, a vector at distance d falls a normal variable with deviation
        d / width away in every direction, so the chance that it lies in a bucket
        is a product, that of a table a sum, and tables are independent.
        """
        moves = (steps - np.floor(place)[:, None, :]).astype(np.int64) + 1  # 0, 1 or 2: the step before, its own, the next
        table, direction = np.arange(self.tables)[:, None, None], np.arange(self.directions)
        borders = (np.floor(place) - place)[..., None] + np.arange(-1, 3)
        best = 0.0
        for distance in DISTANCES:
            below = NORMAL(borders * (self.width / distance))
            missed = 1 - np.diff(below)[table, direction, moves].prod(axis=2).sum(axis=1)
            if missed.clip(0).prod() > 1 - recall:
                break
            best = distance
        return best


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def length_of(df: DataFrame, vector: str) -> int:
    """The one length that all vectors must have; 0 without vectors."""
    found = df.agg(F.min(F.size(vector)).alias("least"), F.max(F.size(vector)).alias("most")).first()
    if found["least"] != found["most"]:
        raise ValueError(f"vectors of {found['least']} to {found['most']} components cannot be compared")
    return found["most"] or 0


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)
