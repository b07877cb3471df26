"""Exact top-k search by inner product over vector-approximation files.

Every vector has an approximation of one byte per component: a cell that holds the component.
Scanning the cells bounds each score from below and above.  A candidate whose upper bound is below
the k-th best lower bound can't be in the result.  The exact vectors of the rest are read in order
of their bounds: first those with the k best, whose scores then rule out most of the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger.llm.common import read, staged
from scanledger.llm.whole_vectors import MOST, WHOLE, matrix, paired_products, whole_numbers

QUERY_BLOCK = 1024
CELL_BLOCK = 1 << 16


def _approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One byte per component: its value divided by the vector's cell width, a power of 2, rounded down."""
    for batch in batches:
        shifts, cells = [], []
        for vector in batch.column(1):
            own = vector.values.to_numpy(zero_copy_only=False) if len(vector) else np.zeros(0)
            shifts.append(max(0, int(np.frexp(np.abs(own).max(initial=0))[1]) - 7))
            cells.append(np.floor(np.ldexp(own, -shifts[-1])).astype(np.int8).tobytes())
        yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "shift": pa.array(shifts, pa.int32()),
                                          "cells": pa.array(cells, pa.binary())})


def _bounds(q: np.ndarray, approx: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the products of queries (rows) with the vectors in these cells (columns) lie between.

    Doubles are exact as long as no sum reaches 2^53; beyond, the bounds are moved apart by more than
    rounding can amount to.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        middle = (q @ approx) * width
        most = np.abs(q).sum(axis=1, keepdims=True) * width * 129
        error = np.where(most < WHOLE, 0.0, most * 2.0**-40)
        lower = middle + np.minimum(q, 0).sum(axis=1, keepdims=True) * (width - 1) - error
        upper = middle + np.maximum(q, 0).sum(axis=1, keepdims=True) * (width - 1) + error
    return (np.clip(np.nan_to_num(x, nan=unknown, posinf=MOST, neginf=-MOST), -MOST, MOST) for x, unknown in ((lower, -MOST), (upper, MOST)))


def _scan(k: int):
    def scan(key: tuple, queries: pa.Table, cells: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "lower": [], "upper": []}
        if queries.num_rows and cells.num_rows:
            ids = cells.column("vec_id").to_numpy()
            approx = np.frombuffer(b"".join(cells.column("cells").to_pylist()), np.int8).reshape(len(ids), -1).astype(float).T
            width = np.ldexp(1.0, cells.column("shift").to_numpy())
            own_ids, own = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))
            for at in range(0, len(own), 32):
                lower, upper = _bounds(own[at : at + 32], approx, width)
                for i, query in enumerate(own_ids[at : at + 32]):
                    others = np.flatnonzero(ids != query)
                    low = lower[i, others]
                    least = np.partition(low, low.size - k)[low.size - k] if low.size > k else -np.inf
                    found = others[upper[i, others] >= least]
                    out["query_id"].append(np.full(found.size, query))
                    for name, values in (("vec_id", ids), ("lower", lower[i]), ("upper", upper[i])):
                        out[name].append(values[found])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "lower": float, "upper": float}
        return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *parts]) for name, parts in out.items()})

    return scan


def _exact_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inner products of ``vector`` and ``query``, which have the same length in each row."""
    for batch in batches:
        sizes = np.array([len(x) for x in batch.column("vector")])
        scores = np.zeros(sizes.size, np.int64)
        for size in np.unique(sizes):
            same = pa.table(batch).filter(sizes == size)
            scores[sizes == size] = paired_products(matrix(same.column("vector")), matrix(same.column("query")))
        yield pa.RecordBatch.from_pydict({"query_id": batch.column("query_id"), "vec_id": batch.column("vec_id"), "score": scores})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors of greatest inner product with each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers as doubles).  A query isn't compared with
    vectors of its own id or of another length; ties go to the smaller id.  Of equal vectors only
    the ``k + 1`` smallest ids can be in any result, so no more are scanned.  Rows that repeat an id
    count once for each distinct vector.  Scores beyond 64 bits count as the nearest 64-bit number.
    Without other vectors a query has no rows, and an empty table gives none.
    """
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = staged(vectors.dropDuplicates().withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = queries.dropDuplicates()
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    cell_blocks = max(1, math.ceil(vectors.count() / CELL_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    asked = dealt(queries.withColumn("dims", F.size("vector")), "q", query_blocks, "c", cell_blocks)
    cells = vectors.mapInArrow(_approximate, "vec_id long, shift int, cells binary").withColumn("dims", F.octet_length("cells"))
    cells = dealt(cells, "c", cell_blocks, "q", query_blocks)
    bounds = staged(asked.groupBy("q", "c", "dims").cogroup(cells.groupBy("q", "c", "dims"))
                    .applyInArrow(_scan(k), "query_id long, vec_id long, lower double, upper double"), "bounds")

    own = Window.partitionBy("query_id")
    order = F.row_number().over(own.orderBy(F.desc("upper"), "vec_id"))
    left = bounds.withColumn("place", order)

    def exact(pairs: DataFrame) -> DataFrame:
        asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        return (pairs.join(vectors, "vec_id").join(asked, "query_id").where(F.size("vector") == F.size("query"))
                .select("query_id", "vec_id", "vector", "query").mapInArrow(_exact_scores, "query_id long, vec_id long, score long"))

    first = staged(exact(left.where(F.col("place") <= k)), "first-read")
    certain = first.groupBy("query_id").agg(F.min("score").alias("least"))
    rest = left.where(F.col("place") > k).join(certain, "query_id").where("upper >= least")
    scored = first.unionByName(exact(rest))
    rank = F.row_number().over(own.orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = whole_numbers(read(spark, folder, "embeddings"), 1024)
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
