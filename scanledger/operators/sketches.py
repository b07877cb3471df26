"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ and quantiles its Greenwald-Khanna
summary.  Heavy hitters use Misra-Gries summaries: each partition keeps at
most ``k`` counters, the summaries are merged by digest and cut back to
``k``, which bounds the undercount of every digest by ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_digests(checksums: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per host: estimated distinct digests over all its scans, and its exact row count."""
    return checksums.groupBy("hostname").agg(
        F.approx_count_distinct("checksum", rsd).alias("distinct_digests"), F.count("*").alias("rows")
    )


def approx_size_quantiles(index: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per host: file count and approximate median, 90th and 99th percentile sizes (repeats counted)."""
    files = index.where(F.col("type") == "f")
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return files.groupBy("hostname").agg(F.count("*").alias("files"), q.alias("q")).select(
        "hostname", "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for b in batches:
            vc = b["checksum"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * k:
                counts = _cut(counts, k)
        if counts is not None and len(counts):
            counts = _cut(counts, k)
            yield pd.DataFrame({"checksum": counts.index.astype(str), "rows": counts.values.astype("int64")})

    return summarize


def _cut(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count and keep what stays positive."""
    if len(counts) <= k:
        return counts
    kth = counts.nlargest(k + 1).iloc[-1]
    out = counts - kth
    return out[out > 0]


def approx_heavy_digests(checksums: DataFrame, share: float = 0.001, k: int = 4000) -> DataFrame:
    """Digests held by more than ``share`` of all checksum rows, with lower-bound counts.

    Every digest above ``share`` of the rows is returned; a returned count is
    never above the true one and at most ``N / (k + 1)`` below it, and no
    digest at or below ``share / 2`` of the rows is returned when
    ``k >= 2 / share``.
    """
    summaries = checksums.select("checksum").mapInPandas(_misra_gries(k), "checksum string, rows bigint")
    merged = summaries.groupBy("checksum").agg(F.sum("rows").alias("rows"))
    # Cut the merged summary back to k counters: subtract its (k+1)-th largest count.
    kth = merged.orderBy(F.desc("rows")).limit(k + 1).agg(
        F.when(F.count("*") > k, F.min("rows")).otherwise(F.lit(0)).alias("kth")
    )
    total = checksums.agg(F.count("*").alias("n"))
    est = merged.crossJoin(kth).crossJoin(total).select(
        "checksum", (F.col("rows") - F.col("kth")).alias("rows"), "n"
    )
    return est.where(F.col("rows") > F.col("n") * (share / 2)).select("checksum", "rows")
