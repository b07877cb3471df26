"""Scan history: which scan is newest, which one is a scan's baseline, how long scans took.

The history holds one row per registered scan and its ``id`` (registration
order) is the only ordering of scans.  It is small next to the entry tables
but grows with hosts, so nothing here funnels all of it through one task or
the driver: per-host windows are partitioned by host, and the one ordering
across hosts uses a two-level lag (see :func:`global_previous`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions.times import duration_seconds
from scanledger.session import checkpointed

# Rows of one history block for the two-level lag over all scans.
_BLOCK = 4096


def newest_scan(history: DataFrame) -> DataFrame:
    """One row: ``scan_uuid`` and ``id`` of the history row with the highest id."""
    return history.agg(F.max_by("scan_uuid", "id").alias("scan_uuid"), F.max("id").alias("id"))


def latest_per_host(history: DataFrame) -> DataFrame:
    """Per hostname, its history row with the highest id.

    The filter on the rank is what lets Spark prune the partitions of a table joined with the result.
    """
    rank = F.row_number().over(Window.partitionBy("hostname").orderBy(F.desc("id")))
    return history.withColumn("rank", rank).where("rank = 1").select(
        "hostname", "id", "scan_uuid", "scan_time_start", "scan_time_finish"
    )


def consecutive_pairs(history: DataFrame) -> DataFrame:
    """Every history row with a same-host predecessor: ``(hostname, id, previous_scan_uuid, scan_uuid)``.

    The predecessor is the same host's row with the next-lower id.
    """
    w = Window.partitionBy("hostname").orderBy("id")
    return (
        history.select(
            "hostname", "id", "scan_uuid", F.lag("scan_uuid").over(w).alias("previous_scan_uuid")
        )
        .where(F.col("previous_scan_uuid").isNotNull())
        .select("hostname", "id", "previous_scan_uuid", "scan_uuid")
    )


def last_two_per_host(history: DataFrame, include_single: bool = True) -> DataFrame:
    """Per host, its newest scan and the one registered just before it.

    A host with a single scan is paired with itself when ``include_single``
    holds, and left out otherwise.
    """
    w = Window.partitionBy("hostname").orderBy(F.desc("id"))
    ranked = history.select("hostname", "id", "scan_uuid", F.row_number().over(w).alias("rk")).where(
        "rk <= 2"
    )
    pairs = ranked.groupBy("hostname").agg(
        F.max_by("scan_uuid", "id").alias("scan_uuid"),
        F.max("id").alias("id"),
        F.min_by("scan_uuid", "id").alias("previous_scan_uuid"),
        F.count("*").alias("n"),
    )
    if not include_single:
        pairs = pairs.where("n = 2")
    return pairs.select("hostname", "id", "previous_scan_uuid", "scan_uuid")


def global_previous(history: DataFrame) -> DataFrame:
    """For each history row, the ``scan_uuid`` of the row with the greatest lower id (any host).

    A window ordered over the whole table would move every row into one
    task.  Instead rows are cut into blocks of consecutive ids: the lag runs
    inside each block, and the first row of a block takes the last row of the
    nearest earlier block, found from one row per block.
    """
    h = history.select("id", "scan_uuid").withColumn("blk", F.floor(F.col("id") / _BLOCK))
    inner = h.withColumn(
        "prev_in_block", F.lag("scan_uuid").over(Window.partitionBy("blk").orderBy("id"))
    )
    tails = h.groupBy("blk").agg(F.max_by("scan_uuid", "id").alias("tail"))
    carry = tails.select(
        "blk", F.lag("tail").over(Window.orderBy("blk")).alias("prev_block_tail")
    )
    return inner.join(carry, "blk").select(
        "id", "scan_uuid", F.coalesce("prev_in_block", "prev_block_tail").alias("previous_scan_uuid")
    )


def previous_scan(history: DataFrame) -> DataFrame:
    """Baseline of every scan: the row registered just before it, on any host and on the same host.

    A scan without an earlier one is its own baseline.
    """
    same_host = Window.partitionBy("hostname").orderBy("id")
    local = history.select(
        "id",
        "scan_uuid",
        "hostname",
        F.coalesce(F.lag("scan_uuid").over(same_host), F.col("scan_uuid")).alias(
            "previous_scan_uuid_same_host"
        ),
    )
    anyhost = global_previous(history).select("id", "previous_scan_uuid")
    return local.join(anyhost, "id").select(
        "id",
        "scan_uuid",
        "hostname",
        F.coalesce("previous_scan_uuid", "scan_uuid").alias("previous_scan_uuid"),
        "previous_scan_uuid_same_host",
    )


def numbered_in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with a ``number`` from 1 in the given order, without sorting all of them in one task."""
    placed = checkpointed(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)  # the partition, above the row's place in it
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")  # one row per partition
    return placed.withColumn("part", part).join(counts.select("part", before.alias("before")), "part").withColumn(
        "number", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "place", "before")


def newest_pair(history: DataFrame) -> DataFrame:
    """One row: the newest scan and the one registered just before it (any host)."""
    top2 = history.orderBy(F.desc("id")).limit(2)
    return top2.agg(
        F.max_by("scan_uuid", "id").alias("scan_uuid"),
        F.min_by("scan_uuid", "id").alias("previous_scan_uuid"),
    )


def scan_durations(history: DataFrame) -> DataFrame:
    """History with whole ``duration_seconds``, ``duration_minutes`` and ``duration_hours``.

    Exact integer arithmetic: minutes and hours truncate toward zero, so
    -119 s gives -1 minute and 0 hours.  A NULL time gives NULL in all three.
    """
    secs = duration_seconds(F.col("scan_time_start"), F.col("scan_time_finish"))
    return history.withColumn("duration_seconds", secs).select(
        "*",
        F.expr("duration_seconds div 60").alias("duration_minutes"),
        F.expr("duration_seconds div 3600").alias("duration_hours"),
    )


def history_anomalies(history: DataFrame, long_seconds: int = 86400) -> DataFrame:
    """One row per suspect history row and issue.

    Issues: ``no_finish``, ``finish_before_start``, ``over_a_day`` and
    ``late_registration`` (an earlier-registered row of the same host started later).
    """
    w = Window.partitionBy("hostname").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    secs = duration_seconds(F.col("scan_time_start"), F.col("scan_time_finish"))
    flagged = history.select(
        "id",
        "scan_uuid",
        "hostname",
        F.array(
            F.when(F.col("scan_time_finish").isNull(), F.lit("no_finish")),
            F.when(F.col("scan_time_finish") < F.col("scan_time_start"), F.lit("finish_before_start")),
            F.when(secs > long_seconds, F.lit("over_a_day")),
            F.when(
                F.max("scan_time_start").over(w) > F.col("scan_time_start"), F.lit("late_registration")
            ),
        ).alias("issues"),
    )
    return flagged.select("id", "scan_uuid", "hostname", F.explode("issues").alias("issue")).where(
        F.col("issue").isNotNull()
    )


def scan_gaps(history: DataFrame, min_gap_seconds: int = 7 * 86400) -> DataFrame:
    """Consecutive scans of a host (by start time, ties by id) that started too far apart."""
    w = Window.partitionBy("hostname").orderBy("scan_time_start", "id")
    h = history.where(F.col("scan_time_start").isNotNull())
    return (
        h.select(
            "hostname",
            F.lag("scan_uuid").over(w).alias("previous_scan_uuid"),
            "scan_uuid",
            F.lag("scan_time_start").over(w).alias("previous_start"),
            "scan_time_start",
        )
        .where(F.col("previous_scan_uuid").isNotNull())
        .withColumn("gap_seconds", duration_seconds(F.col("previous_start"), F.col("scan_time_start")))
        .where(F.col("gap_seconds") > min_gap_seconds)
    )
