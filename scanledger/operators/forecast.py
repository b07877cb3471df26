"""Models learned from past scans: duration forecasts and change anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.operators.history import scan_durations


def scan_features(index: DataFrame) -> DataFrame:
    """Per scan: entries, files and bytes from its index rows."""
    return index.groupBy("scan_uuid").agg(
        F.count("*").alias("entries"),
        F.count(F.when(F.col("type") == "f", 1)).alias("files"),
        F.coalesce(F.sum(F.when(F.col("type") == "f", F.col("size_bytes"))), F.lit(0)).alias("bytes"),
    )


def scan_duration_forecast(index: DataFrame, history: DataFrame) -> DataFrame:
    """Predicted seconds per scan with entries: the host's seconds-per-entry rate times its entries.

    The rate is learned per host from scans with a non-negative duration
    (total seconds over total entries); hosts without training scans use the
    rate of all hosts.  Predictions never fall as entries grow on one host.
    """
    feats = scan_features(index)
    h = scan_durations(history).select("id", "scan_uuid", "hostname", "duration_seconds")
    rows = h.join(feats, "scan_uuid")
    train = F.col("duration_seconds").isNotNull() & (F.col("duration_seconds") >= 0)
    rows = rows.withColumn("in_training", F.coalesce(train, F.lit(False)))
    t = rows.where("in_training")
    host_rate = t.groupBy("hostname").agg((F.sum("duration_seconds") / F.sum("entries")).alias("rate"))
    all_rate = t.agg((F.sum("duration_seconds") / F.sum("entries")).alias("all_rate"))
    out = rows.join(host_rate, "hostname", "left").crossJoin(all_rate)
    pred = F.greatest(F.lit(0.0), F.coalesce("rate", "all_rate", F.lit(0.0)) * F.col("entries"))
    return out.select("id", "scan_uuid", pred.cast("double").alias("predicted_seconds"), "in_training")


def change_anomaly_scores(changes: DataFrame, history_changes: DataFrame) -> DataFrame:
    """Score changed paths by how rarely their host's directory changes.

    ``changes`` holds the changes to score (``hostname``, ``directory``,
    ``name``, ``change``); ``history_changes`` all past changes with the same
    columns.  score = -ln((changes in the directory + 1) / (changes on the host + 2)),
    plus 1 for a change under a system directory, so rarely touched places
    and system files rank first.
    """
    per_dir = history_changes.groupBy("hostname", "directory").agg(F.count("*").alias("dir_changes"))
    per_host = history_changes.groupBy("hostname").agg(F.count("*").alias("host_changes"))
    scored = changes.join(per_dir, ["hostname", "directory"], "left").join(per_host, "hostname", "left")
    system = F.col("name").rlike("^/(s?bin|etc|usr/s?bin|usr/lib)/")
    score = -F.log((F.coalesce("dir_changes", F.lit(0)) + 1) / (F.coalesce("host_changes", F.lit(0)) + 2))
    return scored.select(
        "hostname", "name", "directory", "change",
        (score + F.when(system, F.lit(1.0)).otherwise(F.lit(0.0))).alias("score"),
    )
