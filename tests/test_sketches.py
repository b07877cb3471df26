"""Approximate queries and models held to their error bounds and laws."""

from pyspark.sql import functions as F

from scanledger.plans import reports
from scanledger.sources.tables import Tables


def test_distinct_digests_within_bounds(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = {r.hostname: r for r in reports.approx_distinct_digests(spark, src).collect()}
    exact = Tables(spark, src).fs_checksum.groupBy("hostname").agg(
        F.count_distinct("checksum").alias("d"), F.count("*").alias("n")).collect()
    for r in exact:
        assert abs(got[r.hostname].distinct_digests - r.d) <= 0.05 * r.d
        assert got[r.hostname].rows == r.n


def test_heavy_digests_bounds(spark, data_dir):
    src = f"{data_dir}/odd"
    cs = Tables(spark, src).fs_checksum
    n = cs.count()
    true = {r.checksum: r["count"] for r in cs.groupBy("checksum").count().collect()}
    got = {r.checksum: r.rows for r in reports.approx_heavy_digests(spark, src).collect()}
    for d, c in true.items():
        if c > 0.001 * n:
            assert d in got
    for d, est in got.items():
        assert est <= true[d] and est >= true[d] - 0.0005 * n and true[d] > 0.0005 * n


def test_size_quantiles_rank_bounds(spark, data_dir):
    import math

    src = f"{data_dir}/sf0.01"
    t = Tables(spark, src)
    got = reports.approx_size_quantiles(spark, src).collect()
    latest = t.fs_scan_history.groupBy("hostname").agg(F.max_by("scan_uuid", "id").alias("scan_uuid"))
    files = t.fs_index.where("type = 'f'").join(latest.select("scan_uuid"), "scan_uuid")
    for r in got:
        sizes = sorted(x.size_bytes for x in files.where(F.col("hostname") == r.hostname).collect())
        n = len(sizes)
        assert r.files == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_duration_forecast_beats_the_median(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    pred = reports.scan_duration_forecast(spark, src)
    h = reports.scan_history_extended(spark, src).select("id", "duration_seconds")
    rows = pred.join(h, "id").where("in_training").collect()
    durations = sorted(r.duration_seconds for r in rows)
    med = durations[len(durations) // 2]
    mae = sum(abs(r.predicted_seconds - r.duration_seconds) for r in rows) / len(rows)
    base = sum(abs(med - r.duration_seconds) for r in rows) / len(rows)
    assert mae < base
    assert all(r.predicted_seconds >= 0 for r in pred.collect())
