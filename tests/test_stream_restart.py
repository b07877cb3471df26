"""Streams stopped and restarted on the same output neither lose nor repeat rows."""

from pyspark.sql import functions as F

from scanledger.operators import lookups
from scanledger.plans import stream_jobs
from scanledger.sources.tables import Tables


def land_parts(df, key, landing, parts, start):
    """Write rows whose hash bucket is in ``start`` .. ``start + parts`` as new landed files."""
    b = F.pmod(F.xxhash64(key), F.lit(4))
    for k in range(start, start + parts):
        df.where(b == k).coalesce(1).write.mode("append").parquet(landing)


def test_alerts_resume_without_repeats(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    t = Tables(spark, src)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_parts(t.fs_checksum, "name", landing, 2, 0)
    stream_jobs.stream_watchlist_alerts(spark, landing, src, out)
    land_parts(t.fs_checksum, "name", landing, 2, 2)
    # The first bucket lands a second time: its rows arrive again in a later batch.
    land_parts(t.fs_checksum, "name", landing, 1, 0)
    got = stream_jobs.stream_watchlist_alerts(spark, landing, src, out)
    expect = lookups.find_by_checksum(t.fs_checksum, t.digest_watchlist)
    assert got.count() == expect.count()
    assert got.exceptAll(expect.select(*got.columns)).count() == 0
