"""Hand-written cases for single operators, and a property of the diff."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanledger.functions.paths import glob_to_like
from scanledger.operators import diffs, entries, history
from scanledger.plans import reports
from scanledger.schemas import FS_CHECKSUM, FS_SCAN_HISTORY


def checksums(spark, rows):
    return spark.createDataFrame([("h", s, "md5", d, n) for s, n, d in rows], FS_CHECKSUM)


def pair(spark, prev, cur):
    return spark.createDataFrame([(prev, cur)], "previous_scan_uuid string, scan_uuid string")


def names(df):
    return sorted(r.name for r in df.collect())


CASE = [("s1", "/r/same", "A"), ("s2", "/r/same", "A"), ("s1", "/r/edit", "B"), ("s2", "/r/edit", "C"),
        ("s1", "/r/gone", "D"), ("s2", "/r/new", "E"), ("s1", "/r/from", "F"), ("s2", "/r/to", "F")]


def test_diff_of_two_scans(spark):
    cs = checksums(spark, CASE)
    assert names(diffs.changed_names(cs, pair(spark, "s1", "s2"), [])) == sorted(
        ["/r/edit", "/r/gone", "/r/new", "/r/from", "/r/to"])


def test_first_scan_is_its_own_baseline(spark):
    cs = checksums(spark, CASE)
    assert names(diffs.changed_names(cs, pair(spark, "s1", "s1"), [])) == sorted(
        ["/r/same", "/r/edit", "/r/gone", "/r/from"])


def test_repeated_row_hides_its_path(spark):
    cs = checksums(spark, CASE + [("s2", "/r/new", "E")])
    assert "/r/new" not in names(diffs.changed_names(cs, pair(spark, "s1", "s2"), []))


def test_detail_kinds(spark):
    cs = checksums(spark, CASE)
    got = {r.name: r.change for r in diffs.changed_detail(cs, pair(spark, "s1", "s2"), []).collect()}
    assert got == {"/r/edit": "modified", "/r/gone": "removed", "/r/new": "added", "/r/from": "removed",
                   "/r/to": "added"}
    mv = diffs.moves(cs, pair(spark, "s1", "s2"), []).collect()
    assert [(r.old_name, r.new_name) for r in mv] == [("/r/from", "/r/to")]


paths = st.sets(st.sampled_from([f"/p{i}" for i in range(12)]), max_size=12)


@settings(max_examples=15, deadline=None)
@given(a=st.dictionaries(st.sampled_from([f"/p{i}" for i in range(12)]), st.sampled_from("xyz")),
       b=st.dictionaries(st.sampled_from([f"/p{i}" for i in range(12)]), st.sampled_from("xyz")))
def test_diff_is_symmetric_difference(spark, a, b):
    rows = [("s1", n, d) for n, d in a.items()] + [("s2", n, d) for n, d in b.items()]
    if not rows:
        return
    cs = checksums(spark, rows)
    expect = sorted({n for n, d in set(a.items()) ^ set(b.items())})
    assert names(diffs.changed_names(cs, pair(spark, "s1", "s2"), [])) == expect
    assert names(diffs.changed_names(cs, pair(spark, "s2", "s1"), [])) == expect


def test_exclusion_globs(spark):
    df = spark.createDataFrame([(n,) for n in ["/dev/null", "/proc/1/fd/0", "/swap", "/dev", "/devices/x",
                                               "/swapfile", "/swap/x", "/scan/proc/1"]], "name string")
    kept = names(entries.exclude_paths(df, ["/dev/*", "/proc/*", "/swap"]))
    assert kept == sorted(["/dev", "/devices/x", "/swapfile", "/swap/x", "/scan/proc/1"])
    assert glob_to_like("*/100%_done/*") == "%/100\\%\\_done/%"


def test_durations_truncate_toward_zero(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, "a", t0, t0 - dt.timedelta(seconds=119), "1", "h"), (2, "b", t0, None, "1", "h"),
            (3, "c", t0, t0 + dt.timedelta(seconds=90061), "1", "h")]
    h = history.scan_durations(spark.createDataFrame(rows, FS_SCAN_HISTORY))
    got = {r.id: (r.duration_seconds, r.duration_minutes, r.duration_hours) for r in h.collect()}
    assert got == {1: (-119, -1, 0), 2: (None, None, None), 3: (90061, 1501, 25)}


def test_global_previous_crosses_blocks(spark):
    rows = [(i, f"s{i}", dt.datetime(2024, 1, 1), None, "1", f"h{i % 3}") for i in range(1, 9000, 7)]
    h = spark.createDataFrame(rows, FS_SCAN_HISTORY)
    got = {r.id: r.previous_scan_uuid for r in history.previous_scan(h).collect()}
    ids = [r[0] for r in rows]
    assert got == {i: f"s{ids[k - 1]}" if k else f"s{i}" for k, i in enumerate(ids)}


def test_mode_attributes_round_trip(spark, data_dir):
    m = reports.mode_attributes(spark, f"{data_dir}/odd")
    ix = reports.regular_files(spark, f"{data_dir}/odd")
    assert m.count() >= ix.count()
    src = spark.read.parquet(f"{data_dir}/odd/fs_index.parquet").select(
        "scan_uuid", "name", F.col("permissions_num").alias("p0"), F.col("type").alias("t0"))
    j = m.where(F.col("mode").isNotNull()).join(src, ["scan_uuid", "name"])
    assert j.where("permissions_num <> p0 OR type <> t0").join(
        j.groupBy("scan_uuid", "name").count().where("count = 1"), ["scan_uuid", "name"]).count() == 0
