"""Store writes: retries change nothing, refused scans stay out, history is written last."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from scanledger import commits, files, schemas
from scanledger.plans import store_jobs
from scanledger.session import fresh_folder
from scanledger.sinks import store
from scanledger.sources.tables import Tables, read_table


def counts(spark, path):
    return {t: read_table(spark, path, t).count() for t in ("fs_index", "fs_checksum")}


def test_store_snapshot_refuses_repeated_paths_and_is_idempotent(spark, data_dir):
    src = f"{data_dir}/odd"
    t = Tables(spark, src)
    out = fresh_folder(spark, "t-snap")
    rep = store.store_snapshot(spark, out, t.fs_index, t.fs_checksum)
    refused = {r.scan_uuid for r in rep.where("status = 'refused'").collect()}
    dup = t.fs_index.groupBy("scan_uuid", "name").count().where("count > 1").select("scan_uuid")
    assert {r.scan_uuid for r in dup.collect()} <= refused
    first = counts(spark, out)
    store.store_snapshot(spark, out, t.fs_index, t.fs_checksum)
    assert counts(spark, out) == first
    stored = read_table(spark, out, "fs_index").select("scan_uuid").distinct().collect()
    assert not ({r.scan_uuid for r in stored} & refused)


def test_compact_removes_exact_repeats_and_rerun_changes_nothing(spark, data_dir):
    src = f"{data_dir}/odd"
    out = fresh_folder(spark, "t-compact")
    store.import_tables(spark, src, out, store.SCAN_TABLES)
    rep = store.compact_store(spark, out).collect()
    t = Tables(spark, src)
    assert sum(r.index_after for r in rep) == t.fs_index.distinct().count()
    assert sum(r.index_before for r in rep) == t.fs_index.count()
    assert read_table(spark, out, "fs_index").count() == t.fs_index.distinct().count()
    again = store.compact_store(spark, out).collect()
    assert all(r.index_before == r.index_after for r in again)


def test_prune_keeps_newest_scans_per_host(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    plan = store_jobs.prune_old_scans(spark, src, keep=2)
    h = Tables(spark, src).fs_scan_history
    kept = plan.where("action = 'keep'")
    assert kept.count() == sum(min(2, r["count"]) for r in h.groupBy("hostname").count().collect())


def test_upsert_accounts_highest_id_wins_and_is_idempotent(spark, data_dir):
    src = f"{data_dir}/odd"
    out = fresh_folder(spark, "t-acc")
    acc = Tables(spark, src).host_accounts
    first = sorted(tuple(r) for r in store.upsert_host_accounts(spark, out, acc).collect())
    again = sorted(tuple(r) for r in store.upsert_host_accounts(spark, out, acc).collect())
    assert first == again
    expect = acc.groupBy("hostname", "kind", "numeric_id").agg(F.max("account_id").alias("a")).count()
    assert len(first) == expect


def test_hash_pending_scan_matches_md5_and_skips_unreadable(spark, data_dir):
    import hashlib

    src = f"{data_dir}/sf0.01"
    rows = store_jobs.hash_pending_scan(spark, src).collect()
    contents = Tables(spark, src).file_contents.collect()
    expect = sorted((c.scan_uuid, c.name, hashlib.md5(bytes(c.content)).hexdigest()) for c in contents
                    if c.content is not None)
    assert sorted((r.scan_uuid, r.name, r.checksum) for r in rows) == expect


def snapshot(spark, scan, names, host="h.example"):
    """Made-up entries of one scan."""
    rows = [(host, scan, name, len(name), "f") for name in names]
    return spark.createDataFrame(rows, "hostname string, scan_uuid string, name string, size_bytes long, type string").select(
        *[F.col(f.name) if f.name in ("hostname", "scan_uuid", "name", "size_bytes", "type") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in schemas.FS_INDEX])


def names_in(spark, path, scan):
    return sorted(r.name for r in read_table(spark, path, "fs_index").where(F.col("scan_uuid") == scan).collect())


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["before the commit", "while committing"])
def test_a_stop_at_any_step_leaves_every_scan_readable(spark, monkeypatch, step):
    out = fresh_folder(spark, "t-stop")
    store.write_scans(snapshot(spark, "one", ["/a", "/a", "/b"]).unionByName(snapshot(spark, "two", ["/c"])), out, "fs_index")
    store.write_tables(out, {"fs_checksum": spark.createDataFrame([], schemas.FS_CHECKSUM)})
    before = {scan: names_in(spark, out, scan) for scan in ("one", "two")}

    def stop(*args, **kwargs):
        raise Stopped

    for job in (lambda: store.compact_store(spark, out), lambda: store.write_scans(snapshot(spark, "two", ["/d"]), out, "fs_index")):
        with monkeypatch.context() as patched:
            patched.setattr(*((store, "commit") if step == "before the commit" else (files, "move")), stop)
            with pytest.raises(Stopped):
                job()
        assert {scan: names_in(spark, out, scan) for scan in ("one", "two")} == before
    assert [(r.index_before, r.index_after) for r in store.compact_store(spark, out).orderBy("scan_uuid").collect()] == [(3, 2), (1, 1)]
    store.write_scans(snapshot(spark, "two", ["/d"]), out, "fs_index")
    assert names_in(spark, out, "one") == ["/a", "/b"] and names_in(spark, out, "two") == ["/d"]
    assert commits.superseded(spark, out, "fs_index").count() >= 2


def test_a_first_write_that_stopped_can_be_repeated(spark, monkeypatch):
    out = fresh_folder(spark, "t-first")
    with monkeypatch.context() as patched:
        patched.setattr(files, "move", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.write_scans(snapshot(spark, "one", ["/a"]), out, "fs_index")
    store.write_scans(snapshot(spark, "one", ["/a"]), out, "fs_index")
    assert names_in(spark, out, "one") == ["/a"]


def scans(spark, *rows):
    return spark.createDataFrame([(scan, "h.example", dt.datetime(2024, 1, day), None, "1") for scan, day in rows],
                                 "scan_uuid string, hostname string, scan_time_start timestamp_ntz, scan_time_finish timestamp_ntz, version string")


def test_ids_follow_start_times_and_two_writers_get_different_ones(spark, monkeypatch):
    out, move = fresh_folder(spark, "t-ids"), files.move
    first = store.register_scans(spark, out, scans(spark, ("b", 3), ("a", 3), ("c", 1))).collect()
    assert {r.scan_uuid: r.id for r in first} == {"c": 1, "a": 2, "b": 3}

    def another_comes_first(*args, **kwargs):
        monkeypatch.setattr(files, "move", move)
        store.register_scans(spark, out, scans(spark, ("x", 5)))
        return move(*args, **kwargs)

    monkeypatch.setattr(files, "move", another_comes_first)
    late = store.register_scans(spark, out, scans(spark, ("a", 3), ("y", 4))).collect()
    assert [(r.scan_uuid, r.id) for r in late] == [("y", 5)]
    assert {r.scan_uuid: r.id for r in read_table(spark, out, "fs_scan_history").collect()} == {"c": 1, "a": 2, "b": 3, "x": 4, "y": 5}


def test_the_log_stays_short_to_read(spark, monkeypatch):
    monkeypatch.setattr(commits, "WHOLE_EVERY", 3)
    out = fresh_folder(spark, "t-log")
    for i in range(7):
        store.write_scans(snapshot(spark, f"s{i % 4}", [f"/{i}"]), out, "fs_index")
    assert {r.scan_uuid: r.name for r in read_table(spark, out, "fs_index").collect()} == {"s0": "/4", "s1": "/5", "s2": "/6", "s3": "/3"}
    assert len(commits.current(spark, out).inputFiles()) == 2


def test_pruning_drops_the_rows_of_old_scans(spark):
    out = fresh_folder(spark, "t-prune")
    rows = snapshot(spark, "a", ["/1"]).unionByName(snapshot(spark, "b", ["/2"])).unionByName(snapshot(spark, "unregistered", ["/3"]))
    store.write_scans(rows, out, "fs_index")
    store.register_scans(spark, out, scans(spark, ("a", 1), ("b", 2)))
    for _ in range(2):
        store.prune_old_scans(spark, out, keep=1)
        assert {r.scan_uuid for r in read_table(spark, out, "fs_index").collect()} == {"b", "unregistered"}
        assert [(r.id, r.scan_uuid) for r in read_table(spark, out, "fs_scan_history").collect()] == [(2, "b")]
