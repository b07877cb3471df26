"""Streams take back what later arrivals prove wrong."""

import datetime as dt
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from scanledger import schemas
from scanledger.plans import stream_jobs
from scanledger.session import fresh_folder
from scanledger.streaming import jobs

FILE = "results/20240103/index_web_20240103.lst"


@pytest.mark.parametrize("listed", [1000, 0])
def test_entry_completed_later_leaves_the_rejects(spark, monkeypatch, listed):
    monkeypatch.setattr(jobs, "LISTED_KEYS", listed)
    landing, out = fresh_folder(spark, "t-landing"), fresh_folder(spark, "t-out")
    values = ["web", "aa", *["2024-01-03 10:00:00"] * 3, "1", "x\ny", "/", "root", "0", "root", "0", "7", "", "1", "644", "/x\ny", "5", "f"]
    pieces = "\t".join(values).split("\n")  # an entry whose name holds a newline, made up for the test

    def land(numbers):
        rows = [(i, FILE, i, pieces[i]) for i in numbers]
        spark.createDataFrame(rows, schemas.LISTING_LINES).coalesce(1).write.mode("append").parquet(landing)
        return stream_jobs.stream_import_listings(spark, landing, out).collect()

    assert land([0]) == []  # nothing accepted yet
    assert jobs.read_output(spark, out, "index_rejects").count() == 1
    assert [r.name for r in land([1, 2])] == ["/x\ny"]
    assert jobs.read_output(spark, out, "index_rejects").count() == 0


def test_late_registration_replaces_the_pair_of_the_next_scan(spark):
    landing, out = fresh_folder(spark, "t-landing"), fresh_folder(spark, "t-out")
    checksums = spark.createDataFrame(
        [("web", s, "md5", d, "/f") for s, d in (("one", "a"), ("two", "b"), ("three", "b"))], schemas.FS_CHECKSUM)

    def land(*scans):
        rows = [(i, s, dt.datetime(2024, 1, i), None, "1", "web") for i, s in scans]
        spark.createDataFrame(rows, schemas.FS_SCAN_HISTORY).coalesce(1).write.mode("append").parquet(landing)
        jobs.changed_paths_stream(spark, landing, checksums, out).awaitTermination()
        return {(r.previous_scan_uuid, r.scan_uuid) for r in jobs.read_output(spark, out, "changed").collect()}

    assert land((1, "one"), (3, "three")) == {("one", "three")}
    assert land((2, "two")) == {("one", "two")}


def test_hours_are_those_of_the_time_itself_in_any_zone(spark):
    landing, zone = fresh_folder(spark, "t-landing"), spark.conf.get("spark.sql.session.timeZone")
    start = dt.datetime(2024, 3, 31, 2, 30)  # clocks in Berlin skip this hour
    spark.createDataFrame([(1, "one", start, None, "1", "web")], schemas.FS_SCAN_HISTORY).write.parquet(landing)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = stream_jobs.stream_scan_activity(spark, landing).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.window_start for r in rows] == [dt.datetime(2024, 3, 31, 2)]


def test_a_scan_that_lands_late_is_added_to_its_own_hour(spark):
    landing, out = fresh_folder(spark, "t-landing"), fresh_folder(spark, "t-out")

    def land(number, host, start, finish):
        spark.createDataFrame([(number, f"s{number}", start, finish, "1", host)], schemas.FS_SCAN_HISTORY).write.mode("append").parquet(landing)
        return sorted(map(tuple, stream_jobs.stream_scan_activity(spark, landing, out).collect()))

    one, two = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
    assert land(1, "web", one, two) == [(one, 1, 1, 0)]
    assert land(2, "web", two, None) == [(one, 1, 1, 0), (two, 1, 1, 1)]
    assert land(3, "db", one.replace(minute=59), None) == [(one, 2, 2, 1), (two, 1, 1, 1)]


def test_empty_landing_folders_give_empty_tables(spark, data_dir):
    landing = {}
    for table in ("fs_scan_history", "fs_checksum", "fs_index", "listing_lines"):
        landing[table] = fresh_folder(spark, f"t-empty-{table}")
        spark.createDataFrame([], schemas.TABLES[table]).write.parquet(landing[table])
    tables = f"{data_dir}/sf0.001"
    assert stream_jobs.stream_scan_activity(spark, landing["fs_scan_history"]).collect() == []
    assert stream_jobs.stream_changed_paths(spark, landing["fs_scan_history"], tables).collect() == []
    assert stream_jobs.stream_watchlist_alerts(spark, landing["fs_checksum"], tables).collect() == []
    assert stream_jobs.stream_dedup_index(spark, landing["fs_index"]).collect() == []
    assert stream_jobs.stream_import_listings(spark, landing["listing_lines"]).collect() == []


def test_kept_tables_hold_the_types_that_they_are_read_with(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    runs = {"activity": ("fs_scan_history", jobs.scan_activity_stream, ()),
            "changed": ("fs_scan_history", jobs.changed_paths_stream, (spark.read.parquet(f"{tables}/fs_checksum.parquet"),)),
            "alerts": ("fs_checksum", jobs.watchlist_alerts_stream, (spark.read.parquet(f"{tables}/digest_watchlist.parquet"),)),
            "fs_index": ("fs_index", jobs.dedup_index_stream, ()),
            "index_rows": ("listing_lines", jobs.import_listings_stream, ())}
    for kept, (table, run, others) in runs.items():
        landing, out = fresh_folder(spark, f"t-types-{kept}"), fresh_folder(spark, "t-out")
        spark.read.parquet(f"{tables}/{table}.parquet").write.parquet(landing)
        run(spark, landing, *others, out).awaitTermination()
        written = dict(spark.read.parquet(f"{out}/{kept}").dtypes)
        declared = dict(jobs.read_output(spark, out, kept).dtypes)
        assert {name: written[name] for name in declared} == declared


def test_a_landed_file_adds_one_file_for_each_scan(spark):
    landing, out = fresh_folder(spark, "t-landing"), fresh_folder(spark, "t-out")

    def land(names):
        rows = [tuple({"hostname": "web", "scan_uuid": scan, "name": name, "last_access_time": dt.datetime(2024, 1, 1)}.get(c) for c in schemas.INDEX_COLUMNS)
                for scan in ("one", "two", None) for name in names]
        spark.createDataFrame(rows, schemas.FS_INDEX).coalesce(1).write.mode("append").parquet(landing)
        return sorted((r.scan_uuid or "", r.name) for r in stream_jobs.stream_dedup_index(spark, landing, out).collect())

    first, second = [f"/{i}" for i in range(100)], [f"/{i}" for i in range(50, 150)]
    assert land(first) == sorted((scan, name) for scan in ("one", "two", "") for name in first)
    assert len(spark.read.parquet(f"{out}/fs_index").inputFiles()) == 3
    assert land(second) == sorted((scan, name) for scan in ("one", "two", "") for name in {*first, *second})


def land_entries(spark, landing, scans, names):
    """One more landed file, with an entry of each name in each scan."""
    rows = [tuple({"hostname": "web", "scan_uuid": scan, "name": name}.get(c) for c in schemas.INDEX_COLUMNS) for scan in scans for name in names]
    spark.createDataFrame(rows, schemas.FS_INDEX).coalesce(1).write.mode("append").parquet(landing)


def test_kept_entries_of_scans_that_nothing_lands_for_are_not_read(spark):
    landing, out = fresh_folder(spark, "t-landing"), fresh_folder(spark, "t-out")
    land_entries(spark, landing, ["one", None], ["/a"])
    jobs.dedup_index_stream(spark, landing, out).awaitTermination()
    for file in spark.read.parquet(f"{out}/fs_index").where("scan_uuid = 'one' OR scan_uuid IS NULL").inputFiles():
        with open(unquote(urlparse(file).path), "wb") as kept:
            kept.write(b"no table")  # made up for the test: whoever reads it fails
    land_entries(spark, landing, ["two"], ["/a", "/a"])
    jobs.dedup_index_stream(spark, landing, out).awaitTermination()
    assert [r.name for r in spark.read.schema(schemas.FS_INDEX).parquet(f"{out}/fs_index").where("scan_uuid = 'two'").collect()] == ["/a"]


def test_entries_of_more_scans_than_a_filter_names_are_kept_once(spark, monkeypatch):
    monkeypatch.setattr(jobs, "LISTED_KEYS", 1)
    landing, out = fresh_folder(spark, "t-landing"), fresh_folder(spark, "t-out")
    for names in (["/a", "/b"], ["/b", "/c", "/c"]):
        land_entries(spark, landing, ["one", "two", None], names)
        kept = stream_jobs.stream_dedup_index(spark, landing, out).collect()
    assert sorted((r.scan_uuid or "", r.name) for r in kept) == [(scan, name) for scan in ("", "one", "two") for name in ("/a", "/b", "/c")]


def test_entries_without_times_or_host_are_kept(spark):
    landing = fresh_folder(spark, "t-landing")
    rows = [tuple({"hostname": host, "scan_uuid": "one", "name": "/f"}.get(c) for c in schemas.INDEX_COLUMNS) for host in ("web", None, "web")]
    spark.createDataFrame(rows, schemas.FS_INDEX).write.parquet(landing)
    kept = stream_jobs.stream_dedup_index(spark, landing).collect()
    assert sorted(r.hostname or "" for r in kept) == ["", "web"]


def test_landed_lines_are_read_twice_at_most(spark, monkeypatch):
    landing, out = fresh_folder(spark, "t-landing"), fresh_folder(spark, "t-out")
    read, read_stream = spark.sparkContext.accumulator(0), jobs.read_stream

    def seen(file):
        read.add(1)
        return file

    monkeypatch.setattr(jobs, "read_stream", lambda *args: read_stream(*args).withColumn(
        "source_file", F.udf(seen).asNondeterministic()("source_file")))
    lines = [(i, FILE, i, f"not an entry {i}") for i in range(20)]  # made up for the test
    spark.createDataFrame(lines, schemas.LISTING_LINES).coalesce(1).write.parquet(landing)
    assert stream_jobs.stream_import_listings(spark, landing, out).collect() == []
    assert jobs.read_output(spark, out, "index_rejects").count() == 20
    assert read.value <= 40  # once to keep them and once to find their files
