"""Version histories, duplicate trees, the integrity report and re-imported exports."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from support import spark_rows

from scanledger.operators import trees, versions
from scanledger.plans import reports, store_jobs
from scanledger.session import fresh_folder
from scanledger.sinks import store
from scanledger.sources.tables import Tables


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_versions_rebuild_every_scan_and_extend_to_the_same_table(spark, data_dir, size):
    t = Tables(spark, f"{data_dir}/{size}")
    full = versions.version_history(t.fs_index, t.fs_checksum, t.fs_scan_history).checkpoint()
    scans = t.fs_scan_history.select("scan_uuid", "id", F.col("hostname").alias("host")).distinct()
    sums = t.fs_checksum.select("scan_uuid", "name", "checksum").distinct()
    states = t.fs_index.join(scans, "scan_uuid").join(sums, ["scan_uuid", "name"], "left")
    expected = spark_rows(states.select("host", "id", "name", *versions.STATE).distinct())
    ids = states.select("host", "id").distinct()
    rebuilt = full.join(ids, (full.hostname == ids.host) & ids.id.between(full.first_id, full.last_id))
    assert spark_rows(rebuilt.select("host", "id", "name", *versions.STATE)) == expected

    middle = t.fs_scan_history.agg(F.expr("percentile(id, 0.5)")).first()[0]
    part = versions.version_history(t.fs_index, t.fs_checksum, t.fs_scan_history.where(F.col("id") <= middle))
    grown = versions.extend_version_history(part.checkpoint(), t.fs_index, t.fs_checksum, t.fs_scan_history)
    assert spark_rows(grown) == spark_rows(full)


@pytest.mark.parametrize("names", [["/a", "/b"], ["/a", "/c"]])
def test_scan_whose_entries_arrive_late_is_taken_in(spark, names):
    """The late scan lies inside the stored run of /a or, as /b comes and goes, between runs."""
    def entries(scans):
        rows = [("web", scan, name, "f") for scan, found in scans for name in found]
        return spark.createDataFrame(rows, "hostname string, scan_uuid string, name string, type string")

    scans = [("s1", ["/b"]), ("s2", names), ("s3", ["/a"]), ("s4", ["/a", "/c"])]
    history = spark.createDataFrame([("web", f"s{i}", i) for i in range(1, 5)], "hostname string, scan_uuid string, id long")
    sums = spark.createDataFrame([], "scan_uuid string, name string, checksum string")

    def whole(scans):
        missing = {c: F.lit(None).cast(versions_schema[c]) for c in versions.STATE if c not in ("type", "checksum")}
        return entries(scans).withColumns(missing)

    versions_schema = {"permissions_num": "string", "user_id": "long", "group_id": "long", "size_bytes": "long",
                       "last_modification_time": "timestamp_ntz", "symlink_target": "string"}
    for late in ([scans[1]], scans[1:3]):
        known = whole([s for s in scans[:3] if s not in late] + scans[3:])
        stored = versions.version_history(known, sums, history).checkpoint()
        grown = versions.extend_version_history(stored, whole(scans), sums, history)
        assert spark_rows(grown) == spark_rows(versions.version_history(whole(scans), sums, history))


def test_extension_reads_only_the_partitions_of_new_scans(spark, data_dir):
    folder = fresh_folder(spark, "t-new-scans")
    store.import_tables(spark, f"{data_dir}/sf0.001", folder, [*store.SCAN_TABLES, "fs_scan_history"])
    t = Tables(spark, folder)
    newest = t.fs_scan_history.agg(F.max_by("scan_uuid", "id")).first()[0]
    before = t.fs_scan_history.where(F.col("scan_uuid") != newest)
    stored = versions.version_history(t.fs_index, t.fs_checksum, before).checkpoint()
    grown = versions.extend_version_history(stored, t.fs_index, t.fs_checksum, t.fs_scan_history)
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = grown._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", length)
    filters = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)
    assert sum(newest in f for f in filters) >= 2  # the index and the checksums


def plain_duplicate_trees(entries, digests):
    """Compares the listed contents of all directories."""
    kinds, sums = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for host, name, kind, target in entries:
        kinds[host][name].add((kind, target))
    for host, name, checksum in digests:
        sums[host, name].add(checksum)
    groups = defaultdict(list)
    for host, names in kinds.items():
        for top in (n for n, k in names.items() if any(x[0] == "d" for x in k)):
            start = top if top == "/" else top + "/"
            inside = [n for n in names if n != top and (top == "/" or n.startswith(start))]
            files = [n for n in inside if any(x[0] == "f" for x in names[n])]
            if files and all(sums[host, n] for n in files):
                tree = frozenset((n.removeprefix(start), frozenset(names[n]), frozenset(sums[host, n])) for n in inside)
                groups[tree].append((host, top, len(files)))
    found = {(h, d): (*min(g)[:2], len(g), n) for g in groups.values() if len(g) > 1 for h, d, n in g}
    return {(*key, *row, key[1] != "/" and (key[0], key[1].rpartition("/")[0] or "/") in found) for key, row in found.items()}


def test_duplicate_trees_match_a_plain_comparison(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    images = t.image_entries.where("name IS NOT NULL")
    rows = [tuple(r) for r in images.select("hostname", "name", "type", "symlink_target").collect()]
    sums = [tuple(r) for r in images.where("checksum IS NOT NULL").select("hostname", "name", "checksum").collect()]
    got = trees.duplicate_trees(images, images)
    expected = plain_duplicate_trees(rows, sums)
    assert expected and {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_integrity_report_reruns_without_doubling(spark, data_dir):
    source, out = f"{data_dir}/sf0.01", fresh_folder(spark, "t-report")
    first = spark_rows(store_jobs.integrity_report(spark, source, out))
    assert first and spark_rows(store_jobs.integrity_report(spark, source, out)) == first
    assert len({(r[0], r[2]) for r in first}) == sum(first.values())
    privileged = {(r.hostname, r.name) for r in reports.new_privileged_files(spark, source).collect()}
    assert {(r[0], r[2]) for r in first if "privileged" in r[3].split(",")} == privileged
