"""Run logs, error logs and what follows from them, on a few log lines made up for the test."""

from scanledger import schemas
from scanledger.operators import incidents
from scanledger.sources import run_logs

DAY = "results/20240103"
RUN = f"{DAY}/web.log"


def lines(spark, *rows):
    return spark.createDataFrame([(i, f, i, text) for i, (f, text) in enumerate(rows, 1)], schemas.RUN_LOG_LINES)


def at(second, text, level="info"):
    return RUN, f"[2024-01-03 10:00:{second:02d}] [{level}] [main] {text}"


def log(spark):
    return lines(
        spark,
        at(0, "Starting file indexing"),  # before the first run
        at(1, "Starting filesystem scan v1.3.0 (aa)"),
        at(2, "Starting file indexing"),
        at(5, "Finished file indexing"),
        at(5, "odd", "warning"),
        (RUN, "[2024-01-03 10:00:06] scan.sh: line 7: walk: ERROR: disk: full"),
        (RUN, "[2024-02-30 10:00:06] [info] [main] no such day"),
        (RUN, "[2024-01-03 10:0"),
        at(7, "Starting filesystem scan v1.3.1 (bb)"),
        at(8, "Starting file indexing"),
        (f"{DAY}/checksum_web_20240103.log", "find: '/a: b': Permission denied"),
        (f"{DAY}/checksum_web_20240103.log", "find: '/split"),
        (f"{DAY}/index_web_20240103.log", "md5sum: /etc/x: y: Input/output error"),
        (f"{DAY}/index_web_20240103.log", "md5sum: /etc/x"),
    )


def test_runs_take_the_lines_up_to_the_next_run(spark):
    runs, rejects = run_logs.parse_runs(log(spark))
    found = {r.scan_uuid: r for r in runs.collect()}
    first, second = found["aa"], found["bb"]
    assert (first.run_id, first.hostname, first.version, first.warnings, first.error) == (2, "web", "1.3.0", 1, "disk: full")
    assert (first.list_start.second, first.list_finish.second, first.hash_start) == (2, 5, None)
    assert (second.list_start.second, second.list_finish, second.warnings, second.error) == (8, None, 0, None)
    assert {(r.line_no, r.reason) for r in rejects.collect()} == {(7, "bad_time"), (8, "no_log_line")}


def test_read_errors_belong_to_the_last_run_that_began_the_walk(spark):
    errors, rejects = run_logs.parse_read_errors(log(spark))
    assert {tuple(r) for r in errors.collect()} == {
        (11, "web", "bb", "list", "/a: b", "Permission denied"), (13, "web", None, "hash", "/etc/x: y", "Input/output error")}
    assert {r.line_no for r in rejects.collect()} == {12, 14}


def test_removed_paths_are_told_from_unreadable_ones(spark):
    names = ["/f", "/l", "/a/b/c", "/ab/c", "/gone", "/kept"]
    checksums = spark.createDataFrame([("one", n) for n in names] + [("two", "/kept"), ("two", "/last")], "scan_uuid string, name string")
    index = spark.createDataFrame([("two", "/f", "f"), ("two", "/f", "f"), ("two", "/l", "l")], "scan_uuid string, name string, type string")
    pairs = spark.createDataFrame([("web", "one", "two"), ("web", "two", "three")], "hostname string, previous_scan_uuid string, scan_uuid string")
    errors = spark.createDataFrame([("two", "list", "/a", "denied"), ("two", "hash", "/f", "z"), ("two", "hash", "/f", "busy")],
                                   "scan_uuid string, walk string, name string, message string")
    got = sorted((r.scan_uuid, r.name, r.reason, r.message) for r in incidents.explain_removed_paths(index, checksums, pairs, errors).collect())
    assert got == [("three", "/kept", "no_data", None), ("three", "/last", "no_data", None), ("two", "/a/b/c", "hidden", None),
                   ("two", "/ab/c", "deleted", None), ("two", "/f", "unhashed", "busy"), ("two", "/gone", "deleted", None),
                   ("two", "/l", "replaced", None)]


def test_throughput_counts_names_once_and_only_hashed_files(spark):
    index = spark.createDataFrame([("aa", "/f", "f", 6), ("aa", "/f", "f", 9), ("aa", "/g", "f", 5), ("aa", "/d", "d", 4)],
                                  "scan_uuid string, name string, type string, size_bytes long")
    checksums = spark.createDataFrame([("aa", "/f"), ("aa", "/f"), ("aa", "/d")], "scan_uuid string, name string")
    rows = incidents.scan_throughput(run_logs.parse_runs(log(spark))[0], index, checksums).collect()
    assert [tuple(r) for r in rows] == [(2, "web", "aa", 3, 3, 1.0, 9, None, None)]
