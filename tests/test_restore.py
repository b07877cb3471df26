"""Restored stores hold every row that text can carry, and saved views open in another process."""

import datetime as dt
import subprocess
import sys
import threading

from pyspark.sql import functions as F

from scanledger import schemas
from scanledger.files import children, move
from scanledger.plans import reports, store_jobs
from scanledger.session import fresh_folder
from scanledger.sinks import store, views
from scanledger.sources.tables import Tables


def test_only_tabs_and_newlines_are_lost(spark, data_dir):
    source = f"{data_dir}/odd"
    t = Tables(spark, source)
    got = {r.scan_uuid: r for r in store_jobs.restore_from_listings(spark, source).collect()}
    texts = {"fs_index": [f.name for f in schemas.FS_INDEX if f.dataType.typeName() == "string"], "fs_checksum": schemas.CHECKSUM_COLUMNS}
    exported = t.fs_scan_history.join(t.fs_index, "scan_uuid", "left_semi")
    assert set(got) == {r.scan_uuid for r in exported.collect()}
    for table, tag in (("fs_index", "index"), ("fs_checksum", "checksum")):
        odd = F.concat_ws("", *texts[table]).rlike("[\\t\\n]")
        for r in getattr(t, table).join(exported, "scan_uuid", "left_semi").groupBy("scan_uuid").agg(
                F.count("*").alias("rows"), F.count_if(odd).alias("lost")).collect():
            assert (got[r.scan_uuid][f"{tag}_rows"], got[r.scan_uuid][f"{tag}_lost"]) == (r.rows - r.lost, r.lost)


READER = """
import sys
from scanledger.session import local_session
from scanledger.sinks.views import open_views
spark = local_session(2)
for name in open_views(spark, sys.argv[1]):
    print("VIEW", name, spark.sql("SELECT count(*) FROM " + name).first()[0])
"""


def test_saved_views_open_in_another_process(spark, data_dir):
    source, out = f"{data_dir}/sf0.001", fresh_folder(spark, "t-views")
    store.import_tables(spark, source, out, [*store.SCAN_TABLES, "fs_scan_history"])
    views.save_views(spark, out)
    views.save_views(spark, out)
    t = Tables(spark, source)
    expect = {"fs_index": t.fs_index, "fs_checksum": t.fs_checksum, "fs_scan_history": t.fs_scan_history,
              "fs_index_last": reports.index_last(spark, source), "fs_checksum_last": reports.checksum_last(spark, source),
              "fs_full_report_last": reports.full_report_history(spark, source), "fs_scan_history_extended": t.fs_scan_history,
              "fs_checksum_diff_last": reports.checksum_diff_last(spark, source)}
    later = spark.createDataFrame([("later", "h.example", dt.datetime(2025, 1, 1), None, "1")],
                                  "scan_uuid string, hostname string, scan_time_start timestamp_ntz, scan_time_finish timestamp_ntz, version string")
    said = subprocess.run([sys.executable, "-c", READER, out], capture_output=True, text=True, timeout=300, check=True).stdout
    counts = {name: df.count() for name, df in expect.items()}
    assert {line.split()[1]: int(line.split()[2]) for line in said.splitlines() if line.startswith("VIEW")} == counts
    store.register_scans(spark, out, later)
    session = spark.newSession()
    views.open_views(session, out)
    assert session.table("fs_index_last").count() == counts["fs_index_last"] > 0
    views.save_views(spark, out)
    views.open_views(session, out)
    assert session.table("fs_index_last").count() == 0 and session.table("fs_scan_history").count() == counts["fs_scan_history"] + 1


def test_renamed_files_replace_those_of_the_same_name(spark):
    folder = fresh_folder(spark, "t-moves")
    for text in ("old", "new"):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/{text}")
        part, = spark.read.text(f"{folder}/{text}").inputFiles()
        assert move(spark, part, f"{folder}/named/b.lst", replace=True)
    assert [r.value for r in spark.read.text(f"{folder}/named").collect()] == ["new"]
