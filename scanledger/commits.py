"""The commit log of a store: which of the written files are current.

Every write puts its rows in new folders, ``<store>/<table>/generation=<id>/``, beside the old ones.
They count once a commit names them, and a commit appears in one step, by the renaming of a folder to
the next free number.  A writer that stops at any point therefore leaves the store as it was, and
readers that have begun keep the files they began with.  Nothing is deleted; :func:`superseded` tells
which folders no reader needs any more.

A commit holds rows ``(table_name, part, generation)``.  A part is what is replaced as a whole: one scan
of a scan table, one registration of the history, or all of another table (``''``).  Without a
generation the part is gone.  Every fiftieth commit repeats all that is current, so that readers
never read more than fifty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger import files

LOG_SCHEMA = "table_name string, part string, generation string"
WHOLE_EVERY = 50
#: Tables whose parts are scans.
BY_SCAN = ("fs_index", "fs_checksum", "scan_errors", "listing_rejects")


def _log(store: str) -> str:
    return f"{store.rstrip('/')}/commits"


def last_commit(spark: SparkSession, store: str) -> int:
    """The number of the newest commit, 0 if there is none."""
    names = files.children(spark, _log(store))
    return max((int(name.removeprefix("number=")) for name in names if name.startswith("number=")), default=0)


def current(spark: SparkSession, store: str, last: int | None = None) -> DataFrame:
    """The current generation of every part of every table, as of the newest commit or of commit ``last``."""
    last = last_commit(spark, store) if last is None else last
    if last == 0:
        return spark.createDataFrame([], LOG_SCHEMA)
    first = max(1, last - last % WHOLE_EVERY)
    rows = spark.read.schema(f"{LOG_SCHEMA}, number long").option("basePath", _log(store)).parquet(
        *[f"{_log(store)}/number={n}" for n in range(first, last + 1)])
    newest = rows.groupBy("table_name", "part").agg(F.max(F.struct("number", "generation")).alias("newest"))
    return newest.select("table_name", "part", "newest.generation").where("generation IS NOT NULL")


def commit(spark: SparkSession, store: str, prepare: Callable[[int], DataFrame]) -> None:
    """Make changes current in one step.

    ``prepare`` gets the number of the newest commit and returns the changes as log rows.  If another
    writer commits in the meantime it is asked again, so that what it derives from the store holds.
    """
    while True:
        last = last_commit(spark, store)
        changes = prepare(last).select("table_name", "part", "generation")
        if (last + 1) % WHOLE_EVERY == 0:
            changes = changes.unionByName(current(spark, store, last).join(changes, ["table_name", "part"], "left_anti"))
        waiting = f"{_log(store)}/_{uuid.uuid4().hex}"  # readers pass over names with an underscore
        changes.coalesce(1).write.parquet(waiting)
        if files.move(spark, waiting, f"{_log(store)}/number={last + 1}"):
            return


def superseded(spark: SparkSession, store: str, table: str) -> DataFrame:
    """``generation, part``: written folders of a table that are not current, for an administrator to delete.

    Those of writers at work are among them, so leave out generations that began recently.
    """
    part = F.col("scan_uuid") if table in BY_SCAN else F.lit(None).cast("string")
    columns = "hostname string, scan_uuid string, generation string" if table in BY_SCAN else "generation string"
    written = spark.read.schema(columns).parquet(f"{store.rstrip('/')}/{table}").select("generation", part.alias("part")).distinct()
    used = current(spark, store).where(F.col("table_name") == table).select("generation", (F.col("part") if table in BY_SCAN else part).alias("part"))
    return written.exceptAll(used)
