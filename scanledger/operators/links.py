"""Symbolic links resolved as a file system does it, through parent directories that are links themselves.

A link's target is followed part by part until the path so far is another link.  From there it waits
for that link's own final target, to which the rest of its path is added.  A link that waits for one
that waits itself takes over its wait, so that a chain of n links needs about log2(n) rounds.  When
nobody waits for a resolved link any more, those left wait for each other in circles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.session import checkpointed

#: Waits are taken over as long as the rest of the path has no more parts than this.
MOST_PARTS = 64
_NO_PARTS = "CAST(array() AS ARRAY<STRING>)"


def _along(base: Column, parts: Column) -> Column:
    """The parts of a path after following ``parts`` from ``base``; ``..`` removes the last one."""
    return F.aggregate(parts, base, lambda path, part: F.when(part == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0))))
                       .otherwise(F.concat(path, F.array(part))))


def _path(parts: Column) -> Column:
    return F.concat(F.lit("/"), F.array_join(parts, "/"))


def _advance(links: DataFrame, names: DataFrame) -> DataFrame:
    """Follow ``rest`` from ``base``, a path without links, to the first link on the way or to the end.

    ``names`` has the names of all links.  Then ``base`` is the final path, or ``waits`` the link met and
    ``rest`` what comes after it.
    """
    way = links.select("scan_uuid", F.col("name").alias("link"), F.posexplode(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size("rest"), F.lit(1))), lambda i: _path(_along(F.col("base"), F.slice("rest", 1, i)))))
        .alias("before", "name"))
    met = way.join(names, ["scan_uuid", "name"]).groupBy("scan_uuid", F.col("link").alias("name")).agg(F.min(F.struct("before", F.col("name").alias("at"))).alias("met"))
    after = F.when(F.col("met").isNull(), F.expr(_NO_PARTS)).otherwise(F.slice("rest", F.col("met.before") + 2, F.greatest(F.size("rest"), F.lit(1))))
    return links.join(met, ["scan_uuid", "name"], "left").select(
        "scan_uuid", "name", F.when(F.col("met").isNull(), _along(F.col("base"), F.col("rest"))).alias("base"), after.alias("rest"),
        F.col("met.at").alias("waits"), "links")


def final_targets(entries: DataFrame) -> DataFrame:
    """Where each link of a scan really leads: ``hostname, scan_uuid, name, final_target, links, status``.

    ``status`` is ``ok`` if the target is an entry of the scan, ``dangling`` if not, and ``loop`` if it
    can't be reached because links lead in a circle.  ``links`` counts every link followed, each time.
    Of several targets of one name the smallest counts.
    """
    found = checkpointed(entries.where(F.col("type") == "l").groupBy("scan_uuid", "name").agg(
        F.min("hostname").alias("hostname"), F.min(F.struct("symlink_target", "parent_directory")).alias("to")))
    names = found.select("scan_uuid", "name")
    typed = F.when(F.col("to.symlink_target").startswith("/"), F.col("to.symlink_target")).otherwise(
        F.concat_ws("/", "to.parent_directory", "to.symlink_target"))
    parts = F.filter(F.split(typed, "/"), lambda part: ~part.isin("", "."))
    links = checkpointed(_advance(found.select("scan_uuid", "name", F.expr(_NO_PARTS).alias("base"), parts.alias("rest"), F.lit(1).cast("long").alias("links")), names))
    while True:
        waiting = links.where("waits IS NOT NULL")
        other = links.select("scan_uuid", F.col("name").alias("waits"), F.col("base").alias("reached"), F.col("rest").alias("more"),
                             F.col("waits").alias("further"), F.col("links").alias("added"))
        met = checkpointed(waiting.join(other, ["scan_uuid", "waits"]))
        arrived = met.where("reached IS NOT NULL")
        if arrived.isEmpty():
            break
        short = F.size("rest") + F.size("more") <= MOST_PARTS
        total = F.try_add("links", "added")
        waits = met.where("reached IS NULL").select(
            "scan_uuid", "name", "base", F.when(short, F.concat("more", "rest")).otherwise(F.col("rest")).alias("rest"),
            F.when(short, F.col("further")).otherwise(F.col("waits")).alias("waits"), F.when(short, total).otherwise(F.col("links")).alias("links"))
        arrived = _advance(arrived.select("scan_uuid", "name", F.col("reached").alias("base"), "rest", total.alias("links")), names)
        links = checkpointed(links.where("waits IS NULL").unionByName(waits).unionByName(arrived))
    there = entries.select("scan_uuid", F.col("name").alias("final_target")).distinct().withColumn("there", F.lit(True))
    ends = links.select("scan_uuid", "name", F.when(F.col("waits").isNull(), _path(F.col("base"))).alias("final_target"),
                        F.when(F.col("waits").isNull(), F.col("links")).alias("links"))
    status = F.when(F.col("final_target").isNull(), "loop").when(F.col("there"), "ok").otherwise("dangling")
    return ends.join(found.select("scan_uuid", "name", "hostname"), ["scan_uuid", "name"]).join(
        there, ["scan_uuid", "final_target"], "left").select("hostname", "scan_uuid", "name", "final_target", "links", status.alias("status"))
