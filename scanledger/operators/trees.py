"""Whole directory trees that exist more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _directories_above(name: Column) -> Column:
    """All names that, followed by ``/``, start ``name``, and ``/`` itself."""
    parts = F.split(name, "/", -1)
    prefixes = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).otherwise(F.array().cast("array<string>"))
    inner = F.filter(F.array_distinct(prefixes), lambda d: (d != "") & (d != "/"))
    return F.when(name == "/", inner).otherwise(F.concat(F.array(F.lit("/")), inner))


def duplicate_trees(entries: DataFrame, digests: DataFrame) -> DataFrame:
    """Directories below which the same paths, types, link targets and contents lie as below another one.

    ``entries`` has ``hostname, scan_uuid, name, type, symlink_target`` of one scan per host,
    ``digests`` has ``hostname, scan_uuid, name, checksum``.  Trees are compared by two 64-bit
    checksums of their entries, which are summed up per directory before any shuffle, so that no
    tree is gathered.  Trees without files, or with a file that has no digest, are left out.
    """
    scan = ["hostname", "scan_uuid"]
    kind = F.to_json(F.struct("type", "symlink_target"))
    rows = entries.select(*scan, "name", kind.alias("kind"), "type", F.lit(None).cast("string").alias("checksum"))
    rows = rows.unionByName(digests.select(*scan, "name", F.lit(None).cast("string").alias("kind"),
                                           F.lit(None).cast("string").alias("type"), "checksum"))
    named = rows.where("name IS NOT NULL").groupBy(*scan, "name").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.array_sort(F.collect_set("checksum")).alias("sums"),
        F.coalesce(F.max(F.col("type") == "f"), F.lit(False)).alias("is_file"),
        F.coalesce(F.max(F.col("type") == "d"), F.lit(False)).alias("is_directory"),
    ).where(F.size("kinds") > 0)
    content = F.md5(F.to_json(F.struct("kinds", "sums")))
    below = named.select(*scan, "name", content.alias("content"), "is_file", (F.size("sums") == 0).alias("bare"),
                         F.explode(_directories_above(F.col("name"))).alias("directory"))
    path = F.when(F.col("directory") == "/", F.regexp_replace("name", "^/", "")).otherwise(
        F.substring(F.col("name"), F.length("directory") + 2, F.length("name")))
    trees = below.withColumn("path", path).groupBy(*scan, "directory").agg(
        F.bit_xor(F.xxhash64("path", "content")).alias("mark"),
        F.bit_xor(F.xxhash64("content", F.lit("/"), "path")).alias("second_mark"),
        F.count("*").alias("entries"), F.count_if("is_file").alias("files"),
        F.count_if(F.col("is_file") & F.col("bare")).alias("unread"),
    ).where("files > 0 AND unread = 0")
    trees = trees.join(named.where("is_directory").select(*scan, F.col("name").alias("directory")),
                       [*scan, "directory"], "left_semi")
    tree = ["mark", "second_mark", "entries", "files"]
    groups = trees.groupBy(*tree).agg(F.min(F.struct("hostname", "directory")).alias("first"),
                                      F.count("*").alias("copies")).where("copies > 1")
    found = trees.join(groups, tree).select(
        "hostname", "directory", F.col("first.hostname").alias("first_hostname"),
        F.col("first.directory").alias("first_directory"), "copies", "files")
    above = F.regexp_replace("directory", "/[^/]*$", "")
    parent = F.when(F.col("directory") != "/", F.when(above == "", "/").otherwise(above))
    listed = found.select("hostname", F.col("directory").alias("parent"), F.lit(True).alias("listed"))
    return found.withColumn("parent", parent).join(listed, ["hostname", "parent"], "left").select(
        *found.columns, F.coalesce("listed", F.lit(False)).alias("nested"))
