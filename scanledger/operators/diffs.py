"""What changed between two scans.

A *pair* is a row naming a ``previous_scan_uuid`` and a ``scan_uuid`` plus
key columns that identify it (a host, or the pair itself).  Every operator
here takes a DataFrame of pairs, so the same plan serves one chosen pair, the
last two scans of every host, or every consecutive pair of the whole history.

Checksum and index rows reach their pairs through an equi-join on
``scan_uuid`` against a table with one row per (pair, side); that table is
small (two rows per scan) and is broadcast by the planner when its size
allows.  All grouping keys lead with the pair keys and the path, so a host
that holds a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.modes import SETGID, SETUID, has_bit
from scanledger.schemas import EMPTY_MD5


def pair_sides(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (pair, side): ``side`` is ``old`` or ``new``, ``side_scan`` the scan it reads."""
    old = pairs.select(*keys, F.col("previous_scan_uuid").alias("side_scan"), F.lit("old").alias("side"))
    new = pairs.select(*keys, F.col("scan_uuid").alias("side_scan"), F.lit("new").alias("side"))
    return old.unionByName(new)


def rows_of_pairs(rows: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the scans of each pair, tagged with the pair keys and ``side``.

    A pair of a scan with itself yields each of its rows once per side.
    """
    sides = pair_sides(pairs, keys)
    r = rows.withColumnRenamed("scan_uuid", "side_scan")
    r = r.drop(*[k for k in keys if k in r.columns])
    return r.join(sides, "side_scan").drop("side_scan")


def version_counts(checksums: DataFrame, scans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per (keys, name, checksum) over the scans listed in ``scans`` (``keys`` + ``scan_uuid``).

    A scan listed twice for the same keys still counts once.
    """
    chosen = scans.select(*keys, F.col("scan_uuid").alias("side_scan")).distinct()
    rows = checksums.select(F.col("scan_uuid").alias("side_scan"), "name", "checksum").join(chosen, "side_scan")
    return rows.groupBy(*keys, "name", "checksum").agg(F.count("*").alias("count"))


def changed_names(checksums: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per pair, the distinct names having some (name, checksum) group of exactly one row.

    This is the symmetric difference of the two scans on (name, checksum):
    added, removed and edited paths appear once, a rename twice.  When a scan
    is paired with itself its rows are counted once, so every name whose rows
    are not repeated appears.  A row repeated within a scan hides its group.
    """
    chosen = pair_sides(pairs, keys).drop("side").distinct()
    rows = checksums.select(F.col("scan_uuid").alias("side_scan"), "name", "checksum").join(chosen, "side_scan")
    rows = rows.select(*keys, "name", "checksum")
    # One exchange on (keys, name) serves both aggregations below.
    counted = rows.repartition(*keys, "name").groupBy(*keys, "name", "checksum").count()
    return counted.where("count = 1").select(*keys, "name").distinct()


def classify_changes(checksums: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per pair and name: old and new digest (greatest if several) and whether each is the only one.

    Columns: keys, ``name``, ``old_checksum``, ``new_checksum``, ``old_single``,
    ``new_single`` (one distinct digest on that side) and ``change`` (``added``, ``removed``, ``modified`` or
    ``unchanged``).  Exact repeated rows count once.
    """
    rows = rows_of_pairs(checksums.select("scan_uuid", "name", "checksum"), pairs, keys)
    old = F.when(F.col("side") == "old", F.col("checksum"))
    new = F.when(F.col("side") == "new", F.col("checksum"))
    # min and max instead of distinct counts: one digest per side iff they agree, with no Expand.
    agg = rows.groupBy(*keys, "name").agg(
        F.max(old).alias("old_checksum"),
        F.max(new).alias("new_checksum"),
        F.min(old).alias("old_min"),
        F.min(new).alias("new_min"),
    ).select(
        *keys, "name", "old_checksum", "new_checksum",
        (F.col("old_min") == F.col("old_checksum")).alias("old_single"),
        (F.col("new_min") == F.col("new_checksum")).alias("new_single"),
    )
    change = (
        F.when(F.col("old_checksum").isNull(), F.lit("added"))
        .when(F.col("new_checksum").isNull(), F.lit("removed"))
        .when(F.col("old_checksum") != F.col("new_checksum"), F.lit("modified"))
        .otherwise(F.lit("unchanged"))
    )
    return agg.withColumn("change", change)


def changed_detail(checksums: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Changed names with ``change``, ``old_checksum`` and ``new_checksum``; a rename is two rows."""
    return (
        classify_changes(checksums, pairs, keys)
        .where(F.col("change") != "unchanged")
        .select(*keys, "name", "change", "old_checksum", "new_checksum")
    )


def churn(checksums: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per pair: names added, removed, modified, and unchanged with one equal digest on both sides."""
    c = classify_changes(checksums, pairs, keys)
    unchanged = (F.col("change") == "unchanged") & F.col("old_single") & F.col("new_single")
    counts = c.groupBy(*keys).agg(
        F.count(F.when(F.col("change") == "added", 1)).alias("added"),
        F.count(F.when(F.col("change") == "removed", 1)).alias("removed"),
        F.count(F.when(F.col("change") == "modified", 1)).alias("modified"),
        F.count(F.when(unchanged, 1)).alias("unchanged"),
    )
    return pairs.join(counts, list(keys), "left").na.fill(0, ["added", "removed", "modified", "unchanged"])


def moves(checksums: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Removed and added names of a pair that share a digest held by exactly one of each.

    The empty-file digest never links a move.
    """
    d = changed_detail(checksums, pairs, keys)
    removed = d.where("change = 'removed'").select(*keys, "name", F.col("old_checksum").alias("checksum"),
                                                     F.lit(True).alias("gone"))
    added = d.where("change = 'added'").select(*keys, "name", F.col("new_checksum").alias("checksum"),
                                                 F.lit(False).alias("gone"))
    both = removed.unionByName(added).where(F.col("checksum") != EMPTY_MD5)
    grouped = both.groupBy(*keys, "checksum").agg(
        F.count(F.when(F.col("gone"), 1)).alias("n_removed"),
        F.count(F.when(~F.col("gone"), 1)).alias("n_added"),
        F.max(F.when(F.col("gone"), F.col("name"))).alias("old_name"),
        F.max(F.when(~F.col("gone"), F.col("name"))).alias("new_name"),
    )
    return grouped.where("n_removed = 1 AND n_added = 1").select(*keys, "old_name", "new_name", "checksum")


def disguised_edits(index: DataFrame, checksums: DataFrame, pairs: DataFrame,
                    keys: Sequence[str]) -> DataFrame:
    """Paths whose single digest changed while size and modification time stayed the same.

    On each side every index row of the path is a regular file with one
    distinct (size, mtime), equal across sides with a non-NULL time, and the
    path has exactly one distinct digest per side, the two differing.
    """
    ix = rows_of_pairs(
        index.select("scan_uuid", "name", "type", "size_bytes", "last_modification_time"), pairs, keys
    )
    sig = F.struct("size_bytes", "last_modification_time")
    is_old = F.col("side") == "old"
    is_new = F.col("side") == "new"
    ia = ix.groupBy(*keys, "name").agg(
        F.min(F.when(is_old, sig)).alias("o_min"),
        F.max(F.when(is_old, sig)).alias("o_max"),
        F.min(F.when(is_new, sig)).alias("n_min"),
        F.max(F.when(is_new, sig)).alias("n_max"),
        F.bool_and(F.col("type") == "f").alias("all_files"),
    )
    ia = ia.where(
        F.col("all_files")
        & (F.col("o_min") == F.col("o_max"))
        & (F.col("n_min") == F.col("n_max"))
        & (F.col("o_min") == F.col("n_min"))
        & F.col("n_min.last_modification_time").isNotNull()
    ).select(*keys, "name", F.col("n_min.size_bytes").alias("size_bytes"),
             F.col("n_min.last_modification_time").alias("last_modification_time"))
    cs = rows_of_pairs(checksums.select("scan_uuid", "name", "checksum"), pairs, keys)
    ca = cs.groupBy(*keys, "name").agg(
        F.min(F.when(is_old, F.col("checksum"))).alias("old_checksum"),
        F.max(F.when(is_old, F.col("checksum"))).alias("o_cmax"),
        F.min(F.when(is_new, F.col("checksum"))).alias("new_checksum"),
        F.max(F.when(is_new, F.col("checksum"))).alias("n_cmax"),
    ).where(
        (F.col("old_checksum") == F.col("o_cmax"))
        & (F.col("new_checksum") == F.col("n_cmax"))
        & (F.col("old_checksum") != F.col("new_checksum"))
    )
    return ia.join(ca, [*keys, "name"]).select(
        *keys, "name", "size_bytes", "last_modification_time", "old_checksum", "new_checksum"
    )


def _single_rows(index: DataFrame, pairs: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per pair and name, the old and new index row when each side holds exactly one distinct row."""
    rows = rows_of_pairs(index, pairs, keys).distinct()
    is_old = F.col("side") == "old"
    is_new = F.col("side") == "new"
    row = F.struct(*columns)
    agg = rows.groupBy(*keys, "name").agg(
        F.count(F.when(is_old, 1)).alias("n_old"),
        F.count(F.when(is_new, 1)).alias("n_new"),
        F.max(F.when(is_old, row)).alias("o"),
        F.max(F.when(is_new, row)).alias("n"),
    )
    return agg.where("n_old = 1 AND n_new = 1")


def owner_changes(index: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Names whose user or group id changed, with old and new ids and stored user names."""
    s = _single_rows(index, pairs, keys, ["user_id", "group_id", "user_name"])
    return s.where(
        ~F.col("o.user_id").eqNullSafe(F.col("n.user_id")) | ~F.col("o.group_id").eqNullSafe(F.col("n.group_id"))
    ).select(
        *keys,
        "name",
        F.col("o.user_id").alias("old_user_id"),
        F.col("n.user_id").alias("new_user_id"),
        F.col("o.group_id").alias("old_group_id"),
        F.col("n.group_id").alias("new_group_id"),
        F.col("o.user_name").alias("old_user_name"),
        F.col("n.user_name").alias("new_user_name"),
    )


_COMPARED = ["group_id", "permissions_num", "symlink_target", "type", "user_id"]


def same_digest_sets(checksums: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per pair and name having checksums: ``same`` when both sides hold the same digest set."""
    cs = rows_of_pairs(checksums.select("scan_uuid", "name", "checksum"), pairs, keys)
    per_digest = cs.groupBy(*keys, "name", "checksum").agg(
        F.bool_or(F.col("side") == "old").alias("in_old"),
        F.bool_or(F.col("side") == "new").alias("in_new"),
    )
    return per_digest.groupBy(*keys, "name").agg(
        F.bool_and(F.col("in_old") & F.col("in_new")).alias("same"),
        F.bool_or(F.col("in_new") & ~F.col("in_old")).alias("new_digest"),
    )


def metadata_only_changes(index: DataFrame, checksums: DataFrame, pairs: DataFrame,
                          keys: Sequence[str]) -> DataFrame:
    """Names whose mode, owner, link target or type changed while the digest set stayed the same."""
    s = _single_rows(index, pairs, keys, _COMPARED)
    diffs = F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in _COMPARED])
    changed = F.array_join(F.array_compact(diffs), ",")
    s = s.withColumn("changed", changed).where(F.col("changed") != "")
    digests = same_digest_sets(checksums, pairs, keys)
    joined = s.join(digests, [*keys, "name"], "left").where(F.coalesce(F.col("same"), F.lit(True)))
    return joined.select(
        *keys,
        "name",
        F.col("o.permissions_num").alias("old_permissions_num"),
        F.col("n.permissions_num").alias("new_permissions_num"),
        F.col("o.user_id").alias("old_user_id"),
        F.col("n.user_id").alias("new_user_id"),
        "changed",
    )


def new_privileged_files(index: DataFrame, checksums: DataFrame, pairs: DataFrame,
                         keys: Sequence[str]) -> DataFrame:
    """Setuid or setgid regular files that are new, newly privileged or changed in content."""
    ix = rows_of_pairs(index.select("scan_uuid", "name", "type", "permissions_num"), pairs, keys)
    special = has_bit(F.col("permissions_num"), SETUID) | has_bit(F.col("permissions_num"), SETGID)
    is_old = F.col("side") == "old"
    is_new = F.col("side") == "new"
    qualifying = is_new & (F.col("type") == "f") & special
    agg = ix.groupBy(*keys, "name").agg(
        F.max(F.when(qualifying, F.col("permissions_num"))).alias("permissions_num"),
        F.count(F.when(is_old, 1)).alias("n_old"),
        F.bool_or(is_old & special).alias("was_special"),
    ).where(F.col("permissions_num").isNotNull())
    digests = same_digest_sets(checksums, pairs, keys).select(*keys, "name", "new_digest")
    joined = agg.join(digests, [*keys, "name"], "left")
    reason = (
        F.when(F.col("n_old") == 0, F.lit("new"))
        .when(~F.coalesce(F.col("was_special"), F.lit(False)), F.lit("mode"))
        .when(F.coalesce(F.col("new_digest"), F.lit(False)), F.lit("content"))
    )
    return joined.select(*keys, "name", "permissions_num", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
