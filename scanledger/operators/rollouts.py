"""Changes seen across the fleet, and the way back from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.operators.diffs import rows_of_pairs
from scanledger.operators.history import last_two_per_host

#: What a rollback restores of an entry, beside its content.
KIND = ["type", "symlink_target"]
ACCESS = ["permissions_num", "user_id", "group_id"]


def track_rollouts(checksums: DataFrame, history: DataFrame) -> DataFrame:
    """Per path and change of its digest: the hosts that made it, still lack it or went back.

    A host makes a change in the scan whose digest differs from that of its last earlier scan holding
    the path.  An update reaches many hosts and leaves few behind; a lone edit stays with one.  Hosts
    are counted by digest and by change, so that no change meets every host that lacks it.
    """
    scans = history.select("scan_uuid", "id", "hostname").distinct()
    rows = checksums.select("scan_uuid", "name", "checksum").join(scans, "scan_uuid")
    held = rows.groupBy("hostname", "name", "id").agg(F.max("checksum").alias("checksum"))
    in_order = Window.partitionBy("hostname", "name").orderBy("id")
    made = held.withColumn("old_checksum", F.lag("checksum").over(in_order)).where("old_checksum <> checksum").groupBy(
        "hostname", "name", "old_checksum", F.col("checksum").alias("new_checksum")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    latest = rows.groupBy("hostname").agg(F.max("id").alias("id"))
    now = held.join(latest, ["hostname", "id"]).select("hostname", "name", F.col("checksum").alias("now_checksum"))
    holders = now.groupBy("name", F.col("now_checksum").alias("old_checksum")).agg(F.count("*").alias("holders"))
    changes = made.join(now, ["hostname", "name"], "left").groupBy("name", "old_checksum", "new_checksum").agg(
        F.count("*").alias("hosts"), F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"),
        F.min(F.struct("first_id", "hostname"))["hostname"].alias("first_hostname"),
        F.count(F.when(F.col("now_checksum") == F.col("old_checksum"), 1)).alias("reverted"))
    return changes.join(holders, ["name", "old_checksum"], "left").select(
        "name", "old_checksum", "new_checksum", "hosts", "first_id", "last_id", "first_hostname",
        (F.coalesce("holders", F.lit(0)) - F.col("reverted")).alias("behind"), "reverted")


def plan_rollback(index: DataFrame, checksums: DataFrame, history: DataFrame) -> DataFrame:
    """What to do on each host, and in which order, to bring it back to the scan before its last one.

    Actions are ``delete``, ``create``, ``replace`` (another type, link target or content), ``adjust``
    (another mode or owner) and ``check`` (a file whose content can't be compared).  Steps up to 0
    delete, from the deepest path up; later ones go from the top down, so that a directory is there
    before its contents.  Only scans that have entries count.
    """
    present = history.join(index.select("scan_uuid").distinct(), "scan_uuid", "left_semi")
    pairs = last_two_per_host(present.select("hostname", "id", "scan_uuid").distinct(), include_single=False)
    columns = [*KIND, *ACCESS]
    listed = rows_of_pairs(index.select("scan_uuid", "name", *columns, F.lit(True).alias("listed")), pairs, ["hostname"])
    hashed = rows_of_pairs(checksums.select("scan_uuid", "name", "checksum"), pairs, ["hostname"])
    both = listed.unionByName(hashed, allowMissingColumns=True).groupBy("hostname", "name").agg(*[
        F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
        for side in ("old", "new") for c in ("listed", "checksum", *columns)])

    def differs(names: list[str]) -> Column:
        return ~F.forall(F.array(*[F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in names]), lambda same: same)

    lacks_digest = F.col("old_checksum").isNull() | F.col("new_checksum").isNull()
    action = (F.when(F.col("old_listed").isNull(), F.lit("delete")).when(F.col("new_listed").isNull(), F.lit("create"))
              .when(differs(KIND) | F.coalesce(F.col("old_checksum") != F.col("new_checksum"), F.lit(False)), F.lit("replace"))
              .when(differs(ACCESS), F.lit("adjust")).when((F.col("old_type") == "f") & lacks_digest, F.lit("check")))
    depth = F.size(F.filter(F.split("name", "/"), lambda part: part != "")).cast("long")
    todo = both.where("old_listed OR new_listed").withColumn("action", action).where("action IS NOT NULL")
    deleted = F.col("action") == "delete"
    return todo.select("hostname", "name", "action", F.when(deleted, -depth).otherwise(depth + 1).alias("step"),
                       *[F.when(~deleted, F.col(f"old_{c}")).alias(c) for c in ("type", *ACCESS, "symlink_target", "checksum")])
