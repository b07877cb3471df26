"""Reports over the entries of scans: privileges, names, sizes, owners, links and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions import modes, paths
from scanledger.functions.times import duration_seconds
from scanledger.schemas import EMPTY_MD5

#: Where programs, libraries and settings lie that should be alike on most hosts.
SHARED_PREFIXES = ("/usr/bin/", "/usr/sbin/", "/bin/", "/usr/lib/", "/etc/")
SYSTEM_PREFIXES = ("/bin/", "/sbin/", "/usr/bin/", "/usr/sbin/", "/usr/lib/", "/etc/")

# Buckets per host for the first round of a per-host top-k, so that one huge
# host is ranked by many tasks before its short lists meet.
_TOPK_BUCKETS = 64


def _starts_with_any(col, prefixes: Sequence[str]):
    out = None
    for p in prefixes:
        c = col.startswith(p)
        out = c if out is None else out | c
    return out


def setuid_inventory(index: DataFrame) -> DataFrame:
    """Distinct setuid or setgid regular-file variants with owner and size."""
    p = F.col("permissions_num")
    suid = modes.has_bit(p, modes.SETUID)
    sgid = modes.has_bit(p, modes.SETGID)
    return (
        index.where((F.col("type") == "f") & (suid | sgid))
        .select("hostname", "name", "permissions_num", "user_id", "user_name", "size_bytes")
        .distinct()
        .select("*", suid.alias("setuid"), sgid.alias("setgid"))
    )


def risky_permissions(index: DataFrame, accounts: DataFrame) -> DataFrame:
    """World-writable files and non-sticky directories, and entries owned by unknown user ids."""
    users = (
        accounts.where(F.col("kind") == "user")
        .select("hostname", F.col("numeric_id").alias("user_id"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    rows = index.where(F.col("type").isin("f", "d")).select(
        "hostname", "name", "type", "permissions_num", "user_id"
    ).distinct()
    p = F.col("permissions_num")
    ww = modes.has_bit(p, modes.WORLD_WRITE) & ((F.col("type") == "f") | ~modes.has_bit(p, modes.STICKY))
    out = rows.join(users, ["hostname", "user_id"], "left").select(
        "hostname",
        "name",
        "permissions_num",
        "user_id",
        F.coalesce(ww, F.lit(False)).alias("world_writable"),
        F.col("known").isNull().alias("unowned"),
    )
    return out.where(F.col("world_writable") | F.col("unowned"))


def odd_names(index: DataFrame) -> DataFrame:
    """Names with control characters, edge spaces in the base name, double spaces, or case clashes."""
    names = index.select("hostname", "scan_uuid", "name").distinct()
    base = paths.basename(F.col("name"))
    clash = F.count("*").over(Window.partitionBy("scan_uuid", F.lower(F.col("name")))) > 1
    flagged = names.select(
        "hostname",
        "name",
        F.array(
            F.when(F.col("name").rlike("[\\x00-\\x1f]"), F.lit("control")),
            F.when(base.startswith(" ") | base.endswith(" "), F.lit("edge_space")),
            F.when(F.col("name").contains("  "), F.lit("double_space")),
            F.when(clash, F.lit("case_clash")),
        ).alias("issues"),
    )
    return (
        flagged.select("hostname", "name", F.explode("issues").alias("issue"))
        .where(F.col("issue").isNotNull())
        .distinct()
    )


def top_k_per_host(df: DataFrame, k: int, order: Sequence) -> DataFrame:
    """The first ``k`` rows per host under ``order``, with ``rank``.

    Ranked in two rounds: first within hash buckets of each host, then among
    the at most ``k`` survivors of every bucket, so no task sorts a whole host.
    """
    bucket = F.pmod(F.xxhash64("name"), F.lit(_TOPK_BUCKETS))
    w1 = Window.partitionBy("hostname", "bucket").orderBy(*order)
    short = df.withColumn("bucket", bucket).withColumn("r1", F.row_number().over(w1)).where(F.col("r1") <= k)
    w2 = Window.partitionBy("hostname").orderBy(*order)
    return short.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k).drop("bucket", "r1")


def largest_files(index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct (name, size) regular files per host, ties by name."""
    files = index.where(F.col("type") == "f").select("hostname", "name", "size_bytes").distinct()
    ranked = top_k_per_host(files, k, [F.desc("size_bytes"), F.asc("name")])
    return ranked.select("hostname", F.col("rank").cast("int").alias("rank"), "name", "size_bytes")


def _file_sizes(index: DataFrame) -> DataFrame:
    """One row per (host, scan, regular-file name) with its largest size."""
    return (
        index.where(F.col("type") == "f")
        .groupBy("hostname", "scan_uuid", "name")
        .agg(F.max("size_bytes").alias("size_bytes"))
    )


def extension_breakdown(index: DataFrame) -> DataFrame:
    """File counts and bytes per host and lower-cased extension ('' when there is none)."""
    files = _file_sizes(index).withColumn("extension", paths.extension(paths.basename(F.col("name"))))
    return files.groupBy("hostname", "extension").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )


def storage_by_owner(index: DataFrame) -> DataFrame:
    """Files and bytes per host and user id; hard links count their bytes once per name."""
    rows = (
        index.where(F.col("type") == "f")
        .groupBy("hostname", "user_id", "name", "size_bytes", "inode_number")
        .agg(F.min("user_name").alias("user_name"))
    )
    return rows.groupBy("hostname", "user_id").agg(
        F.min("user_name").alias("user_name"),
        F.count_distinct("name").alias("files"),
        F.sum("size_bytes").alias("bytes"),
    )


def ancestors(name):
    """Every proper ancestor directory of a path by text prefix: ``/`` and each prefix ending before a ``/``."""
    parts = F.split(name, "/")
    n = F.size(parts)
    prefixes = F.when(
        n >= 3,
        F.transform(F.sequence(F.lit(2), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/")),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(F.lit("/")), F.filter(prefixes, lambda p: p != "")))


def directory_sizes(index: DataFrame) -> DataFrame:
    """Per directory: distinct regular files below it at any depth and their bytes.

    Each file is credited to each of its ancestors (an equi-join, no range
    join); the ``/`` group grows with the host but is summed map-side.
    """
    files = _file_sizes(index).select(
        "hostname", "scan_uuid", "size_bytes", F.explode(ancestors(F.col("name"))).alias("directory")
    )
    totals = files.groupBy("hostname", "scan_uuid", "directory").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    dirs = (
        index.where(F.col("type") == "d")
        .groupBy("hostname", "scan_uuid", F.col("name").alias("directory"))
        .agg(F.min("depth_in_tree").alias("depth_in_tree"))
    )
    return dirs.join(totals, ["hostname", "scan_uuid", "directory"], "left").select(
        "hostname",
        "directory",
        "depth_in_tree",
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def duplicate_content(index: DataFrame, checksums: DataFrame) -> DataFrame:
    """Per host and digest (not the empty one), groups of at least two paths with reclaimable bytes."""
    copies = checksums.where(F.col("checksum") != EMPTY_MD5).select("hostname", "scan_uuid", "name", "checksum").distinct()
    sizes = index.groupBy("scan_uuid", "name").agg(F.max("size_bytes").alias("size_bytes"))
    agg = (
        copies.join(sizes, ["scan_uuid", "name"], "left")
        .groupBy("hostname", "checksum")
        .agg(F.count("*").alias("copies"), F.max("size_bytes").alias("size_bytes"), F.min("name").alias("first_name"))
        .where("copies >= 2")
    )
    return agg.select(
        "hostname", "checksum", "copies", "size_bytes",
        (F.col("size_bytes") * (F.col("copies") - 1)).alias("wasted_bytes"), "first_name",
    )


def stale_files(index: DataFrame, latest: DataFrame, days: int = 365) -> DataFrame:
    """Regular files whose latest access is more than ``days`` before their scan started."""
    rows = index.where(F.col("type") == "f").join(latest.select("scan_uuid", "scan_time_start"), "scan_uuid")
    agg = rows.groupBy("hostname", "name", "scan_time_start").agg(
        F.max("last_access_time").alias("last_access_time"), F.max("size_bytes").alias("size_bytes")
    )
    cutoff = F.col("scan_time_start") - F.make_dt_interval(F.lit(days))
    return agg.where(F.col("last_access_time") < cutoff).select("hostname", "name", "last_access_time", "size_bytes")


def recently_modified_system_files(index: DataFrame, latest: DataFrame, days: int = 7) -> DataFrame:
    """System files modified within ``days`` before their host's latest scan started."""
    rows = index.where(
        (F.col("type") == "f") & _starts_with_any(F.col("name"), SYSTEM_PREFIXES)
    ).join(latest.select("scan_uuid", "scan_time_start"), "scan_uuid")
    m = F.col("last_modification_time")
    s = F.col("scan_time_start")
    rows = rows.where(m.isNotNull() & (m <= s) & (m > s - F.make_dt_interval(F.lit(days))))
    return rows.groupBy("hostname", "name").agg(
        F.max("last_modification_time").alias("last_modification_time"),
        F.min("permissions_num").alias("permissions_num"),
    )


def hardlink_groups(index: DataFrame) -> DataFrame:
    """Inodes shared by at least two distinct regular-file names within a scan."""
    rows = index.where(F.col("type") == "f")
    agg = rows.groupBy("scan_uuid", "inode_number").agg(
        F.min("hostname").alias("hostname"),
        F.count_distinct("name").alias("names_seen"),
        F.max("hardlinks_count").alias("max_links"),
    )
    return agg.where("names_seen >= 2").select(
        "hostname", "scan_uuid", "inode_number", "names_seen", "max_links",
        (F.col("names_seen") == F.col("max_links")).alias("complete"),
    )


def _links(index: DataFrame) -> DataFrame:
    links = index.where(F.col("type") == "l").groupBy("hostname", "scan_uuid", "name").agg(
        F.min(F.struct("symlink_target", "parent_directory")).alias("l")
    )
    return links.select(
        "hostname", "scan_uuid", "name",
        F.col("l.symlink_target").alias("symlink_target"),
        paths.link_target(F.col("l.parent_directory"), F.col("l.symlink_target")).alias("resolved_target"),
    )


def dangling_symlinks(index: DataFrame) -> DataFrame:
    """Links whose lexically resolved target is no entry of the same scan."""
    names = index.select("scan_uuid", F.col("name").alias("resolved_target"))
    return _links(index).join(names, ["scan_uuid", "resolved_target"], "left_anti").select(
        "hostname", "scan_uuid", "name", "symlink_target", "resolved_target"
    )


def symlink_chains(index: DataFrame, max_hops: int = 40, checkpoint=None) -> DataFrame:
    """Follow each link through further links of its scan: final target, hops and status.

    One join per hop; the frontier holds only the chains still on a link.
    ``checkpoint`` (a function of a DataFrame) cuts the lineage each round.
    """
    links = _links(index).select("scan_uuid", "name", "resolved_target")
    kinds = index.groupBy("scan_uuid", "name").agg(F.bool_or(F.col("type") == "l").alias("is_link"))
    step = links.select(
        "scan_uuid", F.col("name").alias("cur"), F.col("resolved_target").alias("nxt")
    )
    start = _links(index).select(
        "hostname", "scan_uuid", "name",
        F.col("resolved_target").alias("target"),
        F.lit(1).alias("hops"),
        F.array(F.col("name")).alias("seen"),
    )
    done = None
    frontier = start
    for hop in range(1, max_hops + 1):
        k = kinds.select("scan_uuid", F.col("name").alias("target"), "is_link")
        s = frontier.join(k, ["scan_uuid", "target"], "left")
        status = (
            F.when(F.array_contains(F.col("seen"), F.col("target")), F.lit("loop"))
            .when(F.col("is_link").isNull(), F.lit("dangling"))
            .when(~F.col("is_link"), F.lit("ok"))
            .when(F.col("hops") >= max_hops, F.lit("too_deep"))
        )
        s = s.withColumn("status", status)
        finished = s.where(F.col("status").isNotNull()).select(
            "hostname", "scan_uuid", "name", F.col("target").alias("final_target"),
            F.col("hops").cast("int").alias("hops"), "status",
        )
        done = finished if done is None else done.unionByName(finished)
        cont = s.where(F.col("status").isNull()).select("hostname", "scan_uuid", "name", "target", "hops", "seen")
        nxt = cont.join(step, (cont["scan_uuid"] == step["scan_uuid"]) & (cont["target"] == step["cur"])).select(
            cont["hostname"], cont["scan_uuid"], cont["name"], step["nxt"].alias("target"),
            (cont["hops"] + 1).alias("hops"), F.concat(cont["seen"], F.array(cont["target"])).alias("seen"),
        )
        if checkpoint is not None:
            nxt = checkpoint(nxt)
            done = checkpoint(done)
        if nxt.isEmpty():
            break
        frontier = nxt
    return done


def host_growth(index: DataFrame, history: DataFrame) -> DataFrame:
    """Entries and bytes per scan with the change since the host's previous scan that had entries."""
    per_scan = index.groupBy("scan_uuid").agg(
        F.count("*").alias("entries"),
        F.coalesce(F.sum(F.when(F.col("type") == "f", F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
    )
    rows = history.select("hostname", "id", "scan_uuid", "scan_time_start").join(per_scan, "scan_uuid")
    w = Window.partitionBy("hostname").orderBy("id")
    return rows.select(
        "hostname", "id", "scan_uuid", "scan_time_start", "entries", "bytes",
        (F.col("entries") - F.lag("entries").over(w)).alias("delta_entries"),
        (F.col("bytes") - F.lag("bytes").over(w)).alias("delta_bytes"),
    )


def inventory_as_of(index: DataFrame, history: DataFrame, moment) -> DataFrame:
    """Entries of each host's newest registered scan started at or before ``moment``."""
    chosen = (
        history.where(F.col("scan_time_start") <= F.lit(moment).cast("timestamp_ntz"))
        .groupBy("hostname")
        .agg(F.max_by("scan_uuid", "id").alias("scan_uuid"), F.max("id").alias("as_of_id"))
        .select("scan_uuid", "as_of_id")
    )
    return index.join(chosen, "scan_uuid").select(
        "as_of_id", "hostname", "scan_uuid", "name", "type", "size_bytes", "permissions_num", "user_id",
        "last_modification_time",
    )


def scan_summary(index: DataFrame, checksums: DataFrame, history: DataFrame) -> DataFrame:
    """One line per registered scan: entries, files, dirs, links, bytes, checksums and duration."""
    t = F.col("type")
    ix = index.groupBy("scan_uuid").agg(
        F.count("*").alias("entries"),
        F.count(F.when(t == "f", 1)).alias("files"),
        F.count(F.when(t == "d", 1)).alias("dirs"),
        F.count(F.when(t == "l", 1)).alias("links"),
        F.sum(F.when(t == "f", F.col("size_bytes"))).alias("bytes"),
    )
    cs = checksums.groupBy("scan_uuid").agg(F.count("*").alias("checksums"))
    h = history.select(
        "id", "scan_uuid", "hostname",
        duration_seconds(F.col("scan_time_start"), F.col("scan_time_finish")).alias("duration_seconds"),
    )
    out = h.join(ix, "scan_uuid", "left").join(cs, "scan_uuid", "left")
    return out.select(
        "id", "scan_uuid", "hostname",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["entries", "files", "dirs", "links", "bytes", "checksums"]],
        "duration_seconds",
    )


def scan_consistency(index: DataFrame, checksums: DataFrame, history: DataFrame) -> DataFrame:
    """Scans that are half there: rows without a history row, or a history row without entries."""
    ix = index.groupBy("scan_uuid").agg(F.count("*").alias("index_rows"), F.min("hostname").alias("ix_host"))
    cs = checksums.groupBy("scan_uuid").agg(F.count("*").alias("checksum_rows"), F.min("hostname").alias("cs_host"))
    h = history.groupBy("scan_uuid").agg(F.min("hostname").alias("h_host"))
    allx = ix.join(cs, "scan_uuid", "full").join(h.withColumn("in_history", F.lit(True)), "scan_uuid", "full")
    out = allx.select(
        "scan_uuid",
        F.coalesce("h_host", F.least("ix_host", "cs_host")).alias("hostname"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.coalesce("index_rows", F.lit(0)).alias("index_rows"),
        F.coalesce("checksum_rows", F.lit(0)).alias("checksum_rows"),
    )
    problem = F.when(~F.col("in_history"), F.lit("unregistered")).when(F.col("index_rows") == 0, F.lit("no_data"))
    return out.withColumn("problem", problem).where(F.col("problem").isNotNull())


def exclusion_impact(index: DataFrame, rules: Sequence[tuple[int, str]]) -> DataFrame:
    """Per host and rule: entries and file bytes of the scan that the rule's glob would drop."""
    hits = F.array(
        *[F.when(paths.matches_glob(F.col("name"), p), F.struct(F.lit(rid).cast("bigint").alias("rule_id"),
                                                                 F.lit(p).alias("pattern")))
          for rid, p in rules]
    ) if rules else F.array().cast("array<struct<rule_id:bigint,pattern:string>>")
    rows = index.select("hostname", "type", "size_bytes", F.explode(F.array_compact(hits)).alias("r"))
    return rows.groupBy("hostname", "r.rule_id", "r.pattern").agg(
        F.count("*").alias("entries"),
        F.coalesce(F.sum(F.when(F.col("type") == "f", F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def tampered_system_files(checksums: DataFrame, min_hosts: int = 3) -> DataFrame:
    """System paths whose digest on a host differs from the one most hosts hold."""
    rows = checksums.where(_starts_with_any(F.col("name"), SHARED_PREFIXES)).select(
        "hostname", "name", "checksum"
    ).distinct()
    per_digest = rows.groupBy("name", "checksum").agg(F.count("*").alias("hosts"))
    common = per_digest.groupBy("name").agg(
        F.min_by(F.struct("checksum", "hosts"), F.struct(-F.col("hosts"), F.col("checksum"))).alias("c")
    ).select("name", F.col("c.checksum").alias("common_checksum"), F.col("c.hosts").alias("hosts_with_common"))
    totals = rows.select("hostname", "name").distinct().groupBy("name").agg(F.count("*").alias("hosts_total"))
    ref = common.join(totals, "name").where(F.col("hosts_total") >= min_hosts)
    return rows.join(ref, "name").where(F.col("checksum") != F.col("common_checksum")).select(
        "hostname", "name", "checksum", "common_checksum", "hosts_with_common", "hosts_total"
    )


def drift_from_reference_host(checksums: DataFrame, latest: DataFrame, reference: str) -> DataFrame:
    """Paths of the reference host's latest scan that differ or are missing on every other host."""
    rows = checksums.join(latest.select("scan_uuid"), "scan_uuid", "left_semi").select(
        "hostname", "name", "checksum"
    ).distinct()
    ref = rows.where(F.col("hostname") == reference).select("name", F.col("checksum").alias("ref_checksum"))
    ref_sets = ref.groupBy("name").agg(F.count("*").alias("n_ref"))
    others = rows.where(F.col("hostname") != reference)
    matched = others.join(ref, (others["name"] == ref["name"]) & (others["checksum"] == ref["ref_checksum"]), "left")
    host_sets = matched.groupBy(others["hostname"], others["name"]).agg(
        F.count("*").alias("n_host"), F.count("ref_checksum").alias("n_match")
    )
    differs = host_sets.join(ref_sets, "name").where(
        (F.col("n_match") != F.col("n_host")) | (F.col("n_match") != F.col("n_ref"))
    ).select("hostname", "name", F.lit("differs").alias("status"))
    # Missing: for each reference path, the other hosts that lack it.
    hosts = latest.where(F.col("hostname") != reference).agg(F.collect_set("hostname").alias("all_hosts"))
    holders = others.groupBy("name").agg(F.collect_set("hostname").alias("holders"))
    missing = (
        ref_sets.join(holders, "name", "left")
        .crossJoin(hosts)
        .select("name", F.explode(F.array_except("all_hosts", F.coalesce("holders", F.array().cast("array<string>")))).alias("hostname"))
        .select("hostname", "name", F.lit("missing").alias("status"))
    )
    return differs.unionByName(missing)
