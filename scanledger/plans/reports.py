"""Read-only reports over a store folder.

Each function here is one job: ``(spark, store) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.operators import (clusters, diffs, entries, forecast, history, incidents, inventory, links, lookups, rollouts,
                                  sketches, trees)
from scanledger.plans.params import enabled_rules
from scanledger.session import checkpointed
from scanledger.sources import run_logs
from scanledger.sources.tables import Tables

PAIR_KEYS = ["hostname", "previous_scan_uuid", "scan_uuid"]
HOST_KEYS = ["hostname"]
DEFAULT_AS_OF = "2024-04-01 00:00:00"


def _latest(t: Tables) -> DataFrame:
    return history.latest_per_host(t.fs_scan_history)


def _latest_index(t: Tables) -> DataFrame:
    return entries.of_latest_scans(t.fs_index, _latest(t))


def _host_pairs(t: Tables, include_single: bool) -> DataFrame:
    return history.last_two_per_host(t.fs_scan_history, include_single).select(
        "hostname", "previous_scan_uuid", "scan_uuid"
    )


# -- the five views and the flagship ---------------------------------------------------------

def index_last(spark: SparkSession, store: str) -> DataFrame:
    """All index entries of the newest registered scan."""
    t = Tables(spark, store)
    return entries.index_last(t.fs_index, t.fs_scan_history)


def checksum_last(spark: SparkSession, store: str) -> DataFrame:
    """All checksum rows of the newest registered scan."""
    t = Tables(spark, store)
    return entries.checksum_last(t.fs_checksum, t.fs_scan_history)


def full_report_history(spark: SparkSession, store: str, scan_uuid: str | None = None) -> DataFrame:
    """Entries of one scan joined by path to every checksum that path ever had."""
    t = Tables(spark, store)
    return lookups.full_report(entries.index_last(t.fs_index, t.fs_scan_history, scan_uuid), t.fs_checksum)


def full_report_scan(spark: SparkSession, store: str, scan_uuid: str | None = None) -> DataFrame:
    """Entries of one scan with the checksum rows of the same scan."""
    t = Tables(spark, store)
    ix = entries.index_last(t.fs_index, t.fs_scan_history, scan_uuid)
    cs = entries.checksum_last(t.fs_checksum, t.fs_scan_history, scan_uuid)
    return lookups.full_report(ix, cs, same_scan=True)


def scan_history_extended(spark: SparkSession, store: str) -> DataFrame:
    """Scan history with whole seconds, minutes and hours per scan."""
    return history.scan_durations(Tables(spark, store).fs_scan_history)


def checksum_diff_last(spark: SparkSession, store: str) -> DataFrame:
    """Paths whose content differs between the newest scan and the one registered before it."""
    t = Tables(spark, store)
    pair = history.newest_pair(t.fs_scan_history)
    return diffs.changed_names(entries.of_pair(t.fs_checksum, pair), pair, [])


def version_counts(spark: SparkSession, store: str, previous: str | None = None,
                   current: str | None = None) -> DataFrame:
    """Checksum rows per path and digest over two scans (default: the newest two)."""
    t = Tables(spark, store)
    pair = _chosen_pair(t, previous, current)
    scans = diffs.pair_sides(pair, []).select(F.col("side_scan").alias("scan_uuid"))
    return diffs.version_counts(entries.of_pair(t.fs_checksum, pair), scans)


def _chosen_pair(t: Tables, previous: str | None, current: str | None) -> DataFrame:
    if previous is None or current is None:
        return history.newest_pair(t.fs_scan_history)
    return t.spark.createDataFrame([(previous, current)], "previous_scan_uuid string, scan_uuid string")


def diff_two_scans(spark: SparkSession, store: str, previous: str | None = None,
                   current: str | None = None) -> DataFrame:
    """Paths whose content differs between two chosen scans (default: the newest two)."""
    t = Tables(spark, store)
    pair = _chosen_pair(t, previous, current)
    return diffs.changed_names(entries.of_pair(t.fs_checksum, pair), pair, [])


def changed_paths(spark: SparkSession, store: str) -> DataFrame:
    """Flagship: per host, paths whose content differs between its last two registered scans."""
    t = Tables(spark, store)
    return diffs.changed_names(t.fs_checksum, _host_pairs(t, True), HOST_KEYS)


def changed_paths_detail(spark: SparkSession, store: str) -> DataFrame:
    """Per host, each changed path of its last two scans with change kind and both digests."""
    t = Tables(spark, store)
    return diffs.changed_detail(t.fs_checksum, _host_pairs(t, False), HOST_KEYS)


def changed_paths_all_pairs(spark: SparkSession, store: str) -> DataFrame:
    """The flagship diff for every consecutive pair of scans of every host."""
    t = Tables(spark, store)
    pairs = history.consecutive_pairs(t.fs_scan_history).select(*PAIR_KEYS)
    return diffs.changed_names(t.fs_checksum, pairs, PAIR_KEYS)


def previous_scan(spark: SparkSession, store: str) -> DataFrame:
    """Baseline of every registered scan, on any host and on the same host."""
    return history.previous_scan(Tables(spark, store).fs_scan_history)


def track_rollouts(spark: SparkSession, store: str) -> DataFrame:
    """Every content change of a path with the hosts that made it, still lack it or went back."""
    t = Tables(spark, store)
    return rollouts.track_rollouts(t.fs_checksum, t.fs_scan_history)


def plan_rollback(spark: SparkSession, store: str) -> DataFrame:
    """The ordered work that brings each host back to the scan before its last one."""
    t = Tables(spark, store)
    return rollouts.plan_rollback(t.fs_index, t.fs_checksum, t.fs_scan_history)


def churn_per_scan(spark: SparkSession, store: str) -> DataFrame:
    """Added, removed, modified and unchanged paths of every scan against its host's previous scan."""
    t = Tables(spark, store)
    pairs = history.consecutive_pairs(t.fs_scan_history)
    c = diffs.churn(t.fs_checksum, pairs.select(*PAIR_KEYS), PAIR_KEYS)
    return c.join(pairs.select("scan_uuid", "previous_scan_uuid", "id"), ["scan_uuid", "previous_scan_uuid"]).select(
        "id", "hostname", "scan_uuid", "previous_scan_uuid", "added", "removed", "modified", "unchanged"
    )


def churn_by_directory(spark: SparkSession, store: str) -> DataFrame:
    """Changed-path counts per host, top-level directory and change kind (last two scans)."""
    from scanledger.functions.paths import top_directory

    d = changed_paths_detail(spark, store)
    return d.groupBy("hostname", top_directory(F.col("name")).alias("top"), "change").agg(
        F.count("*").alias("paths")
    )


def detect_moves(spark: SparkSession, store: str) -> DataFrame:
    """Files moved or renamed between consecutive scans of a host."""
    t = Tables(spark, store)
    pairs = history.consecutive_pairs(t.fs_scan_history).select(*PAIR_KEYS)
    return diffs.moves(t.fs_checksum, pairs, PAIR_KEYS)


def disguised_edits(spark: SparkSession, store: str) -> DataFrame:
    """Content changes that kept size and modification time, between consecutive scans."""
    t = Tables(spark, store)
    pairs = history.consecutive_pairs(t.fs_scan_history).select(*PAIR_KEYS)
    return diffs.disguised_edits(t.fs_index, t.fs_checksum, pairs, PAIR_KEYS)


def metadata_only_changes(spark: SparkSession, store: str) -> DataFrame:
    """Mode, owner or link-target changes with unchanged content, between a host's last two scans."""
    t = Tables(spark, store)
    return diffs.metadata_only_changes(t.fs_index, t.fs_checksum, _host_pairs(t, False), HOST_KEYS)


def owner_changes(spark: SparkSession, store: str) -> DataFrame:
    """Files whose owning user or group changed between a host's last two scans."""
    t = Tables(spark, store)
    return diffs.owner_changes(t.fs_index, _host_pairs(t, False), HOST_KEYS)


def new_privileged_files(spark: SparkSession, store: str) -> DataFrame:
    """Setuid or setgid files new, newly privileged or changed since the host's previous scan."""
    t = Tables(spark, store)
    return diffs.new_privileged_files(t.fs_index, t.fs_checksum, _host_pairs(t, False), HOST_KEYS)


# -- entries -------------------------------------------------------------------------------

def committed_index(spark: SparkSession, store: str) -> DataFrame:
    """Index rows of registered scans only."""
    t = Tables(spark, store)
    return entries.committed(t.fs_index, t.fs_scan_history)


def exclude_paths(spark: SparkSession, store: str) -> DataFrame:
    """Index rows matching no enabled exclusion glob."""
    t = Tables(spark, store)
    return entries.exclude_paths(t.fs_index, [p for _, p in enabled_rules(t.exclude_rules)])


def exclusion_impact(spark: SparkSession, store: str) -> DataFrame:
    """Entries and bytes of each host's latest scan that every enabled rule would drop."""
    t = Tables(spark, store)
    return inventory.exclusion_impact(_latest_index(t), enabled_rules(t.exclude_rules))


def regular_files(spark: SparkSession, store: str) -> DataFrame:
    """The regular files of every scan."""
    return entries.regular_files(Tables(spark, store).fs_index)


def path_attributes(spark: SparkSession, store: str) -> DataFrame:
    """Depth, base name and parent directory derived from each path and its scan root."""
    return entries.path_attributes(Tables(spark, store).fs_index)


def mode_attributes(spark: SparkSession, store: str) -> DataFrame:
    """Permission text and type letter derived from each entry's numeric mode."""
    return entries.mode_attributes(Tables(spark, store).fs_index)


def resolve_owners(spark: SparkSession, store: str) -> DataFrame:
    """Owner and group names of every entry from its host's account table."""
    t = Tables(spark, store)
    return entries.resolve_owners(t.fs_index, t.host_accounts)


# -- lookups -------------------------------------------------------------------------------

def find_by_checksum(spark: SparkSession, store: str) -> DataFrame:
    """Every host, scan and path holding a watched digest."""
    t = Tables(spark, store)
    return lookups.find_by_checksum(t.fs_checksum, t.digest_watchlist)


def find_by_path(spark: SparkSession, store: str) -> DataFrame:
    """Checksums of watched paths in every scan (or on the entry's host only)."""
    t = Tables(spark, store)
    return lookups.find_by_path(t.fs_checksum, t.path_watchlist)


def file_timeline(spark: SparkSession, store: str) -> DataFrame:
    """Content history of every watched path on every host."""
    t = Tables(spark, store)
    return lookups.file_timeline(t.fs_checksum, t.fs_scan_history, t.path_watchlist)


def watch_hits_by_host(spark: SparkSession, store: str) -> DataFrame:
    """Per host and watched digest: first and last sighting, scans, paths, presence in the latest scan."""
    t = Tables(spark, store)
    return lookups.watch_hits_by_host(t.fs_checksum, t.fs_scan_history, t.digest_watchlist, _latest(t))


def missing_watched_paths(spark: SparkSession, store: str) -> DataFrame:
    """Watched paths absent from the latest scan of a host they apply to."""
    t = Tables(spark, store)
    latest = _latest(t).select("hostname", "scan_uuid")
    w = t.path_watchlist
    hosts = latest.select("hostname")
    # Entries for one host meet that host by equality; entries for every host
    # are a list in one row, attached to each host.
    specific = w.where(F.col("hostname").isNotNull()).join(hosts, "hostname")
    listed = w.where(F.col("hostname").isNull()).agg(F.collect_list(F.struct("entry_id", "name", "reason")).alias("items"))
    general = hosts.crossJoin(listed).select("hostname", F.explode("items").alias("e")).select("hostname", "e.*")
    applicable = specific.select("hostname", "entry_id", "name", "reason").unionByName(general)
    applicable = applicable.join(latest, "hostname")
    present = _latest_index(t).select("scan_uuid", "name")
    return applicable.join(present, ["scan_uuid", "name"], "left_anti").select("hostname", "entry_id", "name", "reason")


def orphan_checksums(spark: SparkSession, store: str) -> DataFrame:
    """Checksum rows whose path is missing from the same scan's index."""
    t = Tables(spark, store)
    return lookups.orphan_checksums(t.fs_index, t.fs_checksum)


def unhashed_files(spark: SparkSession, store: str) -> DataFrame:
    """Regular files listed in a scan that got no checksum in it."""
    t = Tables(spark, store)
    return lookups.unhashed_files(t.fs_index, t.fs_checksum)


def digest_first_seen(spark: SparkSession, store: str) -> DataFrame:
    """For each digest, the first registered scan, host and path holding it."""
    t = Tables(spark, store)
    return lookups.digest_first_seen(t.fs_checksum, t.fs_scan_history)


def volatile_files(spark: SparkSession, store: str) -> DataFrame:
    """Paths whose content changed over the registered scans of their host."""
    t = Tables(spark, store)
    return lookups.volatile_files(t.fs_checksum, t.fs_scan_history)


def content_spread(spark: SparkSession, store: str) -> DataFrame:
    """Per digest: hosts, scans, paths and rows holding it."""
    return lookups.content_spread(Tables(spark, store).fs_checksum)


# -- latest-scan inventories ---------------------------------------------------------------

def setuid_inventory(spark: SparkSession, store: str) -> DataFrame:
    """Setuid and setgid regular files of each host's latest scan."""
    return inventory.setuid_inventory(_latest_index(Tables(spark, store)))


def risky_permissions(spark: SparkSession, store: str) -> DataFrame:
    """World-writable entries and entries owned by unknown ids, latest scans."""
    t = Tables(spark, store)
    return inventory.risky_permissions(_latest_index(t), t.host_accounts)


def odd_names(spark: SparkSession, store: str) -> DataFrame:
    """Names that break text tools, latest scans."""
    return inventory.odd_names(_latest_index(Tables(spark, store)))


def largest_files(spark: SparkSession, store: str) -> DataFrame:
    """The ten largest regular files of each host's latest scan."""
    return inventory.largest_files(_latest_index(Tables(spark, store)))


def extension_breakdown(spark: SparkSession, store: str) -> DataFrame:
    """File counts and bytes by extension per host, latest scan."""
    return inventory.extension_breakdown(_latest_index(Tables(spark, store)))


def storage_by_owner(spark: SparkSession, store: str) -> DataFrame:
    """Bytes and files per owner on each host's latest scan."""
    return inventory.storage_by_owner(_latest_index(Tables(spark, store)))


def directory_sizes(spark: SparkSession, store: str) -> DataFrame:
    """Bytes and files under every directory of each host's latest scan."""
    return inventory.directory_sizes(_latest_index(Tables(spark, store)))


def duplicate_content(spark: SparkSession, store: str) -> DataFrame:
    """Paths with identical content within each host's latest scan."""
    t = Tables(spark, store)
    latest = _latest(t)
    return inventory.duplicate_content(
        entries.of_latest_scans(t.fs_index, latest), entries.of_latest_scans(t.fs_checksum, latest)
    )


def stale_files(spark: SparkSession, store: str) -> DataFrame:
    """Regular files not accessed for over a year before their host's latest scan."""
    t = Tables(spark, store)
    return inventory.stale_files(t.fs_index, _latest(t))


def recently_modified_system_files(spark: SparkSession, store: str, days: int = 7) -> DataFrame:
    """System files modified within a week before their host's latest scan."""
    t = Tables(spark, store)
    return inventory.recently_modified_system_files(t.fs_index, _latest(t), days)


def hardlink_groups(spark: SparkSession, store: str) -> DataFrame:
    """Regular files sharing an inode within a scan."""
    return inventory.hardlink_groups(Tables(spark, store).fs_index)


def dangling_symlinks(spark: SparkSession, store: str) -> DataFrame:
    """Links whose target is no entry of the same scan."""
    return inventory.dangling_symlinks(Tables(spark, store).fs_index)


def symlink_chains_across_dirs(spark: SparkSession, store: str) -> DataFrame:
    """Where every link of the scans and system images really leads, also through linked directories."""
    t, columns = Tables(spark, store), ["hostname", "scan_uuid", "name", "type", "parent_directory", "symlink_target"]
    return links.final_targets(t.fs_index.select(*columns).unionByName(t.image_entries.select(*columns)))


def symlink_chains(spark: SparkSession, store: str) -> DataFrame:
    """Every link followed through further links to its final target."""
    from scanledger.session import checkpoint_root

    checkpoint_root(spark)
    return inventory.symlink_chains(Tables(spark, store).fs_index, checkpoint=lambda d: d.checkpoint())


def host_growth(spark: SparkSession, store: str) -> DataFrame:
    """Entries and bytes per scan with the change since the host's previous scan."""
    t = Tables(spark, store)
    return inventory.host_growth(t.fs_index, t.fs_scan_history)


def inventory_as_of(spark: SparkSession, store: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    """The entries each host had at a moment (its newest scan started by then)."""
    t = Tables(spark, store)
    return inventory.inventory_as_of(t.fs_index, t.fs_scan_history, moment)


def scan_summary(spark: SparkSession, store: str) -> DataFrame:
    """One line per registered scan."""
    t = Tables(spark, store)
    return inventory.scan_summary(t.fs_index, t.fs_checksum, t.fs_scan_history)


def scan_consistency(spark: SparkSession, store: str) -> DataFrame:
    """Scans that are half there."""
    t = Tables(spark, store)
    return inventory.scan_consistency(t.fs_index, t.fs_checksum, t.fs_scan_history)


def history_anomalies(spark: SparkSession, store: str) -> DataFrame:
    """Suspect scan history rows."""
    return history.history_anomalies(Tables(spark, store).fs_scan_history)


def scan_gaps(spark: SparkSession, store: str) -> DataFrame:
    """Consecutive scans of a host more than seven days apart."""
    return history.scan_gaps(Tables(spark, store).fs_scan_history)


def tampered_system_files(spark: SparkSession, store: str) -> DataFrame:
    """System files whose content differs from what most hosts hold."""
    t = Tables(spark, store)
    return inventory.tampered_system_files(entries.of_latest_scans(t.fs_checksum, _latest(t)))


def drift_from_reference_host(spark: SparkSession, store: str, reference: str | None = None) -> DataFrame:
    """Paths of a golden host's latest scan that differ or are missing elsewhere.

    Without ``reference`` the smallest registered host name is the golden host.
    """
    t = Tables(spark, store)
    latest = _latest(t)
    if reference is None:
        reference = t.fs_scan_history.agg(F.min("hostname")).first()[0]
    return inventory.drift_from_reference_host(t.fs_checksum, latest, reference)


def host_content_clusters(spark: SparkSession, store: str) -> DataFrame:
    """Hosts grouped by rare shared contents of their latest scans."""
    t = Tables(spark, store)
    latest = _latest(t)
    cs = entries.of_latest_scans(t.fs_checksum, latest)
    return clusters.host_content_clusters(cs, latest.select("hostname"))


# -- sketches and models -------------------------------------------------------------------

def approx_distinct_digests(spark: SparkSession, store: str) -> DataFrame:
    """Approximate distinct contents per host over all its scans."""
    return sketches.approx_distinct_digests(Tables(spark, store).fs_checksum)


def approx_size_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Approximate median, p90 and p99 file sizes per host, latest scan."""
    return sketches.approx_size_quantiles(_latest_index(Tables(spark, store)))


def approx_heavy_digests(spark: SparkSession, store: str) -> DataFrame:
    """The digests held by the most checksum rows, with lower-bound counts."""
    return sketches.approx_heavy_digests(Tables(spark, store).fs_checksum)


def scan_duration_forecast(spark: SparkSession, store: str) -> DataFrame:
    """Predicted scan durations learned from past scans."""
    t = Tables(spark, store)
    return forecast.scan_duration_forecast(t.fs_index, t.fs_scan_history)


def change_anomaly_scores(spark: SparkSession, store: str) -> DataFrame:
    """Changed files of each host's last two scans ranked by how unusual the change is."""
    from scanledger.functions.paths import parent_directory

    t = Tables(spark, store)
    now = changed_paths_detail(spark, store).withColumn("directory", parent_directory(F.col("name")))
    pairs = history.consecutive_pairs(t.fs_scan_history).select(*PAIR_KEYS)
    past = diffs.changed_detail(t.fs_checksum, pairs, PAIR_KEYS).withColumn(
        "directory", parent_directory(F.col("name"))
    )
    return forecast.change_anomaly_scores(now, past)


# -- run logs and incidents --------------------------------------------------------------------

def scan_throughput(spark: SparkSession, store: str) -> DataFrame:
    """Files listed and bytes hashed per second in each run."""
    t = Tables(spark, store)
    return incidents.scan_throughput(run_logs.parse_runs(t.run_log_lines)[0], t.fs_index, t.fs_checksum)


def storage_by_device(spark: SparkSession, store: str) -> DataFrame:
    """Bytes that each mounted device holds in its host's latest scan, hard links counted once."""
    t = Tables(spark, store)
    return incidents.storage_by_device(_latest_index(t), t.scan_mounts)


def explain_removed_paths(spark: SparkSession, store: str) -> DataFrame:
    """Why each path lost its checksum between two consecutive scans of a host."""
    t = Tables(spark, store)
    errors, _ = run_logs.parse_read_errors(t.run_log_lines)
    return incidents.explain_removed_paths(t.fs_index, t.fs_checksum, history.consecutive_pairs(t.fs_scan_history), errors)


def recovery_sources(spark: SparkSession, store: str) -> DataFrame:
    """Where the former content of each host's modified and removed files still exists."""
    t = Tables(spark, store)
    return incidents.recovery_sources(changed_paths_detail(spark, store), t.fs_checksum, _latest(t), t.fs_scan_history)


def duplicate_trees(spark: SparkSession, store: str) -> DataFrame:
    """Directory trees that exist more than once across the hosts' latest scans and the system images."""
    t = Tables(spark, store)
    latest, scan = _latest(t), ["hostname", "scan_uuid"]
    columns = [*scan, "name", "type", "symlink_target"]
    images = t.image_entries
    digests = entries.of_latest_scans(t.fs_checksum, latest).select(*scan, "name", "checksum")
    return trees.duplicate_trees(
        entries.of_latest_scans(t.fs_index, latest).select(*columns).unionByName(images.select(*columns)),
        digests.unionByName(images.select(*digests.columns)))


def integrity_findings(spark: SparkSession, store: str) -> DataFrame:
    """Each path a reviewer must look at since its host's last scan, with all reasons in one row."""
    t = Tables(spark, store)
    latest, pairs = _latest(t), history.last_two_per_host(t.fs_scan_history, False).select(*PAIR_KEYS)
    sums = entries.of_latest_scans(t.fs_checksum, latest)
    changes = checkpointed(changed_paths_detail(spark, store))
    watched = t.path_watchlist.select("name", F.col("hostname").alias("only")).distinct()
    return incidents.integrity_findings(latest, {
        "watched_digest": lookups.find_by_checksum(sums, t.digest_watchlist),
        "watched_path": changes.join(watched, "name").where("only IS NULL OR only = hostname"),
        "privileged": new_privileged_files(spark, store),
        "disguised": diffs.disguised_edits(t.fs_index, t.fs_checksum, pairs, PAIR_KEYS),
        "tampered": inventory.tampered_system_files(sums),
    }, changes, sums)
