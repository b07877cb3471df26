"""Walking and hashing a real tree built in a fresh temporary folder."""

import hashlib
import os

from pyspark.sql import functions as F

from scanledger.operators import diffs
from scanledger.sinks.store import read_store_table
from scanledger.sources import tree


def build(root):
    os.makedirs(f"{root}/sub/deep")
    os.makedirs(f"{root}/.dir")
    os.makedirs(f"{root}/emptydir")
    files = {"a.txt": b"alpha\n", "sub/deep/b.txt": b"beta\n", "empty": b"", ".hidden": b"h", "_under": b"u",
             ".dir/x": b"x", "two  spaces": b"2", "quote\"d": b"q", "café": b"c", "big": b"z" * (3 << 20)}
    for rel, data in files.items():
        with open(f"{root}/{rel}", "wb") as fh:
            fh.write(data)
    os.link(f"{root}/a.txt", f"{root}/hard")
    os.symlink("a.txt", f"{root}/link_a")
    os.symlink("sub", f"{root}/link_sub")
    os.symlink(".", f"{root}/link_dot")
    os.symlink("nowhere", f"{root}/link_none")
    os.mkfifo(f"{root}/pipe")
    return files


def test_walk_lists_everything_and_hashes_files(spark, tmp_path):
    root = str(tmp_path / "t")
    os.makedirs(root)
    files = build(root)
    entries, errors = tree.scan_metadata(spark, [root])
    got = {r.name[len(root):]: r for r in entries.collect()}
    assert got[""].depth_in_tree == 0 and got[""].type == "d"
    assert got["/sub/deep/b.txt"].depth_in_tree == 3
    assert got["/link_a"].type == "l" and got["/link_a"].symlink_target == "a.txt"
    assert got["/pipe"].type == "p" and got["/emptydir"].type == "d"
    assert got["/hard"].inode_number == got["/a.txt"].inode_number and got["/hard"].hardlinks_count == 2
    assert "/link_sub/deep" not in got and "/link_dot/a.txt" not in got
    assert errors.count() == 0
    sums, errs = tree.scan_checksums(spark, entries.where(F.col("type") == "f"))
    by_name = {r.name[len(root):]: r.checksum for r in sums.collect()}
    for rel, data in files.items():
        assert by_name["/" + rel] == hashlib.md5(data).hexdigest()
    assert by_name["/hard"] == by_name["/a.txt"] == "9f9f90dbe3e5ee1218c86b8839db1995"
    assert by_name["/empty"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert "/pipe" not in by_name and "/link_a" not in by_name


def test_two_scans_give_the_expected_diff(spark, tmp_path):
    root = str(tmp_path / "t")
    os.makedirs(root)
    build(root)
    store = str(tmp_path / "store")
    first = tree.run_scan(spark, [root], store, "tree.example")
    st = os.stat(f"{root}/sub/deep/b.txt")
    with open(f"{root}/sub/deep/b.txt", "wb") as fh:
        fh.write(b"BETA\n")
    os.utime(f"{root}/sub/deep/b.txt", ns=(st.st_atime_ns, st.st_mtime_ns))
    os.remove(f"{root}/empty")
    with open(f"{root}/new", "wb") as fh:
        fh.write(b"n")
    os.chmod(f"{root}/.hidden", 0o600)
    second = tree.run_scan(spark, [root], store, "tree.example")
    pair = spark.createDataFrame([(first, second)], "previous_scan_uuid string, scan_uuid string")
    names = diffs.changed_names(read_store_table(spark, store, "fs_checksum"), pair, [])
    assert sorted(r.name[len(root):] for r in names.collect()) == ["/empty", "/new", "/sub/deep/b.txt"]
    assert read_store_table(spark, store, "fs_scan_history").count() == 2


def test_exclusions_drop_only_what_they_match(spark, tmp_path):
    root = str(tmp_path / "tree")
    for name in ("srv/x/f", "srv/keep", "swap/in/f", "dev/sda", "dev/d/e"):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        open(f"{root}/{name}", "w").close()
    open(os.fsencode(root) + b"/bad\xff", "w").close()  # made up: not valid UTF-8
    entries, errors = tree.scan_metadata(spark, [root], exclude=[f"{root}/srv/x", f"{root}/swap", f"{root}/dev/*"])
    assert sorted(r["name"].removeprefix(root) for r in entries.collect()) == [
        "", "/dev", "/srv", "/srv/keep", "/srv/x/f", "/swap/in", "/swap/in/f"]
    assert [(r["name"], r["stage"]) for r in errors.collect()] == [(f"{root}/bad\\xff", "name")]


def test_odd_names_and_link_targets_do_not_stop_a_scan(spark, tmp_path):
    # Made-up names: bytes that aren't UTF-8, tabs and newlines.
    root = os.fsencode(tmp_path / "tree")
    os.makedirs(root + b"/sub\ttab")
    os.symlink(b"gone\xff\tx", root + b"/link")
    os.symlink(b"/caf\xe9", root + b"/sub\ttab/li\nnk")
    for name in (b"/a\tb\xff", b"/sub\ttab/bad\xfe", b"/fine"):
        open(root + name, "w").close()
    shown = os.fsdecode(root)
    entries, errors = tree.scan_metadata(spark, [shown])
    assert {r.name.removeprefix(shown): r.symlink_target for r in entries.collect()} == {
        "": "", "/sub\ttab": "", "/link": "gone\\xff\tx", "/sub\ttab/li\nnk": "/caf\\xe9", "/fine": ""}
    assert sorted(tuple(r) for r in errors.collect()) == [
        (f"{shown}/a\tb\\xff", "name", "not valid UTF-8"), (f"{shown}/sub\ttab/bad\\xfe", "name", "not valid UTF-8")]


def test_rounds_follow_the_number_of_entries_not_the_depth(spark, tmp_path, monkeypatch):
    deep = str(tmp_path / "deep") + "/d" * 40
    os.makedirs(deep)
    for i in range(30):
        os.makedirs(f"{tmp_path}/deep/wide{i}/x")
    folders = []
    monkeypatch.setattr(tree, "fresh_folder", lambda spark, purpose: folders.append(f"{tmp_path}/{purpose}{len(folders)}") or folders[-1])

    def walk(**limits):
        names = sorted(r.name for r in tree.scan_metadata(spark, [f"{tmp_path}/deep"], **limits)[0].collect())
        return names, len([name for name in os.listdir(folders[-1]) if name.startswith("round=")])

    names, rounds = walk()
    assert rounds == 2 and len(names) == 1 + 40 + 60 and names[1] == f"{tmp_path}/deep/d"
    assert walk(entries_per_task=10)[0] == names
    assert walk(entries_per_task=10)[1] < 10


def test_no_task_hashes_more_than_its_share_and_one_file(spark):
    sizes = [10_000_000 if i == 7 else (i * 7919) % 100_000 for i in range(3000)]
    files = spark.createDataFrame([(f"/f{i}", size) for i, size in enumerate(sizes)] + [("/unknown", None)], "name string, size_bytes long")
    dealt = tree.dealt_by_size(files, 8).withColumn("task", F.spark_partition_id()).join(files, "name")
    cost = F.sum(F.coalesce("size_bytes", F.lit(0)) + tree.OPENING_BYTES)
    rows = dealt.groupBy("task").agg(cost.alias("cost"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in rows) == 3001 and len(rows) == 8
    assert max(r.cost for r in rows) <= sum(r.cost for r in rows) / 8 + 10_000_000 + tree.OPENING_BYTES
    assert sorted(r.cost for r in rows)[-2] <= sum(r.cost for r in rows) / 8 + 100_000 + tree.OPENING_BYTES
