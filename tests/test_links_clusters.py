"""Link resolution and host clusters against plain Python versions over the same rows."""

import pandas as pd
import pytest

from scanledger.operators import links
from scanledger.plans import reports


def normalize(path):
    out = []
    for p in path.split("/"):
        if p in ("", "."):
            continue
        if p == "..":
            out = out[:-1]
        else:
            out.append(p)
    return "/" + "/".join(out)


def resolve(parent, target):
    return normalize(target if target.startswith("/") else parent + "/" + target)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, data_dir):
    return f"{data_dir}/{request.param}"


def link_table(store):
    ix = pd.read_parquet(f"{store}/fs_index.parquet")
    links = ix[ix.type == "l"].sort_values(["symlink_target", "parent_directory"]).groupby(
        ["hostname", "scan_uuid", "name"], as_index=False).first()
    links["resolved"] = [resolve(p, t) for p, t in zip(links.parent_directory, links.symlink_target)]
    return ix, links


def test_dangling_symlinks(spark, store):
    ix, links = link_table(store)
    names = set(zip(ix.scan_uuid, ix.name))
    expect = sorted((s, n, r) for s, n, r in zip(links.scan_uuid, links.name, links.resolved) if (s, r) not in names)
    got = sorted((r.scan_uuid, r.name, r.resolved_target) for r in reports.dangling_symlinks(spark, store).collect())
    assert got == expect


def test_symlink_chains(spark, store):
    ix, links = link_table(store)
    is_link = ix.assign(l=ix.type == "l").groupby(["scan_uuid", "name"]).l.any().to_dict()
    step = {(s, n): r for s, n, r in zip(links.scan_uuid, links.name, links.resolved)}
    expect = []
    for s, n, r in zip(links.scan_uuid, links.name, links.resolved):
        seen, target, hops = [n], r, 1
        while True:
            if target in seen:
                status = "loop"
            elif (s, target) not in is_link:
                status = "dangling"
            elif not is_link[(s, target)]:
                status = "ok"
            elif hops >= 40:
                status = "too_deep"
            else:
                seen.append(target)
                target, hops = step[(s, target)], hops + 1
                continue
            break
        expect.append((s, n, target, hops, status))
    got = sorted((r.scan_uuid, r.name, r.final_target, r.hops, r.status)
                 for r in reports.symlink_chains(spark, store).collect())
    assert got == sorted(expect)


def test_host_content_clusters(spark, store):
    h = pd.read_parquet(f"{store}/fs_scan_history.parquet")
    latest = h.sort_values("id").groupby("hostname").tail(1)
    cs = pd.read_parquet(f"{store}/fs_checksum.parquet")
    cs = cs[cs.scan_uuid.isin(latest.scan_uuid) & (cs.checksum != "d41d8cd98f00b204e9800998ecf8427e")]
    holders = cs.groupby("checksum").hostname.apply(lambda s: sorted(set(s)))
    parent = {x: x for x in latest.hostname}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for hs in holders:
        if 2 <= len(hs) <= 5:
            for x in hs[1:]:
                a, b = find(hs[0]), find(x)
                parent[max(a, b)] = min(a, b)
    comp = {x: find(x) for x in parent}
    sizes = pd.Series(comp).value_counts().to_dict()
    expect = sorted((x, c, sizes[c]) for x, c in comp.items())
    got = sorted((r.hostname, r.cluster, r.size) for r in reports.host_content_clusters(spark, store).collect())
    assert got == expect


def final_target(links, name, met=()):
    """The final path and number of links of one link of a scan, or None for a circle."""
    if name in met:
        return None
    parent, target = links[name]
    path, count = [], 1
    for part in (target if target.startswith("/") else f"{parent}/{target}").split("/"):
        if part == "..":
            path = path[:-1]
        elif part not in ("", "."):
            path = [*path, part]
        if "/" + "/".join(path) in links:
            further = final_target(links, "/" + "/".join(path), (*met, name))
            if further is None:
                return None
            path, count = [p for p in further[0].split("/") if p], count + further[1]
    return "/" + "/".join(path), count


def expected_targets(entries):
    names, links = {}, {}
    for scan, name, kind, parent, target in sorted(entries, key=lambda r: (r[4], r[3]), reverse=True):
        names.setdefault(scan, set()).add(name)
        if kind == "l":
            links.setdefault(scan, {})[name] = (parent, target)
    out = set()
    for scan, own in links.items():
        for name in own:
            found = final_target(own, name)
            out.add((scan, name, *found, "ok" if found[0] in names[scan] else "dangling") if found else (scan, name, None, None, "loop"))
    return out


COLUMNS = ["scan_uuid", "name", "type", "parent_directory", "symlink_target"]


def test_links_through_linked_directories(spark, store):
    entries = [tuple(r) for table in ("fs_index", "image_entries")
               for r in pd.read_parquet(f"{store}/{table}.parquet", columns=COLUMNS).itertuples(index=False)]
    got = [tuple(r)[1:] for r in reports.symlink_chains_across_dirs(spark, store).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_targets(entries)


def test_long_chains_and_circles(spark):
    # Made-up links: a chain of 300, circles entered from outside, paths that climb out of linked directories.
    rows = [(f"/c{i}", f"c{i + 1}") for i in range(300)] + [("/a", "b/x"), ("/b", "a"), ("/in", "/b/../c1"), ("/self", "self"), ("/dot", "."),
                                                              ("/usr/lib", "../real/./lib"), ("/lib", "usr/lib"), ("/up", "lib/../x//y"), ("/root", "/../..")]
    rows += [(f"/d{i}/l", f"../d{i + 1}/l/l") for i in range(12)] + [("/d12/l", "/end"), ("/end/l", "/end")]
    entries = [("s", name, "l", name.rpartition("/")[0], target) for name, target in rows] + [("s", "/c300", "f", "", ""), ("s", "/real/lib", "d", "/real", "")]
    df = spark.createDataFrame([("h", *row) for row in entries], ["hostname", *COLUMNS])
    assert {tuple(r)[1:] for r in links.final_targets(df).collect()} == expected_targets(entries)
