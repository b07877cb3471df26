"""Hosts linked by rare shared contents, grouped into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.schemas import EMPTY_MD5
from scanledger.session import checkpointed

#: Links or vertices that one task handles while a graph is contracted.
ROWS_PER_TASK = 250_000


def rare_digest_links(checksums: DataFrame, min_hosts: int = 2, max_hosts: int = 5) -> DataFrame:
    """Edges (``a``, ``b``) between hosts sharing a digest held by ``min_hosts``..``max_hosts`` hosts.

    Each rare digest links its hosts as a star around the smallest of them,
    which connects the same hosts as all pairs would with fewer edges.
    """
    holders = checksums.where(F.col("checksum") != EMPTY_MD5).select("checksum", "hostname").distinct()
    rare = holders.groupBy("checksum").agg(F.count("*").alias("n"), F.min("hostname").alias("hub")).where(
        (F.col("n") >= min_hosts) & (F.col("n") <= max_hosts)
    )
    edges = holders.join(rare, "checksum").where(F.col("hostname") != F.col("hub"))
    return edges.select(F.col("hub").alias("a"), F.col("hostname").alias("b")).distinct()


def _packed(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more tasks than ``rows`` rows need; each task leaves files, however few rows it has."""
    return df.coalesce(max(1, -(-rows // ROWS_PER_TASK)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex ``v`` of the edges (``a``, ``b``) with the smallest vertex of its component.

    Each round lets every vertex point at its smallest neighbour if that is smaller than itself,
    follows the pointers to their ends by doubling, and contracts the graph to those ends.  At most
    half of the vertices are ends, so rounds grow with the logarithm of the graph, also for long
    chains; they stop when no edge is left.
    """
    links = checkpointed(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                         .where("a < b").distinct())
    size = links.count()
    links = _packed(links, size)
    labels = checkpointed(_packed(links.select(F.col("a").alias("v")).union(links.select("b")).distinct(), 2 * size)
                          .withColumn("label", F.col("v")))
    vertices = labels.count()
    while size:
        ends = checkpointed(_packed(links.groupBy(F.col("b").alias("v")).agg(F.min("a").alias("end")), size))
        while True:
            further = ends.select(F.col("v").alias("end"), F.col("end").alias("next"))
            if ends.join(further, "end", "left_semi").isEmpty():
                break
            ends = checkpointed(_packed(ends.join(further, "end", "left"), size).select("v", F.coalesce("next", "end").alias("end")))

        def moved(df: DataFrame, column: str, rows: int, ends: DataFrame = ends) -> DataFrame:
            to = ends.withColumnRenamed("v", column)
            return _packed(df.join(to, column, "left"), rows).withColumn(column, F.coalesce("end", column)).drop("end")

        labels = checkpointed(moved(labels, "label", vertices).select("v", "label"))
        links = checkpointed(_packed(
            moved(moved(links, "a", size), "b", size).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where("a < b").distinct(), size))
        size = links.count()
    return labels


def host_content_clusters(checksums: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per host: its cluster (smallest host of the component) and the cluster's size."""
    labels = connected_components(rare_digest_links(checksums)).withColumnRenamed("v", "hostname")
    placed = hosts.select("hostname").distinct().join(labels, "hostname", "left").select(
        "hostname", F.coalesce("label", "hostname").alias("cluster"))
    return placed.join(placed.groupBy("cluster").agg(F.count("*").alias("size")), "cluster").select("hostname", "cluster", "size")
