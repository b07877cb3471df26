"""Near-duplicate documents by SetSketch: exponentially spaced, truncated minima of shingle hashes.

A sketch has one register per hash function: the minimum over the document's shingles, taken as an
exponential variable and rounded to a power of ``BASE``.  Sketches of parts merge by their maxima,
and the more similar two shingle sets, the more registers agree.  The work goes as follows.

1. Equal shingle sets are one class, represented by its smallest id.
2. Bands of register values put similar classes in common bins; bins joined by common members
   give candidate groups.
3. Within a group, registers and set sizes give the joint likelihood of the similarity wanted;
   pairs for which it isn't ruled out are compared on their full shingle sets.  A document already
   linked to the group isn't compared with its other members again, so groups of thousands of
   copies don't produce all their pairs.  Large groups are cut into blocks.  All blocks meet the first
   one, and then only the members that aren't joined to the group's largest part meet the others.
4. Confirmed links make the final components.

A pair at the least similarity of 0.85 shares no bin with a probability of 2 in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.common import bound_text_batches, read, staged
from scanledger.llm.shingles import mix, shingle_set
from scanledger.operators.clusters import connected_components

REGISTERS = 256
BAND = 8
BASE = 1.1
RATE = 20.0
#: Groups with more shingles than this are cut into blocks; every text counts as some shingles more.
BLOCK_SHINGLES = 1 << 18
TEXT_SHINGLES = 200

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 1 << 31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_TERMS = _RNG.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)[:, None]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes, one byte each."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, high.size, 1024):
        np.minimum(least, (high[at : at + 1024] * _FACTORS + _TERMS).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = mix(np.arange(1, REGISTERS // BAND + 1, dtype=np.uint64))
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in batch.column(1):
            own = shingle_set(text.as_py())
            sizes.append(own.size)
            sets.append(hashlib.md5(own.tobytes()).digest() if own.size else None)
            bands.append(mix(sketch(own).view(np.uint64) ^ salts).view(np.int64) if own.size else [])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(sets, pa.binary()),
            "bands": pa.array(bands, pa.list_(pa.int64()))})


def plausible(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the other sketches may belong to sets of at least this Jaccard similarity.

    The counts of registers that are greater, smaller and equal are multinomial with probabilities
    given by the similarity and both set sizes.  A pair is ruled out if fewer registers agree than
    expected and the likelihood ratio against the observed shares is beyond e^15.
    """
    above, below = (own > others).sum(axis=1), (own < others).sum(axis=1)
    counts = np.stack([above, below, REGISTERS - above - below]).astype(float)
    u = size / (size + sizes)
    can = np.minimum(size, sizes) >= similarity * np.maximum(size, sizes)

    def greater(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    p = np.stack([greater(u - (1 - u) * similarity), greater(1 - u - u * similarity)])
    p = np.maximum(np.concatenate([p, 1 - p.sum(axis=0, keepdims=True)]), 1e-3)
    ratio = (counts * np.log(np.maximum(counts, 1e-9) / (REGISTERS * p))).sum(axis=0)
    return can & ((counts[2] >= REGISTERS * p[2]) | (ratio < 15))


def links_within(ids: list, sets: list[np.ndarray], similarity: float) -> list[tuple]:
    """Links that connect whatever is connected among these sets, each confirmed on the full sets."""
    order = sorted(range(len(ids)), key=ids.__getitem__)
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes, sketches = np.array([s.size for s in sets]), np.stack([sketch(s) for s in sets])
    left, links = np.arange(len(ids)), []
    while left.size > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and left.size:
            own = queue.pop()
            near = left[plausible(sketches[own], sets[own].size, sketches[left], sizes[left], similarity)]
            if not near.size:
                continue
            flat = np.concatenate([sets[i] for i in near])
            at = np.minimum(np.searchsorted(sets[own], flat), sets[own].size - 1)
            common = np.add.reduceat((sets[own][at] == flat).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            # In whole hundredths, so that a similarity of exactly the threshold counts.
            linked = near[100 * common >= round(100 * similarity) * (sizes[own] + sizes[near] - common)]
            links += [(ids[own], ids[i]) for i in linked.tolist()]
            queue += linked.tolist()
            left = np.setdiff1d(left, linked, assume_unique=True)
    return links


def _link_block(similarity: float):
    def link(rows: pa.Table) -> pa.Table:
        known: dict[tuple, tuple] = {}
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
            own = shingle_set(text.as_py())
            if own.size:
                known.setdefault((doc_id, hashlib.md5(own.tobytes()).digest()), (doc_id, own))
        links = links_within(*map(list, zip(*known.values())), similarity) if known else []
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return link


def near_duplicates(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of five-word shingles have this Jaccard similarity or more;
    ``component_id`` is the smallest id reachable over links.  Texts that are null or without words
    have no shingles and are linked with nothing.  Rows that repeat an id are one vertex and share
    its component; rows without an id are kept and linked with nothing.  An empty table gives no rows.
    """
    bound_text_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = staged(texts.mapInArrow(_features, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    classes = staged(features.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")), "classes")
    binned = classes.select("doc_id", F.explode("bands").alias("bin"))
    hubs = staged(binned.groupBy("bin").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
                  .select("bin", "a"), "bins")
    groups = connected_components(binned.join(hubs, "bin").select("a", F.col("doc_id").alias("b")))
    weighed = classes.select(F.col("doc_id").alias("v"), (F.col("n") + TEXT_SHINGLES).alias("weight"))
    blocks = weighed.join(groups, "v").groupBy("label").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"))
    members = staged(groups.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("v"), F.col("blocks"))), "members")

    def links(pairs: DataFrame) -> DataFrame:
        """Links among the members ``v`` of each pair ``(i, j)`` of blocks of a group."""
        return staged(pairs.withColumnRenamed("v", "doc_id").join(texts, "doc_id").groupBy("label", "i", "j")
                      .applyInArrow(_link_block(similarity), "a long, b long"), "links")

    # Every block meets the first one; that joins most copies of one text.
    others = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(F.least(F.lit(1), F.col("blocks") - 1), F.col("blocks") - 1))
    confirmed = links(members.select("v", "label", F.lit(0).alias("i"), F.explode(others).alias("j")))
    found = connected_components(confirmed)
    # In groups of several blocks, what isn't joined to the largest part then meets all blocks.
    parts = staged(members.where("blocks > 1").join(found.withColumnRenamed("label", "part"), "v", "left")
                   .withColumn("part", F.coalesce("part", "v")).join(weighed, "v"), "parts")
    largest = parts.groupBy("label", "part").agg(F.count("*").alias("n")).groupBy("label").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    left = parts.join(largest, "label").where("part != largest")
    if not left.isEmpty():
        shares = left.groupBy("label").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("shares"))
        asking = left.join(shares, "label").select("v", "label", F.pmod(F.xxhash64("v", F.lit(1)), F.col("shares")).alias("i"),
                                                   F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"))
        asked = parts.join(shares, "label").select("v", "label", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("i"), F.col("block").alias("j"))
        found = connected_components(confirmed.unionByName(links(asking.unionByName(asked).distinct())))
    placed = staged(classes.select("set_id", F.col("doc_id").alias("v")).join(found, "v", "left")
                    .select("set_id", F.coalesce("label", "v").alias("component")), "components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return features.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read(spark, folder, "documents"))
