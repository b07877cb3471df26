"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

A negative is hard for an anchor and one of its positives if its score lies in a window below the
positive's.  An anchor's windows overlap, so they aren't searched one by one: the upper limits of
its positives cut the scores into slots that don't overlap, and every row falls into one slot.

1. Blocks of anchors meet blocks of rows and keep the best positives; merged, these give the limits.
2. Blocks meet again and keep the best few rows of each slot.
3. From the lowest slot up, the best of a slot are merged with the best of all below it.  That is the
   answer for the positive whose limit closes the slot; rows below its window are left out last.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.common import staged
from scanledger.llm.whole_vectors import greatest, matrix, products

ANCHOR_BLOCK = 1024
ROW_BLOCK = 1 << 16
#: Anchors whose scores are held at once.
AT_ONCE = 32
_FOUND = "anchor_id long, slot int, vec_id long, score long"


def slots(scores: np.ndarray, limits: list[int]) -> np.ndarray:
    """The slot of each score among falling upper limits: the last limit that it doesn't exceed; -1 if there is none."""
    return len(limits) - 1 - np.searchsorted(np.array(limits[::-1], np.int64), scores)


def _compare(choose: Callable[[np.ndarray, np.ndarray, dict], list[np.ndarray]]):
    """Score a block of anchors against a block of rows; ``choose`` names the rows to keep for each slot."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [np.zeros((4, 0), np.int64)]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            ids, labels, others = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"))
            own, about = matrix(anchors.column("vector")), anchors.drop_columns("vector").to_pylist()
            for at in range(0, len(own), AT_ONCE):
                for anchor, scores in zip(about[at : at + AT_ONCE], products(own[at : at + AT_ONCE], others)):
                    same = np.where(ids == anchor["vec_id"], -1, labels == anchor["label"])
                    for slot, found in enumerate(choose(scores, same, anchor)):
                        out.append(np.stack([np.full(found.size, anchor["vec_id"]), np.full(found.size, slot), ids[found], scores[found]]))
        anchor_id, slot, vec_id, score = np.concatenate(out, axis=1)
        return pa.table({"anchor_id": anchor_id, "slot": slot.astype(np.int32), "vec_id": vec_id, "score": score})

    return compare


def _meet(anchors: DataFrame, rows: DataFrame, choose: Callable, keep: int) -> DataFrame:
    """The best ``keep`` rows for each anchor and slot, over all blocks."""
    anchor_blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    row_blocks = max(1, math.ceil(rows.count() / ROW_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    found = (dealt(anchors, "i", anchor_blocks, "j", row_blocks).groupBy("i", "j", "dims")
             .cogroup(dealt(rows, "j", row_blocks, "i", anchor_blocks).groupBy("i", "j", "dims"))
             .applyInArrow(_compare(choose), _FOUND))
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= keep)


def _suffixes(found: Column, count: int, keep: int) -> Column:
    """For each slot, last one first: the best rows of it and all later ones, as (minus score, id)."""
    none = F.expr("CAST(array() AS ARRAY<STRUCT<less: BIGINT, vec_id: BIGINT>>)")

    def merged(best: Column, slot: int) -> Column:
        own = F.transform(F.filter(found, lambda x: x.slot == slot), lambda x: F.struct((-x.score).alias("less"), x.vec_id.alias("vec_id")))
        return F.slice(F.array_sort(F.concat(best, own)), 1, keep)

    answers = [none]
    for slot in reversed(range(count)):
        answers.append(merged(answers[-1], slot))
    return F.array(*reversed(answers[1:]))


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``rows`` has ``vec_id``, ``label`` (a whole number) and ``vector`` (whole numbers as doubles, see
    :mod:`whole_vectors`); ``anchors`` says which rows are anchors.  The score of a row is its inner
    product with the anchor.  An anchor's positives are the best other rows of its label.  Of the rows
    of other labels whose score is from ``low`` to ``high`` percent of the positive's, the best are
    returned: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Ties go to the smaller id.  Rows without id, label or vector take no part.  Of rows that share an
    id, the one with the smallest label and vector counts.  Vectors of different lengths are not
    compared.  An anchor without positives, or a positive without rows in its window, gives no rows.
    """
    whole = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    whole = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    whole = staged(whole.select("vec_id", "row.*"), "vectors")
    asking = whole.where(anchors).toDF(*whole.columns)

    def best_positives(scores: np.ndarray, same: np.ndarray, anchor: dict) -> list[np.ndarray]:
        return [greatest(scores, np.flatnonzero(same == 1), positives)]

    def best_of_slots(scores: np.ndarray, same: np.ndarray, anchor: dict) -> list[np.ndarray]:
        slot = np.where(same == 0, slots(scores, [high * score // 100 for score in anchor["scores"]]), -1)
        return [greatest(scores, np.flatnonzero(slot == i), negatives) for i in range(len(anchor["scores"]))]

    chosen = staged(_meet(asking, whole, best_positives, positives).select(
        F.col("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "place"), "positives")
    limits = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("scores"))
    found = _meet(asking.join(limits, "vec_id"), whole, best_of_slots, negatives)
    answers = found.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "score", "vec_id")).alias("found")).select(
        "anchor_id", _suffixes(F.col("found"), positives, negatives).alias("answers"))

    def times(score: Column, percent: int) -> Column:
        return score.cast("decimal(20,0)") * percent

    hard = F.filter(F.element_at("answers", F.col("place")), lambda x: times(-x.less, 100) >= times(F.col("positive_score"), low))
    return (chosen.join(answers, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(hard).alias("before", "negative"))
            .select("anchor_id", "positive_id", (F.col("before") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("negative.less")).alias("negative_score")))
