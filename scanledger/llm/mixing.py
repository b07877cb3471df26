"""Mixing sources to target weights that change during training (a curriculum).

Training time runs from 0 to 1 in equal phases, and each source has one weight per phase.  The
integral of its weights gives a source's share of the mix.  Its documents, in hash order and
repeated if the share exceeds its size, then supply that share: the words before a document are
the demand that must have built up when its turn comes, so inverting the cumulative demand gives
its position in training.  Sorting by position yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.common import WORD, numbered, read, running_total
from scanledger.session import checkpointed

#: Weights per phase, given in turn to the sources in order of name; their means are 5, 2 and 1.
SCHEDULES = ((4.0, 5.0, 6.0), (2.0, 2.0, 2.0), (2.0, 1.0, 0.0))


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], share: float, most: float) -> DataFrame:
    """Words that the mix wants from each source.

    ``sizes`` has ``source`` and ``source_size``.  The targets add up to ``share`` of all words, in
    proportion to each source's mean weight, but none exceeds ``most`` times its source; what a
    source can't give is shared out among the others by weight.
    """
    cycle = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    ranked = numbered(sizes, F.col("source").isNull(), F.col("source"), name="rank")
    known = checkpointed(
        ranked.withColumn("schedule", F.element_at(cycle, (F.col("rank") % len(schedules) + 1).cast("int")))
        .withColumn("weight", F.aggregate("schedule", F.lit(0.0), lambda a, x: a + x) / F.size("schedule"))
        .withColumn("limit", F.col("source_size") * most))
    wanted = share * (known.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words per unit of weight; raised until no source is above its limit
    while True:
        capped = F.col("limit") <= F.col("weight") * level
        full, weight = known.agg(F.sum(F.when(capped, F.col("limit")).otherwise(0.0)),
                                 F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        raised = (wanted - full) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return known.withColumn("target", F.least("limit", F.col("weight") * level)).drop("rank", "weight", "limit")


def position(done: Column, schedule: Column) -> Column:
    """The training time at which a source has supplied the fraction ``done`` of its share."""
    total = F.aggregate(schedule, F.lit(0.0), lambda a, x: a + x)
    start = F.struct(F.lit(0.0).alias("demand"), F.lit(0.0).alias("time"))

    def phase(state: Column, weight: Column) -> Column:
        part = weight / total
        passed = F.when(part > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (done - state["demand"]) / part))) \
            .otherwise((done > state["demand"]).cast("double"))
        return F.struct((state["demand"] + part).alias("demand"), (state["time"] + passed).alias("time"))

    return F.aggregate(schedule, start, phase)["time"] / F.size(schedule)


def mix(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = 1.5,
        most: int = 2, keep: Sequence[str] = ("*",)) -> DataFrame:
    """Decide how much of every document the mix takes, and when.

    ``docs`` has ``doc_id``, ``text`` and ``source``; its columns, or those named in ``keep``, come
    back as the struct ``row``.
    Added are ``size`` (words of the text; null: 0), ``source_size``, ``target``, ``taken`` (words
    used, repeats counted: a source's last document may be used in part, so that sources meet their
    targets to the word) and ``positions`` (one training time per use, in order).  Documents
    without words are taken never.  Equal input gives equal output, and an empty table no rows.
    """
    source = F.col("source")
    sized = docs.select(
        F.struct(*keep).alias("row"), F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("group"),  # never null, unlike the source
        F.xxhash64(F.col("doc_id"), F.crc32("text")).alias("_order"))
    sizes = (sized.groupBy("group").agg(F.sum("size").alias("source_size"))
             .withColumn("source", F.when(F.col("group") != "", F.expr("substring(group, 2)"))))
    targets = source_targets(sizes, schedules, share, most).drop("source")
    started = running_total(sized, "group", "_order", "size", "_start").join(targets, "group")
    passes = F.transform(F.sequence(F.lit(0), F.lit(most - 1)),
                         lambda i: F.col("_start") + i * F.col("source_size"))
    goal = F.round("target").cast("long")
    uses = F.when(F.col("size") > 0, F.filter(passes, lambda at: at < goal)).otherwise(F.array().cast("array<bigint>"))
    return started.withColumn("_uses", uses).select(
        "row", "size", "source_size", "target",
        F.aggregate("_uses", F.lit(0).cast("long"), lambda a, at: a + F.least(F.col("size"), goal - at)).alias("taken"),
        F.transform("_uses", lambda at: position(at / F.col("target"), F.col("schedule"))).alias("positions"))


def training_order(mixed: DataFrame, position: str | None = None) -> DataFrame:
    """The documents themselves, whole, once per use, range-sorted by training time.

    ``position`` names a column for that time, in place of one that the documents may have.
    """
    columns = [F.col(f"row.`{name}`") for name in mixed.schema["row"].dataType.names if name != position]
    return (mixed.select("row", F.explode("positions").alias("_time")).orderBy("_time", F.col("row.doc_id"))
            .select(*columns, *([F.col("_time").alias(position)] if position else [])))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to 150% of their words, the sources weighing 5, 2 and 1 in turn."""
    mixed = mix(read(spark, folder, "documents"), keep=["doc_id"]).withColumn("position", F.try_element_at("positions", F.lit(1)))
    return (mixed.select("row.doc_id", "size", "source_size", "target", "taken", "position")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
