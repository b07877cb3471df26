"""A quality classifier by co-training on two views of a document: its text and its metadata.

One classifier sees what the text is made of (bytes, transitions between kinds of bytes, repeated
words), the other what a catalogue would know of the page (source, language, size, layout).  Both
start from the labelled rows.  In each round each classifier judges all other documents, and the other
one learns from those it is sure of.  Last, labelled rows that neither has seen calibrate and
weigh the two views, and every document is scored by their combination.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger.llm.common import bound_text_batches, read, staged
from scanledger.llm.shingles import words

#: Labelled documents that the classifiers learn from, at most.
LABELLED = 6000
#: Documents that one view teaches the other in each round, for each label and group of sources.
EACH = 64
SLOTS = 16
ROUNDS = 4
TEXT_SIZE, PAGE_SIZE = 256 + 64 + 2, 48 + 6

_KINDS = np.full(256, 5, np.int64)  # other signs
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[32], _KINDS[9:14], _KINDS[128:] = 0, 1, 2, 3, 4, 6
_KINDS[[44, 46]] = 7


def text_view(text: str | None) -> np.ndarray:
    """Shares of bytes, of transitions between kinds of bytes, and of repeated words.

    Shares are taken of the size plus a constant, so that a few rare letters in a short text tell little.
    """
    raw, (own, _) = np.frombuffer((text or "").encode(), np.uint8), words(text)
    if raw.size == 0:
        return np.zeros(TEXT_SIZE, np.float32)
    kinds = _KINDS[raw]
    bytes_ = np.sqrt(np.bincount(raw, minlength=256) / (raw.size + 100))
    moves = np.sqrt(np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64) / (raw.size + 100))
    again = [np.sqrt((own[1:] == own[:-1]).sum() / (own.size + 10)), (own.size - np.unique(own).size) / (own.size + 10)]
    return np.concatenate([bytes_, moves, again]).astype(np.float32)


def page_view(text: str | None, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source in hashed slots, and the page's size and layout."""
    lines = [len(x) for x in (text or "").split("\n")]
    slots = np.zeros(48, np.float32)
    slots[zlib.crc32((lang or "").encode()) % 16] = slots[16 + zlib.crc32((source or "").encode()) % 32] = 1
    total = sum(lines)
    return np.concatenate([slots, np.log1p([total, len(lines), total / len(lines), max(lines), min(lines)]), [max(lines) / (total + 1)]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Logistic:
    """Logistic regression with a ridge penalty, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 20.0):
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.column_stack([(x - self.mean) / self.spread, np.ones(len(x))]).astype(float)
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-6
        w = np.zeros(z.shape[1])
        for _ in range(12):
            p = _sigmoid(z @ w)
            step = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty), z.T @ (y - p) - penalty * w)
            w += step
            if np.abs(step).max() < 1e-4:
                break
        self.weights = w

    def margin(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread @ self.weights[:-1] + self.weights[-1]


def co_train(views: list[np.ndarray], labels: np.ndarray, pseudo: Callable[[list[Logistic]], pd.DataFrame],
             rounds: int = ROUNDS) -> tuple[list[Logistic], Logistic]:
    """Train both views on labelled rows and on what the other is sure of, and then their combination.

    ``pseudo`` gets the current classifiers and returns rows that they are sure of: ``teacher`` (the view
    that is sure), ``quality`` and ``views``.  Every third labelled row is kept for the calibration.
    """
    kept = np.arange(len(labels)) % 3 == 0
    known = [(view[~kept], labels[~kept]) for view in views]
    models = [Logistic(*own) for own in known]
    for _ in range(rounds):
        taught = pseudo(models)
        for pupil, (x, y) in enumerate(known):
            lessons = taught[taught["teacher"] != pupil]
            more = _views(lessons["views"])[pupil]
            models[pupil] = Logistic(np.concatenate([x, more]), np.concatenate([y, lessons["quality"].to_numpy(np.int64)]))
    margins = np.column_stack([m.margin(v[kept]) for m, v in zip(models, views)])
    return models, Logistic(np.clip(margins, -20, 20), labels[kept], ridge=0.1)


def _views(stored: Iterable[bytes]) -> list[np.ndarray]:
    """The text views and the page views of stored rows."""
    both = np.frombuffer(b"".join(stored), np.float32).reshape(-1, TEXT_SIZE + PAGE_SIZE).astype(float)
    return [both[:, :TEXT_SIZE], both[:, TEXT_SIZE:]]


def _look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({"doc_id": b["doc_id"], "place": b["place"], "slot": [zlib.crc32((s or "").encode()) % SLOTS for s in b["source"]],
                            "views": [np.concatenate([text_view(r[0]), page_view(*r)]).tobytes() for r in zip(b["text"], b["lang"], b["source"])]})


def _sure_of(models: list[Logistic], sure: float, each: int):
    """For each view, label and slot of sources, the first ``each`` rows of a task that the view is sure of."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"teacher": [], "quality": [], "slot": [], "place": [], "doc_id": []}, dtype=np.int64)
        for b in batches:
            found = [best]
            for teacher, (model, view) in enumerate(zip(models, _views(b["views"]))):
                p = _sigmoid(model.margin(view))
                for quality, own in ((1, p >= sure), (0, p <= 1 - sure)):
                    found.append(b.loc[own, ["slot", "place", "doc_id"]].assign(teacher=teacher, quality=quality))
            best = pd.concat(found).sort_values(["place", "doc_id"]).groupby(["teacher", "quality", "slot"]).head(each)
        yield best[["teacher", "quality", "slot", "place", "doc_id"]]

    return judge


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, each: int = EACH, sure: float = 0.95) -> tuple[list[Logistic], Logistic]:
    """Co-train on at most ``labelled`` of the labelled documents and on what is learnt from all others.

    In every round both classifiers judge every other document.  From those that one is sure of, the
    other gets ``each`` for each label and each of ``SLOTS`` groups of sources, chosen by a hash of the
    id.  Labels of documents that aren't there don't count.  Without labels of both kinds every
    document with words is accepted.
    """
    bound_text_batches(docs.sparkSession)
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("place"), "text", "lang", "source")
    seen = staged(rows.mapInPandas(_look, "doc_id long, place long, slot long, views binary"), "views")
    given = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("long").alias("quality"))
    first = staged(given.join(seen.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled), "labelled")
    known = seen.join(F.broadcast(first), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "quality", "views").toPandas()
    # A fixed shuffle, so that labels which follow a pattern of ids are spread over fitting and calibration.
    known = known.sort_values("doc_id").sample(frac=1, random_state=1)
    y = known["quality"].to_numpy(np.int64)
    if len(set(y[::3])) < 2 or len(set(np.delete(y, np.s_[::3]))) < 2:
        return [], None
    others = seen.join(F.broadcast(first), "doc_id", "left_anti")
    turn = F.row_number().over(Window.partitionBy("teacher", "quality", "slot").orderBy("place", "doc_id"))

    def pseudo(models: list[Logistic]) -> pd.DataFrame:
        chosen = others.mapInPandas(_sure_of(models, sure, each), "teacher long, quality long, slot long, place long, doc_id long")
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= each).select("teacher", "quality", "doc_id")
        return seen.join(F.broadcast(chosen), "doc_id").dropDuplicates(["teacher", "doc_id"]).select("teacher", "quality", "doc_id", "views").toPandas().sort_values(
            ["teacher", "doc_id"])

    return co_train(_views(known["views"]), y, pseudo)


def quality_score(model: tuple[list[Logistic], Logistic], text: Column, lang: Column, source: Column) -> Column:
    """The probability that a document is good; 0 if it has no words."""
    views, both = model

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, langs, sources in batches:
            worded = np.array([bool(t and t.strip(" \t\n\v\f\r")) for t in texts])
            if not views or not len(texts):
                yield pd.Series(worded.astype(float))
                continue
            margins = [views[0].margin(np.stack([text_view(t) for t in texts])),
                       views[1].margin(np.stack([page_view(*r) for r in zip(texts, langs, sources)]))]
            yield pd.Series(_sigmoid(both.margin(np.clip(np.column_stack(margins), -20, 20))) * worded)

    return score(text, lang, source)


def accepted(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score is ``least`` or more."""
    score = quality_score(train(docs, labels), F.col("text"), F.col("lang"), F.col("source"))
    return docs.where(score >= least)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, score, accepted`` for all documents, learnt from the labels of some."""
    docs = read(spark, folder, "documents")
    model = train(docs, read(spark, folder, "labels"))
    return (docs.select("doc_id", quality_score(model, F.col("text"), F.col("lang"), F.col("source")).alias("score"))
            .withColumn("accepted", F.col("score") >= 0.5))
