"""Scanning texts for licences: passages compared to templates by Dice coefficient of word bigrams.

A passage is a line, a paragraph of several lines, a whole text of several paragraphs, or a run of
consecutive sentences and lines, so a one-line notice, a hard-wrapped licence file and a licence of
several paragraphs inside a longer text are all found.  Passages are
normalised to lower-case words of letters and digits.  Two bigram sets of sizes a and b can reach
a Dice coefficient d only if ``min(a, b) >= d / (2 - d) * max(a, b)``; templates outside these
bounds are never compared, and passages with too few words or too many distinct ones for any template
are dropped before their bigrams are made.

Runs are only made of texts that hold enough of a template's bigrams for any of their passages to match.
Before that, a text's words rule most templates out: a bigram needs both its words.  A run holds up to
half as many words again as the template has bigrams.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.common import read
from scanledger.llm.licence_texts import TEMPLATES


def template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _bigrams(words: Column) -> Column:
    """The distinct neighbouring pairs of an array of at least two words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _once(df: DataFrame, name: str, value: Column, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add a column, computed once however often it is used, and drop the rows that ``keep`` refuses."""
    return df.select("*", F.explode(F.filter(F.array(value), keep) if keep else F.array(value)).alias(name))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def _may_hold(common: Column, bigrams: list[str], reach: float) -> Column:
    """Whether a text with these ``common`` words can hold the share ``reach`` of the bigrams."""
    uses = Counter(word for pair in bigrams for word in pair.split(" "))
    found = F.lit(0)
    for n in sorted(set(uses.values())):
        found += n * F.size(F.array_intersect(_strings([w for w in uses if uses[w] == n]), common))
    return found >= 2 * math.ceil(reach * len(bigrams) - 1e-9)


def _runs(docs: DataFrame, shares: list[tuple[str, list[str]]], similarity: float) -> DataFrame:
    """The runs of sentences and lines that match best and don't overlap: ``doc_id, passage, licence, similarity``.

    Runs that are a line, a paragraph or the whole text are left out.
    """
    reach = similarity / (2 - similarity)
    shares = [(name, b) for name, b in shares if b]
    if not shares:
        return docs.select("doc_id", F.col("text").alias("passage"), F.lit("").alias("licence"), F.lit(0.0).alias("similarity")).limit(0)
    vocabulary = sorted({word for _, b in shares for pair in b for word in pair.split(" ")})
    texts = _once(docs.select("doc_id", "text"), "common", F.array_intersect(_strings(vocabulary), _words(F.col("text"))))
    possible = F.filter(F.array(*[F.when(_may_hold(F.col("common"), b, reach), F.struct(F.lit(name).alias("name"), _strings(b).alias("bigrams")))
                                  for name, b in shares]), lambda t: t.isNotNull())
    texts = _once(texts, "possible", possible, lambda p: F.size(p) > 0).drop("common")
    texts = _once(texts, "all", _bigrams(F.concat(_words(F.col("text")), F.array(F.lit("")))))
    held = F.filter("possible", lambda t: F.size(F.array_intersect(t["bigrams"], F.col("all"))) >= reach * F.size(t["bigrams"]) - 1e-9)
    texts = _once(texts, "held", held, lambda h: F.size(h) > 0).drop("possible", "all")

    texts = _once(texts, "units", F.split("text", r"(?<=[.!?:;][ \t]|\n)"))
    texts = _once(texts, "words", F.transform("units", lambda u: F.filter(_words(u), lambda w: w != "")))
    zero = F.array(F.lit(0))
    texts = _once(texts, "before", F.aggregate("words", zero, lambda a, w: F.concat(a, F.array(F.element_at(a, -1) + F.size(w)))))
    # One row per first unit of a run; its runs end where the number of words fits.
    size = F.size("units")

    texts = _once(texts, "full", F.filter(F.sequence(F.lit(0), size - 1), lambda i: F.size(F.get("words", i)) > 0))

    def runs_of(template: Column, first: Column, place: Column) -> Column:
        count = F.size(template["bigrams"])
        # Each of these units has a word, so a run has no more units than words.
        near = F.slice("full", place + 1, F.floor(count / reach).cast("int") + 1)
        words_to = lambda last: F.get("before", last + 1) - F.get("before", first)
        ends = F.filter(near, lambda last: (words_to(last) > reach * count) & (words_to(last) > 1) & (words_to(last) <= count / reach + 1))
        return F.transform(ends, lambda last: F.element_at(F.transform(
            F.array(_bigrams(F.flatten(F.slice("words", first + 1, last - first + 1)))),
            lambda own: F.struct((-2.0 * F.size(F.array_intersect(template["bigrams"], own)) / (count + F.size(own))).alias("less"),
                                 template["name"].alias("name"), first.alias("first"), last.alias("last"))), 1))

    # Runs begin where a unit has some of the template's bigrams (without it they'd be no worse) and enough follow.
    texts = _once(texts, "flat", F.flatten("words"))
    starts = F.transform("full", lambda i, at: F.struct(i.alias("unit"), at.alias("at"), _bigrams(
        F.slice("flat", F.get("before", i) + 1, F.size(F.get("words", i)) + 1)).alias("own")))
    texts = _once(texts, "starts", starts).drop("flat")

    def matching(template: Column) -> Column:
        count = F.size(template["bigrams"])

        def within(hits: Column, start: Column) -> Column:
            """How many of the template's bigrams the units hold that a run from here can reach."""
            most = F.floor(count / reach).cast("int") + 1
            reached = F.zip_with(F.slice("starts", start["at"] + 1, most), F.slice(hits, start["at"] + 1, most), lambda s, n: F.when(
                F.get("before", s["unit"]) - F.get("before", start["unit"]) <= count / reach + 1, n).otherwise(0))
            return F.aggregate(reached, F.lit(0), lambda total, n: total + n)

        def promising(hits: Column) -> Column:
            return F.filter("starts", lambda s: (F.get(hits, s["at"]) > 0) & (within(hits, s) >= reach * count - 1e-9))

        hits = F.transform("starts", lambda s: F.size(F.array_intersect(s["own"], template["bigrams"])))
        near = F.flatten(F.transform(F.array(hits), promising))
        return F.flatten(F.transform(near, lambda s: F.filter(runs_of(template, s["unit"], s["at"]), lambda r: r["less"] <= -similarity)))

    runs = F.flatten(F.transform("held", matching))
    texts = _once(texts, "runs", F.array_sort(runs), lambda r: F.size(r) > 0)
    none = F.filter("runs", lambda r: F.lit(False))
    best = F.aggregate("runs", none, lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["first"] <= r["last"]) & (r["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(r))))
    found = texts.select("doc_id", "text", "units", F.explode(best).alias("best"))
    found = _once(found, "passage", F.trim(F.array_join(F.slice("units", F.col("best.first") + 1, F.col("best.last") - F.col("best.first") + 1), ""), F.lit(" \t\r\n")))
    others = F.concat(F.split("text", "\n"), F.split("text", r"\n[ \t\r]*\n"), F.array("text"))
    return found.where(~F.exists(others, lambda o: F.trim(o, F.lit(" \t\r\n")) == F.col("passage"))).select(
        "doc_id", "passage", F.col("best.name").alias("licence"), (-F.col("best.less")).alias("similarity"))


def scan_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  similarity: float = 0.8) -> DataFrame:
    """One row per passage that matches: ``doc_id, passage, licence, similarity``.

    ``docs`` has ``doc_id`` and ``text``.  A passage gets the most similar template; of equals, the
    one whose name comes first.  Null texts and texts without two words match nothing, and an empty
    table gives no rows.  A repeated
    row is scanned, and reported, each time.  A licence may be reported for a line and again for
    the paragraph or the run of sentences around it.
    """
    shares = [(name, template_bigrams(text)) for name, text in templates]
    reach = similarity / (2 - similarity)
    low, high = min(len(b) for _, b in shares) * reach, max(len(b) for _, b in shares) / reach + 1e-9
    known = F.array(*[F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, b)).alias("bigrams")) for name, b in shares])
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda p: p.contains("\n"))
    whole = F.when(F.col("text").rlike(r"\n[ \t\r]*\n"), F.array("text")).otherwise(F.array().cast("array<string>"))
    passages = docs.where("text IS NOT NULL").select("doc_id", F.explode(F.concat(F.split("text", "\n"), paragraphs, whole)).alias("passage"))

    # Each step explodes an array of one value or none: unlike a filter on a computed column, this
    # computes the value once.
    # Passages may repeat themselves; each distinct word but the first brings at least one more bigram.
    # The beginning of a long passage mostly has too many distinct words already.
    beginning = 2 * int(high + 1)
    fitting = F.filter(F.array(_words(F.col("passage"))), lambda w: (F.size(w) > F.greatest(F.lit(1.0), F.lit(low))) & (
        (F.size(w) <= high + 1)
        | ((F.size(F.array_distinct(F.slice(w, 1, beginning))) <= high + 1) & (F.size(F.array_distinct(w)) <= high + 1))))
    sets = (passages.select("doc_id", "passage", F.explode(fitting).alias("words"))
            .select("doc_id", "passage", F.explode(F.array(_bigrams(F.col("words")))).alias("bigrams")))
    own = F.size("bigrams")
    compared = F.filter(known, lambda t: F.least(F.size(t["bigrams"]), own) >= reach * F.greatest(F.size(t["bigrams"]), own) - 1e-9)
    scored = F.transform(compared, lambda t: F.struct(
        (-2.0 * F.size(F.array_intersect(t["bigrams"], F.col("bigrams"))) / (F.size(t["bigrams"]) + own)).alias("less"),
        t["name"].alias("name")))
    best = F.filter(F.array(F.array_min(scored)), lambda x: x["less"] <= -similarity)
    single = sets.select("doc_id", "passage", F.explode(best).alias("best")).select(
        "doc_id", "passage", F.col("best.name").alias("licence"), (-F.col("best.less")).alias("similarity"))
    return single.unionByName(_runs(docs.where("text IS NOT NULL"), shares, similarity))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All licence passages of all documents."""
    return scan_licences(read(spark, folder, "documents"))
