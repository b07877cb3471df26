"""A class-based bigram language model after Brown: words belong to classes found by exchange.

The probability of a word is that of its class after the previous word's class, times that of the
word within its class; both are smoothed.  Word counts, class counts and sizes come from every
training document.  Classes are found in two steps.

1. Exchange clustering of *units*: each word that makes up at least ``FREQUENT`` of all training
   tokens (at most ``1 / FREQUENT`` words, whatever the corpus), and, for the others, ``TAILS``
   groups that they are dealt out to by their last two bytes.
2. Every other training word moves to the class that makes its own neighbours, in all training
   documents, most likely.

Words that no training document has keep the class of their group.

Words travel as 64-bit hashes.  Documents are packed in blocks that hold each distinct word once;
the words' counts are summed over all blocks, dealt out by word, and go back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.common import read, staged
from scanledger.llm.packing import gather, pack, starts_of, unpack
from scanledger.llm.shingles import words

FREQUENT = 1 / 5000
TAILS = 256
CLASSES = 64
SWEEPS = 8
BLOCK_WORDS = 1 << 22
WORDS_AT_ONCE = 1 << 13
#: Word hashes that one task sums up at a time, so that its memory doesn't grow with the corpus.
SHARE_BYTES = 8 << 20
_SMOOTH = 0.1

_BLOCK = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                    ("lengths", pa.binary()), ("hashes", pa.binary()), ("tails", pa.binary()), ("trained", pa.binary()),
                    ("numbers", pa.binary()), ("train_tokens", pa.int64()), ("train_docs", pa.int64())])
_BLOCK_DDL = ("block long, doc_id array<long>, held_out array<boolean>, lengths binary, hashes binary, tails binary, "
              "trained binary, numbers binary, train_tokens long, train_docs long")


_SHARE = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("hashes", pa.binary()), ("trained", pa.binary())])
_CONTEXTS = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("hashes", pa.binary()), ("member", pa.binary()),
                       ("sizes", pa.binary()), ("columns", pa.binary()), ("n", pa.binary())])


def _pack_block(block: int, docs: list[tuple]) -> pa.RecordBatch:
    """Number the block's distinct words by falling frequency; count each in its training documents."""
    lengths = np.array([d[2].size for d in docs], np.uint32)
    held = np.array([d[1] for d in docs], bool)
    flat = np.concatenate([d[2] for d in docs])
    hashes, first, number, count = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(order.size, np.uint32)
    rank[order] = np.arange(order.size, dtype=np.uint32)
    number, train = rank[number], np.repeat(~held, lengths)
    trained = np.bincount(number[train], minlength=order.size).astype(np.uint32)
    tails = np.concatenate([d[3] for d in docs])[first][order]
    row = (block, [d[0] for d in docs], held.tolist(), pack(lengths), pack(hashes[order]), pack(tails), pack(trained),
           pack(number), int(train.sum() + (~held).sum()), int((~held).sum()))
    return pa.RecordBatch.from_pylist([dict(zip(_BLOCK.names, row))], schema=_BLOCK)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, size, block = [], 0, TaskContext.get().partitionId() << 24
    for batch in batches:
        for doc_id, held, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            docs.append((doc_id, held, *words(text.as_py())))
            size += docs[-1][2].size
            if size >= BLOCK_WORDS:
                yield _pack_block(block, docs)
                docs, size, block = [], 0, block + 1
    if docs:
        yield _pack_block(block, docs)


def _shares(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shares that words are dealt out to, each with the places of its words, in order."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if order.size else []:
        yield int(part[own[0]]), own


def _deal(parts: int):
    """A block's words by share: hash and training count."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, trained = unpack(row["hashes"], np.uint64), unpack(row["trained"], np.uint32)
                for part, own in _shares(hashes, parts):
                    yield pa.RecordBatch.from_pydict({"block": [row["block"]], "part": [part], "hashes": [pack(hashes[own])],
                                                      "trained": [pack(trained[own])]}, schema=_SHARE)

    return deal


def _sum_counts(threshold: float):
    """One share of the words: counts over all blocks, returned to each block in its order."""

    def total(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        hashes = [unpack(r["hashes"], np.uint64) for r in rows]
        own, number = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(number, np.concatenate([unpack(r["trained"], np.uint32) for r in rows])).astype(np.int64)
        ends = np.cumsum([h.size for h in hashes])
        found = [pack(c) for c in np.split(counts[number], ends[:-1])]
        return pa.table({
            "block": pa.array([r["block"] for r in rows], pa.int64()), "part": pa.array([r["part"] for r in rows], pa.int32()),
            "counts": pa.array(found, pa.binary()),
            "frequent": pa.array([own[counts >= threshold].view(np.int64).tolist(), *[[]] * (len(rows) - 1)], pa.list_(pa.int64()))})

    return total


def _units(hashes: np.ndarray, tails: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Unit numbers: 0 the end of a text, then the groups by last bytes, then the frequent words."""
    units = 1 + (tails * np.uint16(40503) >> np.uint16(8)).astype(np.int64) % TAILS  # both bytes count
    if frequent.size:
        at = np.minimum(np.searchsorted(frequent, hashes), frequent.size - 1)
        units = np.where(frequent[at] == hashes, 1 + TAILS + at, units)
    return units


def _sequence(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The units of all texts in a row, each text followed by unit 0."""
    return np.insert(units, np.cumsum(lengths), 0)


def _neighbours(frequent: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 + TAILS + frequent.size
        for batch in batches:
            for row in batch.to_pylist():
                lengths = unpack(row["lengths"], np.uint32).astype(np.int64)
                train = ~np.array(row["held_out"], bool)
                units = _units(unpack(row["hashes"], np.uint64), unpack(row["tails"], np.uint16), frequent)
                own = units[unpack(row["numbers"], np.uint32)[np.repeat(train, lengths)]]
                run = _sequence(own, lengths[train])
                pairs, n = np.unique(np.concatenate(([0], run[:-1])) * size + run if run.size else run, return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int64), "n": n.astype(np.int64)})

    return count


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign units to classes so that class bigrams explain the unit bigrams ``pairs`` best.

    Each sweep takes the units by falling frequency and moves each to the class that raises the
    likelihood most, until a sweep moves none.  Unit 0 keeps class 0 for itself.
    """
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    size = len(pairs)
    order = [u for u in np.argsort(-pairs.sum(axis=0), kind="stable") if u and pairs[u].sum() + pairs[:, u].sum() > 0]
    member = np.zeros(size, np.int64)
    for i, u in enumerate(order):
        member[u] = 1 + i % (classes - 1)
    member[1:][pairs[1:].sum(axis=1) + pairs[:, 1:].sum(axis=0) == 0] = 1 % classes
    one = np.zeros((size, classes))
    one[np.arange(size), member] = 1
    table = one.T @ pairs @ one
    after, before = pairs @ one, (one.T @ pairs).T  # per unit: classes that follow and precede it
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, own = member[u], pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            rows, cols = table.sum(axis=1) + into, table.sum(axis=0) + out  # alike for every class it may join
            corner = np.diag(table)
            gain = (f(table + out) - f(table)).sum(axis=1) + (f(table + into[:, None]) - f(table)).sum(axis=0)
            gain += f(corner + out + into + own) + f(corner) - f(corner + out) - f(corner + into)
            gain -= f(rows + out.sum() + own) - f(rows) + f(cols + into.sum() + own) - f(cols)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            new = old if gain[new] <= gain[old] + 1e-9 else new
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            if new != old:
                moved += 1
                member[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return member


def _transitions(table: np.ndarray) -> np.ndarray:
    """The smoothed probability of each class (column) after each class (row), as log10."""
    classes = len(table)
    share = (table.sum(axis=0) + 1) / (table.sum() + classes)
    return np.log10((table + classes * share) / (table.sum(axis=1, keepdims=True) + classes))


def _contexts(frequent: np.ndarray, member: np.ndarray, classes: int, parts: int):
    """A block's words that aren't frequent, by share: how often each class precedes and follows each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, lengths = unpack(row["hashes"], np.uint64), unpack(row["lengths"], np.uint32).astype(np.int64)
                units, train = _units(hashes, unpack(row["tails"], np.uint16), frequent), ~np.array(row["held_out"], bool)
                own, rare = member[units], units <= TAILS
                numbers = unpack(row["numbers"], np.uint32)[np.repeat(train, lengths)].astype(np.int64)
                run, places = _sequence(own[numbers], lengths[train]), _sequence(numbers + 1, lengths[train])
                at = np.flatnonzero(np.concatenate(([False], rare))[places])  # never the last, which is an end
                first = (places[at] - 1) * (2 * classes)
                keys, n = np.unique(np.concatenate([first + np.where(at > 0, run[at - 1], 0), first + classes + run[at + 1]]),
                                    return_counts=True)
                sizes = np.bincount(keys // (2 * classes), minlength=hashes.size)
                starts = starts_of(sizes)
                columns, n = (keys % (2 * classes)).astype(np.uint16), n.astype(np.uint32)
                places = np.flatnonzero(rare)
                for part, some in _shares(hashes[places], parts):
                    some = places[some]
                    yield pa.RecordBatch.from_pydict({
                        "block": [row["block"]], "part": [part], "hashes": [pack(hashes[some])],
                        "member": [pack(own[some].astype(np.uint16))], "sizes": [pack(sizes[some].astype(np.uint32))],
                        "columns": [pack(gather(columns, starts[some], sizes[some]))],
                        "n": [pack(gather(n, starts[some], sizes[some]))]}, schema=_CONTEXTS)

    return count


def likeliest(words: np.ndarray, columns: np.ndarray, n: np.ndarray, member: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word's neighbours are most likely, given the class bigrams ``table``.

    Word ``words[i]`` has class ``columns[i]`` before it ``n[i]`` times or, from ``len(table)`` on,
    class ``columns[i] - len(table)`` after it; entries are sorted by word and distinct.  What a
    word itself added to ``table`` in its present class ``member`` doesn't count in favour of that class.
    """
    classes, sizes = len(table), table.sum(axis=0)
    steps, smooth = _transitions(table), classes * (sizes + 1) / (table.sum() + classes)
    known = np.concatenate([steps, steps.T])
    old, before = member[words], columns < classes
    other = columns % classes
    cell = np.where(before, table[other, old], table[old, other])
    extra = np.where(before, smooth[old], smooth[other])
    less = n * np.log10((np.maximum(cell - n, 0) + extra) / (cell + extra))
    own = np.bincount(words, less, member.size)
    total = np.bincount(words, n * before, member.size)
    left = np.maximum(sizes[member] - total, 0)
    own -= total * np.log10((left + classes) / (sizes[member] + classes)) + total * np.log10((left + 1) / (sizes[member] + 1))
    found = np.empty(member.size, np.int64)
    for at in range(0, member.size, WORDS_AT_ONCE):
        end = min(at + WORDS_AT_ONCE, member.size)
        i, j = np.searchsorted(words, (at, end))
        counts = np.bincount((words[i:j] - at) * (2 * classes) + columns[i:j], n[i:j], (end - at) * 2 * classes)
        score = counts.reshape(-1, 2 * classes) @ known - total[at:end, None] * np.log10(sizes + 1)
        score[np.arange(end - at), member[at:end]] += own[at:end]
        score[:, 0] = -np.inf
        found[at:end] = np.argmax(score, axis=1)
    return found if classes > 1 else member


def _choose(table: np.ndarray):
    """One share of the words: the class of each by its neighbours in all blocks, returned to each block in its order."""

    def choose(rows: pa.Table) -> pa.Table:
        rows, width = rows.to_pylist(), 2 * len(table)
        hashes = [unpack(r["hashes"], np.uint64) for r in rows]
        own, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        member = np.concatenate([unpack(r["member"], np.uint16) for r in rows])[first].astype(np.int64)
        words = np.repeat(number, np.concatenate([unpack(r["sizes"], np.uint32) for r in rows]))
        keys, entry = np.unique(words * width + np.concatenate([unpack(r["columns"], np.uint16) for r in rows]), return_inverse=True)
        n = np.bincount(entry, np.concatenate([unpack(r["n"], np.uint32) for r in rows]), keys.size)
        words = keys // width
        trained = np.bincount(words, minlength=own.size) > 0
        member = np.where(trained, likeliest(words, keys % width, n, member, table), member)
        ends = np.cumsum([h.size for h in hashes])
        return pa.table({
            "block": pa.array([r["block"] for r in rows], pa.int64()), "part": pa.array([r["part"] for r in rows], pa.int32()),
            "member": pa.array([pack(m) for m in np.split(member[number].astype(np.uint16), ends[:-1])], pa.binary()),
            "types": pa.array([np.bincount(member[trained], minlength=len(table)).tolist(), *[[]] * (len(rows) - 1)], pa.list_(pa.int64()))})

    return choose


def _classify(frequent: np.ndarray, member: np.ndarray, classes: int, parts: int):
    """A block with the count and class of each of its words, and its class bigrams in training documents."""

    def classify(key: tuple, blocks: pa.Table, shares: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        lengths, hashes = unpack(row["lengths"], np.uint32).astype(np.int64), unpack(row["hashes"], np.uint64)
        units = _units(hashes, unpack(row["tails"], np.uint16), frequent)
        counts, own, rare = np.zeros(hashes.size, np.int64), member[units], units <= TAILS
        part = (hashes % np.uint64(parts)).astype(np.int64)
        for share in shares.to_pylist():
            if share["counts"] is not None:
                counts[part == share["part"]] = unpack(share["counts"], np.int64)
            else:
                own[rare & (part == share["part"])] = unpack(share["member"], np.uint16)
        train = ~np.array(row["held_out"], bool)
        run = _sequence(own[unpack(row["numbers"], np.uint32)[np.repeat(train, lengths)]], lengths[train])
        pairs = np.bincount(np.concatenate(([0], run[:-1])) * classes + run if run.size else run, minlength=classes**2)
        return pa.table({
            "doc_id": pa.array([row["doc_id"]], pa.list_(pa.int64())), "held_out": pa.array([row["held_out"]], pa.list_(pa.bool_())),
            "lengths": [row["lengths"]], "numbers": [row["numbers"]], "counts": [pack(counts)], "member": [pack(own.astype(np.uint16))],
            "pairs": pa.array([pairs.tolist()], pa.list_(pa.int64()))})

    return classify


def _score(model: dict):
    step, sizes, types = (model[k] for k in ("step", "sizes", "types"))
    total, distinct, ends = model["tokens"], model["distinct"], model["docs"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            lengths, numbers = unpack(row["lengths"], np.uint32).astype(np.int64), unpack(row["numbers"], np.uint32)
            counts, own = unpack(row["counts"], np.int64), unpack(row["member"], np.uint16).astype(np.int64)
            run = _sequence(own[numbers], lengths)
            within = np.log10((counts + _SMOOTH) / (sizes[own] + _SMOOTH * (types[own] + 1)))
            base = np.log10((counts + _SMOOTH) / (total + _SMOOTH * (distinct + 1)))
            last_base = np.log10((ends + _SMOOTH) / (total + _SMOOTH * (distinct + 1)))
            moves = step[np.concatenate(([0], run[:-1])), run]
            stops = np.cumsum(lengths + 1)

            def by_text(values: np.ndarray, closing: float) -> np.ndarray:
                return np.add.reduceat(np.insert(values[numbers].astype(float), np.cumsum(lengths), closing), stops - lengths - 1)

            known = by_text(counts > 0, float(ends > 0)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_id"], pa.int64()), "held_out": row["held_out"], "n_tokens": lengths + 1, "n_known": known,
                "base_score": by_text(base, last_base),
                "score": by_text(within, 0.0) + np.add.reduceat(moves, stops - lengths - 1)})

    return score


def score_texts(docs: DataFrame, classes: int = CLASSES) -> DataFrame:
    """Train on the rows whose ``held_out`` is false and score all whole texts.

    ``docs`` has ``doc_id``, ``held_out`` and ``text``.  Returned are ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word frequencies) and ``score`` (under the class model).  Null texts count as
    empty, which leaves the end alone; repeated rows count and are scored each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "held_out", F.coalesce("text", F.lit("")).alias("text"))
    blocks = staged(texts.mapInArrow(_blocks, _BLOCK_DDL), "lm-blocks")
    tokens, ends = (x or 0 for x in blocks.agg(F.sum("train_tokens"), F.sum("train_docs")).first())
    hashes = blocks.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")), hashes // SHARE_BYTES)
    shares = blocks.select("block", "hashes", "trained").mapInArrow(_deal(parts), "block long, part int, hashes binary, trained binary")
    counted = staged(shares.groupBy("part").applyInArrow(
        _sum_counts(max(1.0, tokens * FREQUENT)), "block long, part int, counts binary, frequent array<long>"), "lm-counts")
    frequent = np.sort(np.array([r[0] for r in counted.select(F.explode("frequent")).collect()], np.int64).view(np.uint64))
    size = 1 + TAILS + frequent.size
    sequences = blocks.drop("trained", "train_tokens", "train_docs")
    found = (sequences.mapInArrow(_neighbours(frequent), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())  # at most the square of the number of units
    pairs = np.zeros(size**2)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    pairs = pairs.reshape(size, -1)
    member = exchange(pairs, classes)
    one = np.zeros((size, classes))
    one[np.arange(size), member] = 1

    contexts = sequences.mapInArrow(_contexts(frequent, member, classes, parts), "block long, part int, hashes binary, "
                                    "member binary, sizes binary, columns binary, n binary")
    chosen = staged(contexts.groupBy("part").applyInArrow(
        _choose(one.T @ pairs @ one), "block long, part int, member binary, types array<long>"), "lm-classes")
    back = (counted.select("block", "part", "counts", F.lit(None).cast("binary").alias("member"))
            .unionByName(chosen.select("block", "part", F.lit(None).cast("binary").alias("counts"), "member")))
    classified = staged(sequences.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(
        _classify(frequent, member, classes, parts), "doc_id array<long>, held_out array<boolean>, lengths binary, numbers binary, "
        "counts binary, member binary, pairs array<long>"), "lm-classified")

    table, types = np.zeros(classes**2), np.bincount(member[1 + TAILS :], minlength=classes)
    for pair, n in classified.select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col")).collect():
        table[pair] = n
    for own, n in chosen.select(F.posexplode("types")).groupBy("pos").agg(F.sum("col")).collect():
        types[own] += n
    types[0] += ends > 0
    table = table.reshape(classes, -1)
    model = {"step": _transitions(table), "sizes": table.sum(axis=0), "types": types, "tokens": tokens, "distinct": int(types.sum()),
             "docs": ends}
    scored = classified.drop("pairs").mapInArrow(
        _score(model), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, holding out those for whose id as text crc32 is a multiple of 10."""
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(read(spark, folder, "documents").select("doc_id", held.alias("held_out"), "text"))
