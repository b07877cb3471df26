"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes, so their tokens overlap like two rows of bricks.  Every token
points at the overlapping token that reaches farthest to the right.  Following pointers ends at the
first place where both tokenizers cut, and all tokens that end up there are one group.  Pointers are
doubled for all tokens of many texts at once: each round replaces a token's pointer by that of the
token it points at, so that a group of n tokens takes about log2(n) rounds.

How often two ids overlap in the whole corpus says which ids stand for the same text; every
document is then scored by how well its own overlaps agree with that.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.bpe import PATTERN
from scanledger.llm.common import bound_text_batches, read, staged
from scanledger.llm.packing import gather, pack, starts_of, unpack

#: Texts are handled in blocks of about this many bytes, whose frequent pairs are counted together.
BLOCK_BYTES = 4_000_000
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")
_BLOCK = ("block long, doc_id array<long>, sizes binary, a binary, b binary, groups_sha256 array<string>, "
          "pair array<long>, n array<long>")
#: A row holds a whole block.  Parquet would keep a hundred rows in memory before it looks at their size.
_FEW_ROWS = {"parquet.block.row.count.limit": "8"}


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE vocabulary (JSON) and a sentence-piece model with byte fallback.

    Strings of special tokens are ordinary text for both.
    """

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        own = json.loads(byte_bpe)
        special = {token["content"] for token in own["added_tokens"]}
        to_byte = byte_level_characters()
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in own["model"]["vocab"].items() if token not in special}
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._pieces = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self.a_lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.b_lengths = np.array([len(piece) for piece in self._pieces], np.int64)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of space and text by both; none for an empty text or one that the pieces don't spell."""
        b = self._b.encode(text, num_threads=1) if text else []
        if b"".join(map(self._pieces.__getitem__, b)) != f" {text}".encode():
            return [], []
        return self._a.encode_ordinary(f" {text}"), b


@functools.lru_cache(1)
def _tokenizers(byte_bpe: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_bpe, pieces)


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every token, given where tokens end in the same bytes; groups count from 0."""
    n = a_ends.size
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    last = b_ends[over_a] == a_ends  # both end here: such a token of the first tokenizer points at itself
    to = np.concatenate([np.where(last, np.arange(n), n + over_a), over_b])
    while not np.array_equal(further := to[to], to):
        to = further
    number = np.cumsum(last) - 1
    return number[to[:n]], number[to[n:]]


class Links(NamedTuple):
    """Every overlap: positions of the two tokens, and for each first token where its overlaps begin."""

    a: np.ndarray
    b: np.ndarray
    starts: np.ndarray


def links_of(a_ends: np.ndarray, b_ends: np.ndarray, a_lengths: np.ndarray) -> Links:
    """All pairs of tokens whose bytes overlap, in order of the first tokenizer's tokens."""
    first = np.searchsorted(b_ends, a_ends - a_lengths, side="right")
    count = np.searchsorted(b_ends, a_ends) - first + 1
    starts = starts_of(count)
    a = np.repeat(np.arange(a_ends.size), count)
    return Links(a, np.arange(a.size) + (first - starts)[a], starts)


@functools.lru_cache(1)
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers below ``size`` in decimal, each with one place more for what follows it."""
    lengths = np.array([len(str(i)) + 1 for i in range(size)], np.int64)
    return starts_of(lengths), lengths, np.frombuffer("".join(f"{i}," for i in range(size)).encode(), np.uint8)


def group_texts(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where the text of each group ends."""
    count_a, count_b = np.bincount(of_a), np.bincount(of_b)
    ends_a, ends_b = np.cumsum(count_a), np.cumsum(count_b)
    ids = np.empty(a.size + b.size, np.int64)
    ids[np.arange(a.size) + (ends_b - count_b)[of_a]] = a
    ids[np.arange(b.size) + ends_a[of_b]] = b
    starts, lengths, digits = _decimals(int(ids.max(initial=0)) + 1)
    text, ends = gather(digits, starts[ids], lengths[ids]), np.cumsum(lengths[ids])
    text[ends[ends_a + ends_b - count_b - 1] - 1] = ord("|")
    group_ends = ends[ends_a + ends_b - 1]
    text[group_ends - 1] = ord(";")
    return text, group_ends


def _id_pairs(a: np.ndarray, b: np.ndarray, known: Tokenizers) -> tuple[np.ndarray, Links]:
    """The ids of every link as one number, and the links."""
    a_lengths = known.a_lengths[a]
    links = links_of(np.cumsum(a_lengths), np.cumsum(known.b_lengths[b]), a_lengths)
    return (a[links.a].astype(np.int64) << 32) + b[links.b], links


def _block(block: int, ids: list, tokens: list[tuple[np.ndarray, np.ndarray]], known: Tokenizers) -> pa.RecordBatch:
    """One block's tokens, how often which ids overlap, and for each document the number and the digest of its groups."""
    sizes = np.array([[a.size for a, _ in tokens], [b.size for _, b in tokens]], np.int64)
    a, b = (np.concatenate(side) for side in zip(*tokens))
    n_groups, digests = np.zeros(len(ids), np.int64), [""] * len(ids)
    if a.size:
        of_a, of_b = groups_of(np.cumsum(known.a_lengths[a]), np.cumsum(known.b_lengths[b]))
        text, ends = group_texts(a, b, of_a, of_b)
        done = at = 0
        for i, end in enumerate(np.cumsum(sizes[0]).tolist()):
            if sizes[0, i]:
                groups = int(of_a[end - 1]) + 1
                stop = int(ends[groups - 1])
                n_groups[i], digests[i] = groups - done, hashlib.sha256(text[at : stop - 1]).hexdigest()
                done, at = groups, stop
    pairs, counts = np.unique(_id_pairs(a, b, known)[0], return_counts=True)
    row = (block, ids, pack(np.concatenate([*sizes, n_groups])), pack(a), pack(b), digests, pairs, counts)
    return pa.record_batch({name: [value] for name, value in zip(_BLOCK_SCHEMA.names, row)}, schema=_BLOCK_SCHEMA)


_BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("sizes", pa.binary()), ("a", pa.binary()),
                           ("b", pa.binary()), ("groups_sha256", pa.list_(pa.string())), ("pair", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])


def _encode(files, block_bytes: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = _tokenizers(*files.value), TaskContext.get().partitionId() << 24
        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                ids.append(doc_id)
                tokens.append(tuple(np.array(own, np.uint32) for own in known.encode(text)))
                size += len(text)
                if size >= block_bytes:
                    yield _block(block, ids, tokens, known)
                    ids, tokens, size, block = [], [], 0, block + 1
        if ids:
            yield _block(block, ids, tokens, known)

    return encode


def _score(files):
    def score(blocks: pa.Table, pairs: pa.Table) -> pa.Table:
        known, row = _tokenizers(*files.value), blocks.to_pylist()[0]
        a, b = unpack(row["a"], np.uint32), unpack(row["b"], np.uint32)
        n_a, n_b, n_groups = unpack(row["sizes"], np.int64).reshape(3, -1)
        own, links = _id_pairs(a, b, known)
        pair = pairs.column("pair").to_numpy()
        order = np.argsort(pair)
        at = order[np.searchsorted(pair, own, sorter=order)]
        starts, ends = (np.append(links.starts, own.size)[x] for x in (starts_of(n_a), np.cumsum(n_a)))

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
            return sums[ends] - sums[starts]

        return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": ends - starts,
                         "n_best": total(pairs.column("best").to_numpy(zero_copy_only=False)[at]),
                         "count_sum": total(pairs.column("total").to_numpy()[at]), "groups_sha256": row["groups_sha256"]})

    return score


def align(docs: DataFrame, byte_bpe: bytes, pieces: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every text of ``docs`` (``doc_id``, ``text``).

    ``byte_bpe`` and ``pieces`` are the contents of a byte-level vocabulary in JSON and of a
    sentence-piece model.  Both encode a space and the text.  Returned are the numbers of tokens
    (``n_a``, ``n_b``), of groups between common cuts and of links, which are overlapping pairs of
    tokens.  A link counts as often as its two ids overlap in all texts; ``count_sum`` adds this up,
    and ``n_best`` is the number of links whose ids overlap as often as those of any link of the
    same second id.  ``groups_sha256`` is the digest of ``a1,a2|b1;a3|b2,b3``, the groups' ids.

    Texts that are null, empty or hold characters that the pieces spell otherwise have no tokens:
    zeros and an empty digest.  Repeated rows count each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    files = spark.sparkContext.broadcast((byte_bpe, pieces))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = staged(texts.mapInArrow(_encode(files, block_bytes), _BLOCK), "tokens", **_FEW_ROWS)
    found = blocks.select(F.col("block").alias("of_block"), F.inline(F.arrays_zip("pair", "n")))
    counts = found.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("id", F.col("pair").bitwiseAND((1 << 32) - 1))
    most = counts.groupBy("id").agg(F.max("total").alias("most"))  # at most one row for each id of the vocabulary
    judged = counts.join(F.broadcast(most), "id").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    asked = found.select("of_block", "pair").join(judged, "pair")
    return blocks.drop("pair", "n").groupBy("block").cogroup(asked.groupBy("of_block")).applyInArrow(_score(files), _RESULT)


def align_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Align the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in every whole document.

    ``vocabularies`` is the folder of these files, by default that which TOKENIZER_DIR names.
    """
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return align(read(spark, folder, "documents"), *contents)
