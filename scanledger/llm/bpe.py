"""Byte-level BPE by a global shuffle of distinct words.

Texts are split into words by the vocabulary's split pattern.  A frequent word occurs millions of
times, so documents are packed in blocks: a block holds each of its distinct words once, and per
document the positions as numbers into that list.  The distinct words of all blocks are shuffled by
word, so that each is encoded once in the whole corpus; the ids go back to the blocks that asked,
where they are put together by position.  Decoding looks each id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.common import TEXT_ROWS, bound_text_batches, read
from scanledger.llm.packing import gather, pack, pack_ranks, starts_of, unpack, unpack_ranks

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block is closed when its texts have this many characters.  Smaller blocks take less memory, but
#: more words are shuffled, as each block has its own copy of the frequent ones.
BLOCK_CHARS = 12_000_000
#: part -1 is the block's documents, others are its words of that part.
_ROWS = "block long, part int, doc_id array<long>, lengths binary, data binary, position array<double>"


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """A rank file: a token in Base64 and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class _Numbers(dict):
    """Numbers new keys from 0."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def _block_rows(block: int, ids: list, positions: list, docs: list[np.ndarray], numbers: _Numbers, parts: int) -> pa.RecordBatch:
    """The block's rows, its words renumbered by falling frequency, which makes most numbers small."""
    flat = np.concatenate(docs)
    order = np.argsort(-np.bincount(flat, minlength=len(numbers)), kind="stable")
    rank = np.empty(order.size, np.uint32)
    rank[order] = np.arange(order.size, dtype=np.uint32)
    found = list(numbers)
    words = [found[i].encode() for i in order.tolist()]
    part = np.fromiter((zlib.crc32(w) % parts for w in words), np.uint32, len(words))
    sizes = np.array([d.size for d in docs], np.uint32)
    rows = [(block, -1, ids, pack(np.concatenate([sizes, part])), pack_ranks(rank[flat]), positions)]
    by_part: list[list[bytes]] = [[] for _ in range(parts)]
    for word, p in zip(words, part.tolist()):
        by_part[p].append(word)
    rows += [(block, p, [], pack(np.array([len(w) for w in some], np.uint32)), pack(np.frombuffer(b"".join(some), np.uint8)), [])
             for p, some in enumerate(by_part) if some]
    return pa.record_batch(dict(zip(_SCHEMA.names, map(list, zip(*rows)))), schema=_SCHEMA)


_SCHEMA = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("doc_id", pa.list_(pa.int64())),
                     ("lengths", pa.binary()), ("data", pa.binary()), ("position", pa.list_(pa.float64()))])


def _split(parts: int, pattern: str, block_chars: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, first = regex.compile(pattern).findall, TaskContext.get().partitionId() << 24
        ids, positions, docs, numbers, chars, block = [], [], [], _Numbers(), 0, first
        for batch in batches:
            own = batch.column(2).to_pylist() if batch.num_columns > 2 else []
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                pieces = find(text.as_py())
                ids.append(doc_id)
                positions += own[i : i + 1]
                docs.append(np.fromiter(map(numbers.__getitem__, pieces), np.uint32, len(pieces)))
                chars += len(text.as_py())
                if chars >= block_chars:
                    yield _block_rows(block, ids, positions, docs, numbers, parts)
                    ids, positions, docs, numbers, chars, block = [], [], [], _Numbers(), 0, block + 1
        if ids:
            yield _block_rows(block, ids, positions, docs, numbers, parts)

    return blocks


@functools.lru_cache(1)
def _word_encoder(data: bytes) -> tiktoken.Encoding:
    """Takes each given text as one word."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=parse_ranks(data), special_tokens={})


def _encode_words(ranks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _word_encoder(ranks.value), {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] >= 0:
                    lengths, data = unpack(row["lengths"], np.uint32), unpack(row["data"], np.uint8).tobytes()
                    ends, found = np.cumsum(lengths).tolist(), []
                    for start, end in zip([0, *ends], ends):
                        word = data[start:end]
                        ids = known.get(word)
                        if ids is None:
                            ids = known[word] = np.array(encoder.encode_ordinary(word.decode()), np.uint32).tobytes()
                        found.append(ids)
                    row["lengths"] = pack(np.array([len(x) // 4 for x in found], np.uint32))
                    row["data"] = pack(np.frombuffer(b"".join(found), np.uint32))
                yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    return encode


@functools.lru_cache(1)
def _token_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table of token bytes: where each id's bytes start, how many they are, and all bytes."""
    tokens = {rank: token for token, rank in parse_ranks(data).items()}
    table = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
    lengths = np.array([len(t) for t in table], np.int64)
    return starts_of(lengths), lengths, np.frombuffer(b"".join(table), np.uint8)


def _decoded(encoded: pa.Array, ranks: bytes) -> pa.Array:
    starts, lengths, flat = _token_bytes(ranks)
    ids = (np.frombuffer(x.as_py() or b"", "<u4") for x in encoded)
    return pa.array((gather(flat, starts[own], lengths[own]).tobytes() for own in ids), pa.binary())


def _documents(rows: pa.Table) -> pa.Table:
    """One block: its documents' words replaced by the words' ids."""
    by_part = {row["part"]: row for row in rows.to_pylist()}
    docs = by_part.pop(-1)
    counts, part = np.split(unpack(docs["lengths"], np.uint32), [len(docs["doc_id"])])
    numbers = unpack_ranks(docs["data"])
    lengths, starts, ids, at = np.zeros(part.size, np.int64), np.zeros(part.size, np.int64), [], 0
    for p, row in by_part.items():
        own, some = np.flatnonzero(part == p), unpack(row["lengths"], np.uint32).astype(np.int64)
        lengths[own], starts[own] = some, at + starts_of(some)
        ids.append(unpack(row["data"], np.uint32))
        at += ids[-1].size
    flat, out, end = np.concatenate(ids) if ids else np.zeros(0, np.uint32), [], 0
    for count in counts.tolist():
        own = numbers[end : end + count]
        out.append(gather(flat, starts[own], lengths[own]).astype("<u4").tobytes())
        end += count
    placed = {"position": pa.array(docs["position"], pa.float64())} if docs["position"] else {}
    return pa.table({"doc_id": pa.array(docs["doc_id"], pa.int64()), **placed, "ids": pa.array(out, pa.binary())})


def encode(docs: DataFrame, ranks: bytes, pattern: str = PATTERN, parts: int | None = None,
           and_decode: bool = False, block_chars: int = BLOCK_CHARS, position: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text as little-endian 32-bit numbers.

    ``docs`` has ``doc_id`` and ``text``; null counts as the empty text, which has no ids.
    Repeated rows are encoded each.  Strings of special tokens are ordinary text.  ``parts`` is the
    number of shares that the distinct words of the corpus are dealt out in.  ``and_decode`` adds
    what :func:`decode` adds, without passing the ids to another Python worker.  ``position`` names a
    column with the training time, which is returned as ``position``.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    parts = parts or min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 15)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        *([F.col(position).cast("double").alias("position")] if position else []))
    columns = "doc_id long, position double, ids binary" if position else "doc_id long, ids binary"
    blocks = texts.mapInArrow(_split(parts, pattern, block_chars), _ROWS)
    share = F.when(F.col("part") >= 0, F.col("part")).otherwise(F.col("block"))
    shared = spark.sparkContext.broadcast(ranks)
    coded = blocks.repartition(parts, share).mapInArrow(_encode_words(shared), _ROWS).groupBy("block")
    if not and_decode:
        return coded.applyInArrow(_documents, columns)

    def both(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([batch.append_column("decoded", _decoded(batch.column("ids"), shared.value))
                                      for batch in _documents(rows).to_batches(max_chunksize=TEXT_ROWS)])

    return coded.applyInArrow(both, f"{columns}, decoded binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` stand for, in place of a column of that name."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = encoded.drop("decoded")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", _decoded(batch.column("ids"), shared.value))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(look_up, f"{schema}, decoded binary")


def digest_tokens(docs: DataFrame, vocabulary: str | None = None, block_chars: int = BLOCK_CHARS,
                  keep: tuple[str, ...] = (), position: str | None = None) -> DataFrame:
    """Encode and decode whole texts: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    Columns of :func:`encode` that are named in ``keep`` are returned too.

    ``vocabulary`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return encode(docs, ranks, and_decode=True, block_chars=block_chars, position=position).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *keep)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every whole document."""
    return digest_tokens(read(spark, folder, "documents"))
