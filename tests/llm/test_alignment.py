"""Token alignment and hard negatives against plain versions, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from scanledger.files import children
from scanledger.llm import hard_negatives, token_alignment
from scanledger.llm.whole_vectors import products, whole_numbers
from scanledger.session import checkpoint_root


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def plain_alignment(texts):
    """(ids, ids, groups, links) of every text, by walking along both token rows."""
    first = tokenizers.Tokenizer.from_str(read("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=read("piece_bpe_32k.model"))
    to_byte = token_alignment.byte_level_characters()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    for text in texts:
        a = [(i, bytes(map(to_byte.get, first.id_to_token(i)))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if not text or b"".join(x for _, x in b) != f" {text}".encode():
            yield [], [], [], []
            continue
        links, groups, group, at, i, j = [], [], ([a[0][0]], [b[0][0]]), len(a[0][1]) - len(b[0][1]), 0, 0
        while True:  # ``at`` is how far the first row is ahead
            links.append((a[i][0], b[j][0]))
            if at == 0:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                if i + 1 == len(a):
                    break
                group = ([], [])
            ahead = at
            if ahead <= 0:
                i += 1
                at += len(a[i][1])
                group[0].append(a[i][0])
            if ahead >= 0:
                j += 1
                at -= len(b[j][1])
                group[1].append(b[j][0])
        yield [i for i, _ in a], [i for i, _ in b], groups, links


def test_alignment_equals_a_walk_along_both_rows(odd, documents):
    # Made-up texts: special tokens as text, characters that pieces spell otherwise, words that are cut differently.
    rows = [(20, "<|endoftext|> and </s> <s> <unk>"), (21, "a ▁ b"), (22, "ﬁne  double\t\ttabs \n"), (23, "Überraschungseffekte der Donaudampfschifffahrt"),
            (24, "x"), (25, " "), (26, "\x00\x01   　"), (27, "日本語のテキスト 12345 http://a.b/c?d=e")]
    docs = documents(rows).unionByName(odd)
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    plain = list(plain_alignment([text or "" for _, text in texts]))
    counts = Counter(link for row in plain for link in row[3])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expect = Counter((doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                      hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for (doc_id, _), (a, b, groups, links) in zip(texts, plain))
    files = read("byte_bpe_50k.json"), read("piece_bpe_32k.model")
    assert Counter(map(tuple, token_alignment.align(docs, *files).collect())) == expect
    assert Counter(map(tuple, token_alignment.align(docs.repartition(3), *files, block_bytes=20).collect())) == expect
    assert token_alignment.align(docs.limit(0), *files).count() == 0


def test_pointers_end_at_common_cuts():
    rng = random.Random(1)
    cuts = [sorted({*rng.sample(range(1, 4000), n), 4000}) for n in (3000, 40)]
    own, other = token_alignment.groups_of(*map(np.array, cuts))
    common = sorted(set(cuts[0]) & set(cuts[1]))
    for ends, got in zip(cuts, (own, other)):
        assert got.tolist() == [sum(c < end for c in common) for end in ends]


def brute_force(rows, anchors, positives=5, negatives=3):
    out = set()
    for i in anchors:
        if i in rows:
            label, vector = rows[i]
            scores = sorted((-sum(x * y for x, y in zip(vector, v)), j) for j, (_, v) in rows.items() if j != i and len(v) == len(vector))
            for less, j in [(s, j) for s, j in scores if rows[j][0] == label][:positives]:
                hard = [(s, k) for s, k in scores if rows[k][0] != label and -50 * less <= -100 * s <= -95 * less][:negatives]
                out |= {(i, j, rank, k, -less, -s) for rank, (s, k) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("row_block", [1 << 16, 100])
def test_negatives_equal_brute_force(spark, monkeypatch, row_block):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", row_block)
    rng = np.random.default_rng(3)
    vectors = [(i, i % 3, [float(x) for x in rng.integers(-4, 9, 6)]) for i in range(400)]
    vectors += [(1000 + i, i % 2, vectors[0][2]) for i in range(60)]  # ties
    vectors += [(2000, 0, [1e5] * 6), (2001, 1, [9e4] * 6), (2002, 1, [-3e9] * 6), (2003, 2, [0.0] * 6), (2004, 0, [1.0]), (2005, 1, [1.0]), (2006, 0, [2.0])]
    rows = {i: (label, [int(x) for x in v]) for i, label, v in vectors}
    odd = [(3000, None, [1.0] * 6), (3001, 1, None), (None, 1, [1.0] * 6), vectors[5]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, label int, vector array<double>")
    got = hard_negatives.mine(table, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 2000)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(rows, [i for i in rows if i % 20 == 0 or i > 2000])
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_whole_numbers_keep_every_finite_vector(spark):
    rows = [(1, [0.5, -0.001]), (2, [1e300, 1e308]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, None), (6, []), (7, [float("-inf")])]
    got = {r.vec_id: r.vector for r in whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 256).collect()}
    assert got == {1: [128.0, -1.0], 2: [256e300, 1.7976931348623157e308], 6: []}


def test_products_are_exact_at_every_size():
    rows, others = np.array([[3.0, -2.0], [2.0**40, 1.0]]), np.array([[5.0, 7.0], [2.0**21 + 1, 3.0], [2.0**50, -(2.0**53)], [1e200, -1e200]])
    most = (1 << 63) - 1
    expect = [[max(-most, min(most, int(a) * int(c) + int(b) * int(d))) for c, d in others] for a, b in rows]
    assert products(rows, others).tolist() == expect


def test_few_blocks_are_held_in_memory_however_many_a_task_makes(spark, documents):
    before = set(children(spark, checkpoint_root(spark)))
    docs = documents([(i, f"text number {i}") for i in range(100)]).coalesce(1)
    aligned = token_alignment.align(docs, read("byte_bpe_50k.json"), read("piece_bpe_32k.model"), block_bytes=1)
    [tokens] = [name for name in set(children(spark, checkpoint_root(spark))) - before if name.startswith("tokens-")]
    [file] = spark.read.parquet(f"{checkpoint_root(spark)}/{tokens}").inputFiles()
    stored = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert stored.num_rows == 100
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 8
    assert aligned.where("n_links > 0").count() == 100
