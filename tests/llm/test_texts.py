"""Encoding, scoring, deduplication and licences of texts, against plain versions on small made-up rows."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from scanledger.llm import bpe, class_lm, exact_dedup, licences, near_dedup
from scanledger.llm.licence_texts import MIT, TEMPLATES
from scanledger.session import fresh_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_ids_are_those_of_the_tokenizer_and_decode_to_the_text(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    expect = Counter()
    for doc_id, text in texts_of(odd):
        ids = plain.encode_ordinary(text or "") if len(text or "") < 200_000 else None
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expect[(doc_id, digest, hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() if ids is not None else None)] += 1
    got = Counter((r.doc_id, r.decoded_sha256, r.ids_sha256 if r.doc_id not in (7, 8) else None)
                  for r in bpe.digest_tokens(odd).collect())
    assert got == expect
    decoded = bpe.decode(bpe.encode(odd, ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in decoded) == Counter((i, t or "") for i, t in texts_of(odd))


def test_encoded_documents_keep_their_ids_and_training_order(spark, documents):
    docs = documents([(i, f"text number {i} of some", "ab"[i % 2]) for i in range(40)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    got = corpus_pipeline.encode(spark, spark.createDataFrame(mixed), "").orderBy("position", "doc_id").collect()
    assert [r.doc_id for r in got] == [r.doc_id for r in mixed] and len(got) > len({r.doc_id for r in got})
    assert all(len(r.ids) == 4 * r.n_tokens and hashlib.sha256(r.ids).hexdigest() == r.ids_sha256 for r in got)


def test_a_column_named_position_is_left_alone(spark, documents):
    docs = documents([(i, f"text number {i}", "ab"[i % 2]) for i in range(10)]).withColumn("position", F.lit("a text"))
    assert bpe.digest_tokens(docs).count() == 10
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert {r.position for r in mixed.collect()} == {"a text"}
    assert all(0 <= r.position <= 1 for r in corpus_pipeline.encode(spark, mixed, "").collect())


def test_exact_dedup_keeps_one_row_of_each_text_and_remembers_it(spark, odd, documents):
    index = exact_dedup.DigestIndex(spark, fresh_folder(spark, "t-digests"), buckets=4)
    index.add(odd, "first")
    rows = exact_dedup.decisions(odd, index, "first").collect()
    sizes = Counter(text or "" for _, text in texts_of(odd))
    assert sum(r.kept for r in rows) == len(sizes) and len(rows) == sum(sizes.values())
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id == 4} == {(9, 3)}
    left = exact_dedup.survivors(odd, index, "first")
    assert left.columns == odd.columns
    assert sorted(t or "" for _, t in texts_of(left)) == sorted(sizes)
    later = documents([(100, "one two"), (101, "new")])
    index.add(later, "second")
    index.add(later, "second")  # as after a restart
    assert texts_of(exact_dedup.survivors(later, index, "second")) == [(101, "new")]
    assert index.rows().count() == len(sizes) + 1


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_the_components_of_all_links(documents, odd):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(60):  # copies of one text with a few words changed: some pairs linked, some not
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = f"x{i}"
        rows.append((1000 + i, " ".join(words)))
    docs = documents([*rows, (2000, rows[0][1].upper())]).unionByName(odd.where("doc_id IS NOT NULL"))
    sets = {doc_id: shingles(text) for doc_id, text in texts_of(docs)}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len({c for i, c in component.items() if 1000 <= i < 2000}) < 60


def test_links_cross_blocks(documents, monkeypatch):
    words = [f"v{i}" for i in range(200)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(40)]
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    assert {r.component_id for r in near_dedup.near_duplicates(documents(rows)).collect()} == {0}


def test_texts_sent_grow_in_proportion_to_a_group_of_copies(spark, documents, monkeypatch):
    words, compare = [f"v{i}" for i in range(60)], near_dedup._link_block
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 20_000)

    def sent(n):
        rows_seen = spark.sparkContext.accumulator(0)

        def counted(similarity):
            link = compare(similarity)

            def count(rows):
                rows_seen.add(rows.num_rows)
                return link(rows)

            return count

        monkeypatch.setattr(near_dedup, "_link_block", counted)
        got = near_dedup.near_duplicates(documents([(i, " ".join([*words, f"end{i}"])) for i in range(n)])).collect()
        assert {r.component_id for r in got} == {0} and len(got) == n
        return rows_seen.value

    assert 400 <= sent(400) <= 800 and 800 <= sent(800) <= 1600


def test_chains_across_blocks_stay_whole(documents, monkeypatch):
    # Each made-up text shares enough with the next one only, so links between all blocks are needed.
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    rows = [(i, " ".join(f"w{k}" for k in range(3 * i, 3 * i + 100))) for i in range(60)]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert got == dict.fromkeys(range(60), 0)


def three_languages():
    rng = random.Random(5)
    languages = [[f"{p}{i}" for i in range(80)] for p in ("th", "sch", "qu")]
    return [(i, " ".join(rng.choice(languages[i % 3]) for _ in range(40))) for i in range(300)]


def test_classes_beat_word_frequencies_on_held_out_texts(documents):
    docs = documents(three_languages()).select("doc_id", (F.col("doc_id") % 10 == 0).alias("held_out"), "text")
    held = [r for r in class_lm.score_texts(docs, classes=8).collect() if r.held_out]
    # Knowing the language is worth log10(3) = 0.48 a word.
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.35 * sum(r.n_tokens for r in held)


def test_rare_words_get_classes_from_their_own_neighbours(documents):
    # Made-up words: half the tokens are frequent words of a language, half are rare ones that all end alike.
    rng, rows = random.Random(5), []
    for i in range(3000):
        own = "abc"[i % 3]
        rows.append((i, " ".join(f"{own}{rng.randrange(10)}" if rng.random() < 0.5 else f"{own}{rng.randrange(2000)}zz" for _ in range(24))))
    docs = documents(rows).select("doc_id", (F.col("doc_id") % 10 == 0).alias("held_out"), "text")
    held = [r for r in class_lm.score_texts(docs, classes=4).collect() if r.held_out]
    # Knowing the language is worth log10(3) = 0.48 a word.
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.35


def test_base_scores_are_exact(documents, odd):
    rows = three_languages()
    docs = documents(rows).unionByName(odd.where("doc_id IS NOT NULL")).withColumn("held_out", F.col("doc_id") % 10 == 0)
    counts = Counter()
    for r in docs.collect():
        if not r.held_out:
            counts.update([*WORD.findall(lower(r.text)), None])
    total, distinct = sum(counts.values()), len(counts)
    got = class_lm.score_texts(docs.select("doc_id", "held_out", "text"), classes=8).collect()
    texts = dict(rows)
    for r in (r for r in got if r.doc_id >= 10):
        tokens = [*WORD.findall(texts[r.doc_id]), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)


def test_exchange_finds_classes_that_follow_each_other():
    pairs = np.zeros((9, 9))
    for a in (1, 2, 3, 4):
        for b in (5, 6, 7, 8):
            pairs[a, b] = pairs[b, a] = 10
    member = class_lm.exchange(pairs, classes=3)
    assert len(set(member[1:5])) == len(set(member[5:9])) == 1 and member[1] != member[5] and member[0] == 0


def test_exchange_ends_where_no_single_move_helps():
    def likelihood(pairs, member):
        one = np.eye(4)[member]
        table = one.T @ pairs @ one
        return sum(sign * (x * np.log(np.maximum(x, 1))).sum() for sign, x in ((1, table), (-1, table.sum(0)), (-1, table.sum(1))))

    for seed in range(5):
        pairs = np.random.default_rng(seed).poisson(3, (12, 12)) * 10.0
        member = class_lm.exchange(pairs, classes=4, sweeps=100)
        best = likelihood(pairs, member)
        for unit in range(1, 12):
            for other in (1, 2, 3):
                moved = member.copy()
                moved[unit] = other
                assert likelihood(pairs, moved) <= best + 1e-6


def test_licences_match_by_dice_of_bigrams(documents, odd):
    docs = documents([(1, "Some text.\nReleased under the MIT License.\nMore."), (2, MIT), (3, "Released yesterday under the rain."),
                      (4, "intro\n\n" + MIT.split("\n\n")[0])]).unionByName(odd)
    got = {(r.doc_id, r.licence) for r in licences.scan_licences(docs).collect()}
    assert got == {(1, "MIT"), (2, "MIT")}
    a, b = (set(licences.template_bigrams(t)) for t in ("released under the MIT license now", "Released under the MIT License."))
    row = licences.scan_licences(documents([(1, "released under the MIT license now")])).first()
    assert math.isclose(row.similarity, 2 * len(a & b) / (len(a) + len(b)))


def test_licences_inside_longer_texts_are_found(documents):
    article = "The river rose again in spring. Nobody in the village had seen the like, and boats lay in the fields. " * 8
    apache = max((text for name, text in TEMPLATES if name == "Apache-2.0"), key=len)
    docs = documents([(1, f"{article}\n\n{MIT}\n\n{article}"), (2, f"{article}\n\n{apache}\n\n{article}"), (3, article),
                      (4, f"{article}Released under the MIT License. {article}"), (5, f"{MIT}\n\n{article}\n\n{MIT}")])
    got = Counter((r.doc_id, r.licence) for r in licences.scan_licences(docs).where("similarity > 0.95").collect())
    assert got[1, "MIT"] == got[2, "Apache-2.0"] == got[4, "MIT"] == 1 and got[5, "MIT"] == 2
    assert {i for i, _ in got} == {1, 2, 4, 5}


def test_repeated_notices_and_licences_after_many_lines_are_found(documents):
    notice = "Released under the MIT License. "
    short = "\n".join(f"item {i % 97} of the list" for i in range(16_000))
    started = time.monotonic()
    got = {(r.doc_id, r.licence) for r in licences.scan_licences(documents([(1, notice * 2), (2, notice * 300), (3, f"{short}\n{MIT}")])).collect()}
    assert got == {(1, "MIT"), (2, "MIT"), (3, "MIT")}
    assert time.monotonic() - started < 40  # a whole minute and a half if runs start everywhere


def plain_licences(text, similarity=0.8):
    """The best template of every line, paragraph of several lines and whole text of several paragraphs."""
    text = text or ""
    paragraphs = re.split(r"\n[ \t\r]*\n", text)
    for passage in [*text.split("\n"), *(p for p in paragraphs if "\n" in p), *([text] if len(paragraphs) > 1 else [])]:
        own = set(licences.template_bigrams(passage))
        scores = [(-2 * len(own & set(b)) / (len(own) + len(b)), name) for name, b in ((name, licences.template_bigrams(t)) for name, t in TEMPLATES)]
        if own and min(scores)[0] <= -similarity:
            yield passage, min(scores)[1], round(-min(scores)[0], 9)


def test_licences_equal_a_plain_comparison_with_every_template(documents):
    rng, rows = random.Random(9), []
    for i in range(150):  # made-up texts of notices with some words left out, changed or repeated
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words = rng.choice([t for _, t in TEMPLATES if len(t) < 200]).split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(["", "a", "the MIT", words[0]])
            lines.append(" ".join(words))
        rows.append((i, rng.choice(["\n", "\n\n"]).join(lines)))
    got = Counter((r.doc_id, r.passage, r.licence, round(r.similarity, 9)) for r in licences.scan_licences(documents(rows)).collect())
    expect = Counter((i, *found) for i, text in rows for found in plain_licences(text))
    assert list(expect - got) == []
    assert all("\n" in passage for _, passage, _, _ in got - expect)  # runs of sentences and lines


def test_crc_of_ids_chooses_the_held_out_texts(spark, documents, tmp_path):
    documents([(i, "a b") for i in range(50)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.held_out for r in class_lm.score_documents(spark, str(tmp_path)).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(50)}


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).limit(0)
    assert bpe.digest_tokens(none).count() == near_dedup.near_duplicates(none).count() == licences.scan_licences(none).count() == 0
    assert class_lm.score_texts(none.select("doc_id", F.lit(False).alias("held_out"), "text")).count() == 0
