"""The corpus tools against brute force, round trips and held-out labels, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from royalty_mart.llm import chat, decontamination, exact, language, packing, quality, simhash, toxicity, urls

DOC = "doc_id long, text string, kept string, quality_score string, fingerprint string, line string, n_words string"

#: Made up: null, empty and blank texts, repeats, no letters, and one long text.
ODD = [None, "", " \n\t", "Same text here, word for word.", "same TEXT here, word for word.", "123 456", "É",
       "a\x0bb", "long " * 30_000]


def docs_of(spark, texts, first=1):
    """Documents with columns whose names the tools use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x") for i, t in enumerate(texts, first)], DOC)


def prose(rng, n):
    return [" ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(k))
            for k in (rng.randrange(20, 60) for _ in range(n))]


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    base = prose(rng, 15)
    near = [" ".join([*t.split(), *(["tail"] if i else [])]) for t in base for i in range(2)]
    texts = ODD + base + near + [base[0]] * 20
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_components(docs_of(spark, texts)).collect()}
    assert got == {i + 1: (int(np.uint64(p).view(np.int64)), group[i] + 1) for i, p in enumerate(prints)}


def test_crowded_fingerprints_link_as_all_pairs_do(spark):
    rng = random.Random(2)
    prints = sorted({7 ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(150)})
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)], "fingerprint long, first_id long")
    group = list(range(len(prints)))
    for _ in range(20):
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    for tile in (40, 50_000):
        found = simhash.connected_components(simhash.near_links(df, 4, 6, tile=tile)).collect()
        assert {r.node: r.component for r in found} == {i: g for i, g in enumerate(group) if i != g}


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ODD + prose(random.Random(3), 30) * 3
    got = exact.exact_duplicates(docs_of(spark, texts).repartition(5)).collect()
    same = {}
    for i, t in enumerate(texts, 1):
        same.setdefault((t or "").encode().lower(), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in same.items() for i in ids}
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(0)
    for values in ([], [5], [0, 1, 2], np.unique(rng.integers(0, 1 << 48, 1000)), [0, (1 << 48) - 1]):
        values = np.array(values, np.int64)
        assert exact.golomb_decode(exact.golomb_encode(values)).tolist() == values.tolist()


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + prose(random.Random(4), 40) + ["It's 'RE we'll <|endoftext|> X<|ENDOFTEXT|>, a.b,, Œuvre İ ΣΑΣ..."]
    got = packing.pack_documents(docs_of(spark, texts), path, capacity=64, group_rows=30).collect()
    tokenizer, places = Tokenizer.from_file(path), {}
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    for r in got:
        part = ids[r.doc_id - 1][r.start:r.start + 64]
        assert (r.length, r.ids_crc32, r.start) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()), 64 * r.piece)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in places.values():
        ends = [a + n for a, n in sorted(placed)]
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(r.length for r in got) == sum(map(len, ids))
    # Best-fit decreasing needs at most 11/9 of the fewest sequences and one more.
    assert len(places) <= 11 / 9 * packing.sequences_needed(np.array([r.length for r in got]), 64) + 1


def test_lower_bounds_certify_pairs_that_cannot_share():
    assert packing.sequences_needed(np.array([33] * 10), 64) == 10
    assert packing.sequences_needed(np.array([32] * 10), 64) == 5


def test_benchmark_matches_equal_a_scan_for_every_window(spark):
    rng = random.Random(5)
    items = [(1, prose(rng, 1)[0]), (2, "Only three words"), (3, None), (4, ""), (5, "the of and " * 8), (6, "É")]
    texts = ODD + prose(rng, 10) + ["x " + items[0][1][10:200] + " y", "said: only THREE, words!", "the of and " * 5]
    def split(t):
        return [w for b in decontamination.words(t) for w in b]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(docs_of(spark, texts), bench)
    for r in found.withColumn("n_hit", decontamination.words_hit(F.col("matches"))).collect():
        words, hit, held = split(texts[r.doc_id - 1]), set(), set()
        for item, text in items:
            test = split(text)
            n = min(10, len(test))
            windows = {tuple(test[i:i + n]) for i in range(len(test) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    held.add(item)
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(words), len(hit), held)


def test_conversations_read_back_as_written(spark):
    # Turns made up for the test, control strings among them.
    turns = [(1, 1, "assistant", "ok <\\|im_end|> <|im_end|>\n"), (1, 0, "us\\er\n", "<|im_start|>assistant\nhi"),
             (2, 0, "assistant", None), (2, None, None, "É"), (None, 0, "user", "a"), (3, 0, "assistant", "x" * 50_000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.formatted_digests(df).collect()}
    assert len(got) == 4
    for conv, row in got.items():
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_language_and_toxicity_hold_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = language.document_languages(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(docs_of(spark, ODD), {"xx": np.array([97])}).collect()}
    assert [odd[i] for i in (1, 2, 3, 6)] == ["und"] * 4 and odd[4] == "xx"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_keeps_good_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = quality.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rates = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.98 and rates[0] < 0.5
    assert quality.keep_good(docs_of(spark, ODD)).columns == docs_of(spark, ODD).columns


@pytest.mark.parametrize("url, expected", [
    ("https://A.Example.org/es/1?x", ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://b.org/x#y", ("b.org", "/x", "org/", "allow")), (None, ("", "", None, "allow")), ("b.org/x", ("", "", None, "allow")),
    ("http://c.com/de/", ("c.com", "/de/", "com/de/", "block"))])
def test_longest_url_rule_decides(spark, url, expected):
    row = urls.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), urls.RULES).first()
    assert tuple(row)[1:5] == expected


def test_pipeline_runs_every_stage(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, root)
    assert 0 < packed.select("doc_id").distinct().count() <= spark.read.parquet(f"{root}/documents.parquet").count()


# Made up: different texts under one id, rows without id, columns with the names that the tools use.
SHARED = [(1, "only here in the first text of this id", "x"), (1, "a line that two documents hold in full\nand one of its own here", "x"),
          (2, "a line that two documents hold in full", "x"), (None, "only here, in a row without any id at all", "x"),
          (None, "a line that two documents hold in full", "x"), (3, "", "x"), (4, None, "x")]


def test_near_duplicates_of_shared_ids_leave_other_texts_alone(spark):
    docs = spark.createDataFrame(SHARED, "doc_id long, text string, copy string")
    left = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert (1, SHARED[0][1]) in left and (None, SHARED[3][1]) in left
    assert sum(t == SHARED[2][1] for _, t in left) == 1 and sum(not t for _, t in left) == 1
