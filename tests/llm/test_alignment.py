"""Token alignment against a direct reading of both tokenizers' output."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from royalty_mart.llm.alignment import TokenAligner, aligned_documents, gallop, token_groups

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

BYTE_LEVEL = Tokenizer.from_file(PATHS[0])
BYTE_LEVEL.encode_special_tokens = True

# Made up for the test: odd spacing, control strings, scripts without blanks, a piece blank.
TEXTS = [None, "", " ", "Don't stop.\n\n  Naïve  café\tøl\n", "<|endoftext|> and <s> are plain text", "日本語です\nか ", "a\x00b \x1c c",
         "a blank piece ▁ is not kept", "the the the", "the the the", "x" * 3000]


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner(*PATHS)


def direct(aligner, text):
    """(groups, linked id pairs) by comparing all tokens of both tokenizers, or None."""
    if not text:
        return None
    tokens = [BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)]
    spans, data = [], (" " + text).encode()
    for ids, known in zip(tokens, (aligner.a_bytes, aligner.b_bytes)):
        if b"".join(known[i] for i in ids) != data:
            return None
        ends = np.cumsum([len(known[i]) for i in ids]).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    a, b = spans
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups = [([i for i, s, e in a if start <= s and e <= end], [i for i, s, e in b if start <= s and e <= end])
              for start, end in zip([0, *cuts], cuts)]
    return groups, [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)


@given(st.sets(st.integers(0, 400), min_size=1), st.sets(st.integers(0, 400)))
def test_galloping_finds_the_first_value_not_below(wanted, among):
    wanted, among = np.array(sorted(wanted)), np.array(sorted(among | {400}))
    assert gallop(wanted, among).tolist() == np.searchsorted(among, wanted).tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(" \n\t'a1.é日 <>|s\x1c ") | st.characters(codec="utf-8"), max_size=40))
def test_any_text_gets_the_tokens_of_both_tokenizers(aligner, text):
    want, got = direct(aligner, text), aligner.align(text)
    assert (want is None) == (got is None)
    if want:
        assert aligner.groups_text(got) == written(want[0])
        assert Counter(zip((got.links >> 32).tolist(), (got.links & 0xFFFFFFFF).tolist())) == Counter(want[1])


def test_documents_are_counted_against_the_whole_corpus(spark, aligner):
    rows = [*enumerate(TEXTS), (None, "the end"), (7, "two texts of one id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string").repartition(3)
    found = [direct(aligner, text) for _, text in rows]
    count = Counter(pair for f in found if f for pair in f[1])
    most = {}
    for (_, piece), n in count.items():
        most[piece] = max(n, most.get(piece, 0))
    want = []
    for (doc_id, _), f in zip(rows, found):
        groups, links = f or ([], [])
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links),
                     hashlib.sha256(written(groups).encode()).hexdigest() if f else ""))
    got = [tuple(r) for r in aligned_documents(docs, *PATHS).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(f is None for f in found) == 3


def test_an_empty_table_gives_no_rows(spark):
    assert aligned_documents(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_groups_of_both_tokenizers_cover_the_same_bytes(spark, aligner):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in token_groups(docs, *PATHS).collect():
        if r.a_ids is None:
            continue
        a = [b"".join(aligner.a_bytes[i] for i in r.a_ids[s:e]) for s, e in zip([0, *r.a_cuts], r.a_cuts)]
        b = [b"".join(aligner.b_bytes[i] for i in r.b_ids[s:e]) for s, e in zip([0, *r.b_cuts], r.b_cuts)]
        assert a == b and b"".join(a) == (" " + TEXTS[r.doc_id]).encode()
