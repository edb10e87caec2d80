"""Alignment of two tokenizers, against tokens joined one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from opinio.llm import token_alignment
from opinio.llm.text import small_batches
from tests.llm.texts import SCHEMA, corpus

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Made-up texts with characters of several bytes, special tokens' strings and characters that a tokenizer changes.
ODD = ["漢字 𝔘𝔫𝔦 \U0001f9ff\U0001f600x", "é é ẹ̀ ﬁ Ａ", "a▁b", "<s> </s> <|endoftext|> <unk> <0x41>", "  two  spaces  ", "\n\n\t\r\n", "\x00\x01\x7f",
       "​ ﻿", "नमस्ते दुनिया", "한국어 조선말", "🏳️‍🌈👩‍👩‍👧", " ", "ſK"]


@pytest.fixture(scope="module")
def rows():
    texts = [t for _, t in corpus()[::2]] + ODD + ODD[:3]
    return [*enumerate(texts), (None, "no id"), (None, None)]


def expected(rows):
    """From the tokens' own names, byte by byte."""
    byte = Tokenizer.from_file(PATHS[0])
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    out = []
    for key, text in rows:
        text = text or ""
        a = [(i, bytes(value[c] for c in byte.id_to_token(i))) for i in byte.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if (p := piece.id_to_piece(i)).startswith("<0x") else p.replace("▁", " ").encode())
             for i in piece.encode(text)]
        whole = (" " + text).encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            a, b = [], []
        ends = []
        for side in (a, b):
            at = 0
            ends.append([(at := at + len(x)) for _, x in side])
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups, last = [], 0
        for cut in shared:
            sides = (",".join(str(i) for (i, _), e in zip(side, end) if last < e <= cut) for side, end in zip((a, b), ends))
            groups.append("|".join(sides))
            last = cut
        links = [(a[ends[0].index(c)][0], b[ends[1].index(c)][0]) for c in shared]
        out.append((key, len(a), len(b), links, ";".join(groups)))
    return out


def test_groups_and_links_match_tokens_joined_one_by_one(spark, rows):
    got = token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(2), *PATHS).collect()
    got = [(r.doc_id, r.n_a, r.n_b, list(zip(r.linked_a, r.linked_b)), r.groups) for r in got]
    want = expected(rows)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(not r[1] for r in want) >= 4 and sum(len(r[3]) < min(r[1], r[2]) for r in want) >= 10


def test_counts_over_the_corpus(spark, rows, tmp_path):
    rows = [r for r in rows if r[0] is not None]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_document_tokens(spark, str(tmp_path)).collect()}
    want = expected(rows)
    counts = Counter(pair for r in want for pair in r[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for key, n_a, n_b, links, groups in want:
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert got[key] == (n_a, n_b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest)


def test_long_lists_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    rows = spark.range(0, 4000, 1, 1).selectExpr("array_repeat(1, 1000) as linked")
    with small_batches(spark, 1 << 20):
        found = [r["size"] for r in rows.mapInArrow(sizes, "size long").collect()]
    assert max(found) <= 1 << 20 and sum(found) >= 16_000_000
    assert spark.conf.get(setting, None) == before


def test_empty_table(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *PATHS).count() == 0
