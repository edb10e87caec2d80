"""All stages of the corpus pipeline on a small table with awkward rows and columns."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

LETTERS = {"aa": "abcdeinrst", "bb": "fghijklmop"}


def test_sequences_can_be_rebuilt(spark, tmp_path):
    # Two invented languages, near copies, a shared passage, repeated and missing ids, and
    # columns with names that the stages might use themselves.
    rng = random.Random(4)
    word = lambda lang: "".join(rng.choices(LETTERS[lang], k=rng.randint(3, 8)))
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    passage = text("aa", 30)
    texts = [(lang, text(lang, 60)) for lang in LETTERS for _ in range(15)]
    texts += [("aa", texts[0][1]), ("aa", texts[1][1] + " more"), ("aa", f"{passage} {text('aa', 50)}"), ("aa", f"{text('aa', 50)} {passage}"),
              ("bb", text("bb", 3000)), ("aa", None), ("bb", "12 34"), (None, "")]
    ids = [*range(25), *[7] * 5, *[None] * 3, *range(100, 105)]
    rows = [(i, t, lang, 0, "k", "s", "mine", "x") for i, (lang, t) in zip(ids, texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars int, kept string, some string, corpus_row string, key string")
    frame.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.corpus_row].append((r.piece, r.doc_id, r.tokens))
        sequences[r.sequence_id].append((r.offset, r.tokens))
    for members in sequences.values():
        end = 0
        for offset, tokens in sorted(members):
            assert offset == end
            end += len(tokens)
        assert end <= 2048

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = {(parts[0][1], tuple(np.concatenate([p[2] for p in sorted(parts)]))) for parts in pieces.values()}
    encoded = lambda t: (*tokenizer.encode(t, add_special_tokens=False).ids, 0)
    # A copy, a near copy and three texts without letters go. A row without an id comes last, so it loses the passage.
    stay = [*zip(ids, (t for _, t in texts))]
    want = {(i, encoded(t)) for i, t in stay[:30] + stay[33:35]} | {(None, encoded(texts[32][1].removeprefix(passage + " ")))}
    assert whole == want and len(pieces) == len(want)


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
