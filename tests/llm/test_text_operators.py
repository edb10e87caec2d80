"""Operators on texts against brute force, round trips and held-out texts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opinio.llm import bpe, context_tree, language_id, licenses, packing, repeats, set_join, sharding
from tests.llm.texts import SCHEMA, corpus, sentence

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_a_permutation_of_exact_sizes(spark, docs, rows, tmp_path):
    # Repeated rows, and columns named like the new ones.
    odd = docs.union(docs.limit(5)).withColumn("Slot", F.lit("x")).withColumn("key", F.lit(1))
    odd.write.parquet(str(tmp_path / "t"))
    got = sharding.shuffle_into_shards(spark.read.parquet(str(tmp_path / "t")), 8)
    assert sorted(got.columns) == ["doc_id", "key", "shard", "slot", "text"]
    got = got.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in odd.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table_gives_empty_shards(nothing):
    assert sharding.shuffle_into_shards(nothing).count() == 0


def test_hypergeometric_counts_follow_the_distribution():
    rng = random.Random(3)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20000)]
    assert abs(np.mean(drawn) - 6) < 0.05 and abs(np.var(drawn) - 20 * .3 * .7 * 80 / 99) < 0.15
    large = sharding.hypergeometric(rng, 10 ** 12, 7 * 10 ** 12, 10 ** 6)
    assert abs(large - 125_000) < 3000


def test_communication_matrix_keeps_both_sums():
    sizes = [5, 0, 17, 1, 100]
    matrix = sharding.communication_matrix(sizes, 8, 1)
    assert [sum(r) for r in matrix] == sizes
    assert sorted(map(sum, zip(*matrix))) == [15] * 5 + [16] * 3


def test_near_duplicate_groups_match_brute_force(docs, rows):
    sets = {}
    for key, text in rows:
        words = SPACES.findall((text or "").translate(LOWER))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.link_similar(docs).collect()}
    assert got == {k: (len(s), root(k)) for k, s in sets.items()}


def test_repeated_passages_match_brute_force(docs, rows):
    seen, want = set(), {}
    for key, text in rows:
        words = SPACES.findall(text or "")
        removed = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                removed[i:i + 20] = [True] * 20
            seen.add(window)
        want[key] = (len(words), sum(removed), " ".join(w for w, r in zip(words, removed) if not r))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_rows_with_repeated_or_missing_ids_are_told_apart(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(sentence(rng, n))
    passage, a, b, c, d, e = words(30), *(words(60) for _ in range(5))
    schema = SCHEMA + ", n_chars bigint"
    frame = lambda rows: spark.createDataFrame([(i, t, len(t)) for i, t in rows], schema).repartition(3)
    answer = lambda got: sorted(((r.doc_id, r.text) for r in got.collect()), key=str)
    # A batch loaded twice, and clean texts without an id.
    near = frame([(7, a), (7, a), (3, a), (3, a), (5, b), (5, b), (None, c), (None, d), (None, d), (None, b)])
    assert answer(set_join.keep_one_of_each_group(spark, near, "")) == sorted([(3, a), (5, b), (None, c), (None, d)], key=str)
    held = frame([(1, passage), (5, f"{a} {passage}"), (5, f"{b} {passage}"), (5, c), (None, f"{passage} {d}"), (None, e), (None, passage)])
    assert answer(repeats.cut_repeated_passages(spark, held, "")) == sorted([(1, passage), (5, a), (5, b), (5, c), (None, d), (None, e)], key=str)


def test_text_operators_take_empty_tables(nothing):
    assert set_join.link_similar(nothing).count() == 0
    assert repeats.remove_repeats(nothing).count() == 0
    assert licenses.find_licenses(nothing).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(packing.tokenized_pieces(nothing, path)).count() == 0
    assert context_tree.score_texts(nothing.withColumn("t", F.lit(True)), "t").count() == 0
    model = language_id.train(nothing.withColumn("lang", F.lit(None).cast("string")))
    assert language_id.identify(nothing, model).count() == 0


def test_encoding_matches_the_library_and_decodes_to_the_text(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bpe.BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for key, text in rows:
        assert list(got[key].ids) == library.encode_ordinary(text or ""), repr(text)[:60]
        assert bytes(got[key].decoded) == (text or "").encode()


def test_packed_sequences_hold_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    got = packing.pack(packing.tokenized_pieces(docs, path)).collect()
    pieces = {(r.doc_id, r.piece): r for r in got}
    total = 0
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            part, r = ids[start:start + 2048], pieces.pop((key, start // 2048))
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        total += len(ids)
    assert not pieces
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for members in bins.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(bins) <= -(-total // 2048) + 1


def test_genetic_algorithm_improves_on_best_fit():
    # Eight full bins in which best fit leaves gaps.
    rng = random.Random(11)
    sizes = []
    for _ in range(8):
        a, b = rng.randint(20, 45), rng.randint(20, 35)
        sizes += [a, b, 100 - a - b]
    plain = packing.best_fit(list(range(len(sizes))), sizes, 100, [])
    found = [packing.evolve(sizes, 100, [seed]) for seed in range(8)]
    for bins in found:
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in b) <= 100 for b in bins) and 8 <= len(bins) <= len(plain)
    score = lambda bins: packing.fitness(bins, sizes, 100)
    assert min(map(score, found)) < score(plain)


def test_crossing_with_a_neighbours_solution_saves_a_bin():
    # Triples that fill bins exactly. One island has packed the first half of them right, its neighbour the other half.
    rng = random.Random(3)
    sizes = []
    for _ in range(12):
        a, b = rng.randint(200, 450), rng.randint(200, 350)
        sizes += [a, b, 1000 - a - b]
    full = [[3 * i, 3 * i + 1, 3 * i + 2] for i in range(12)]
    own = packing.best_fit(list(range(18, 36)), sizes, 1000, [list(b) for b in full[:6]])
    guest = packing.best_fit(list(range(18)), sizes, 1000, [list(b) for b in full[6:]])
    alone = [len(packing.evolve(sizes, 1000, [3, i], [bins])) for i, bins in enumerate((own, guest))]
    both = [len(packing.evolve(sizes, 1000, [3, i], bins)) for i, bins in enumerate(([own, guest], [guest, own]))]
    assert min(alone) == 13 and min(both) == 12


def test_languages_of_held_out_texts(spark):
    # Invented languages: each has letters of its own, and some that all share.
    rng = random.Random(5)
    letters = {"aa": "abcdeinrst", "bb": "fghijeinrst", "cc": "klmnoeinrsté", "dd": "pquvweinrstß"}
    make = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 8))) for _ in range(n))
    known = [(make(lang, 60), lang) for lang in letters for _ in range(12)] + [(None, "aa"), ("text", None)]
    model = language_id.train(spark.createDataFrame(known, "text string, lang string"))
    assert model["code"].shape == (4, 7)
    asked = [(i, make(lang, 25), lang) for i, lang in enumerate(list(letters) * 8)]
    odd = [(100, None, None), (101, "", None), (102, "12 .. 34 €", None)]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(asked + odd, SCHEMA + ", lang string"), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in asked) >= 31
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i, _, _ in odd)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_codewords_of_many_languages_stay_apart():
    code = language_id.codewords(40)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(apart) >= 15 and max(apart) <= 48


def test_licences_are_named_by_ordered_sentences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n modification, are permitted. "
           "Redistributions of source code must retain the above copyright notice. "
           "Redistributions in binary form must reproduce the above copyright notice. ")
    cases = {
        1: (bsd + "Neither the name of A nor B may be used to endorse or promote products.", ["BSD-3-Clause"], 0),
        2: (bsd, ["BSD-2-Clause"], 0), 3: (None, [], 0), 4: ("", [], 0), 5: ("No terms here.", [], 0),
        6: ("Licensed under the Apache License, Version 2.0. Then text. Released under the MIT License.", ["Apache-2.0", "MIT"], 0),
        7: ("GNU General Public License, version 3, or (at your option) any later version.", ["GPL-3.0-or-later"], 0),
        8: ("My own license applies.", [], 1),
    }
    frame = spark.createDataFrame([(k, v[0], "x") for k, v in cases.items()], SCHEMA + ", licenses string")
    got = {r.doc_id: (r.licenses, r.unknown_sentences) for r in licenses.find_licenses(frame).collect()}
    assert got == {k: (v[1], v[2]) for k, v in cases.items()}


def test_licences_in_source_comments_and_tags(spark):
    bsd = """Copyright (c) 2001, A. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer."""
    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

See the GNU General Public License for more details."""
    marked = lambda mark, text: "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))
    cases = [(f"/*\n{marked(' *', bsd)}\n */\nint x;", ["BSD-2-Clause"]), (gpl, ["GPL-2.0-or-later"]), (f"/*\n{marked(' *', gpl)}\n */", ["GPL-2.0-or-later"])]
    cases += [(marked(m, t), [n]) for m in ("#", "//", "--", ";;", "!", "dnl") for t, n in ((bsd, "BSD-2-Clause"), (gpl, "GPL-2.0-or-later"))]
    cases += [(f"// SPDX-License-Identifier: {tag}\n// Copyright A", names) for tag, names in {
        "MIT": ["MIT"], "Apache-2.0": ["Apache-2.0"], "BSD-3-Clause": ["BSD-3-Clause"], "GPL-2.0-or-later WITH Classpath-exception-2.0": ["GPL-2.0-or-later"],
        "(MIT OR Apache-2.0)": ["Apache-2.0", "MIT"], "GPL-2.0-only": ["GPL-2.0"], "CC-BY-4.0": ["CC-BY"], "LGPL-2.1+": ["LGPL"]}.items()]
    both = ["Apache-2.0", "MIT"]
    cases += [(f"Terms\n{m} Released under the MIT License\n{m} Released under the Apache License 2.0", both) for m in ("*", "-", "#", "//")]
    cases += [("* Code: MIT License, all rights reserved\n* GPLv3\n* CC-BY", ["GPL-3.0", "CC-BY"]), ("All rights reserved.", ["Proprietary"])]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], SCHEMA)
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(frame).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(cases)] == cases


def test_licences_named_in_running_text(spark):
    cases = {
        "Licensed under GPL-3.0-or-later.": ["GPL-3.0-or-later"], "License: MIT": ["MIT"], "This project is MIT licensed.": ["MIT"],
        "Released under the GPL v3.": ["GPL-3.0"], "Licensed under the GNU GPL version 2.": ["GPL-2.0"], "It is available under Apache 2.0.": ["Apache-2.0"],
        "Licensed under the Apache-2.0 license.": ["Apache-2.0"], "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"], "Released under the 3-clause BSD license": ["BSD-3-Clause"], "License: BSD": ["BSD"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        # Mentions and denials grant nothing.
        "I love the Creative Commons Attribution debate.": [], "It is not licensed under the MIT license.": [], "This is not MIT licensed.": [],
        "We compared the GNU General Public License with others.": [], "It is no longer available under the GPL.": [], "The film was released by Mitra.": [],
    }
    frame = spark.createDataFrame(list(enumerate(cases)), SCHEMA)
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(frame).collect()}
    assert {text: got[i] for i, text in enumerate(cases)} == cases


def test_context_tree_scores(spark, rows):
    frame = spark.createDataFrame([(k, t, k % 5 != 0) for k, t in rows], SCHEMA + ", learn boolean")
    got = {r.doc_id: r for r in context_tree.score_texts(frame, "learn").collect()}
    tokens = {k: [*SPACES.findall((t or "").translate(LOWER)), None] for k, t in rows}
    counts = Counter(w for k, words in tokens.items() if k % 5 for w in words)
    total = sum(counts.values())
    for key, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = got[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    # Words of four syllables, each one of five at random: no model can do better than their
    # entropy, and one that sees five bytes back loses a little more, as it can't count a word's syllables.
    rng = random.Random(8)
    texts = [(i, " ".join("".join(rng.choices(["lo", "mi", "ra", "tu", "sen"], k=4)) for _ in range(80)), i % 5 != 0) for i in range(50)]
    got = context_tree.score_texts(spark.createDataFrame(texts, SCHEMA + ", learn boolean"), "learn").where("doc_id % 5 = 0").collect()
    least = -80 * 4 * math.log10(5)
    assert all(1.35 * least < r.score for r in got) and sum(r.score for r in got) < least * len(got)


def test_context_tree_probabilities_sum_to_one(spark):
    # One context with every next byte, of which few were seen.
    items = [((97 << 40 | 98 << 32 | 99 << 24 | 100 << 16 | 101 << 8 | x), 3 if x in (102, 103) else 0) for x in range(256)]
    scores = context_tree.byte_model(spark.createDataFrame(items, "item bigint, n bigint")).collect()
    assert sum(10 ** r.value for r in scores) == pytest.approx(1)
    assert max(scores, key=lambda r: r.value).item & 255 in (102, 103)
