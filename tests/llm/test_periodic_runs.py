"""Periodic runs, against a scan of every lag."""

from __future__ import annotations

import hashlib
import random

import pytest

from opinio.llm import periodic_runs
from tests.llm.test_text_operators import SPACES
from tests.llm.texts import SCHEMA, corpus, sentence


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j - i + lag >= max(6, 4 * lag):
                found.setdefault((i, j - i + lag), lag)  # the smallest lag comes first
            i = max(j, i + 1)
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def looping_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with loops of many periods, side by side and within each other."""
    rng = random.Random(6)
    texts: list[str | None] = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            unit = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))] if i % 2 else sentence(rng, rng.randint(1, 40))
            words += sentence(rng, rng.randint(0, 20)) + unit * rng.randint(1, 7) + unit[:rng.randint(0, len(unit))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    inner = ["a"] * 7 + ["b"]
    texts += [" ".join(inner * 5), " ".join("ab" * 3), "a " * 5, "a " * 6, "a a a a a A", "\x0ba  a\ta a\na a\r"]
    return [*enumerate(texts), *corpus()[-16:], (None, "x " * 9), (None, None)]


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_a_scan_of_every_lag(spark):
    texts = looping_texts()
    got = periodic_runs.collapse_runs(spark.createDataFrame(texts, SCHEMA).repartition(2)).collect()
    want = []
    for key, text in texts:
        words = SPACES.findall(text or "")
        runs = all_runs(words)
        want.append((key, len(words), runs, collapsed(words, runs)))
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got), key=str) == sorted(want, key=str)
    assert sum(len(r.runs) for r in got) > 150


def test_one_long_loop_in_a_very_long_text():
    import numpy as np
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 63, 300_000).astype(np.uint64)
    words[50_000:250_000] = np.tile(words[50_000:90_000], 5)
    found = periodic_runs.find_runs(words, np.array([0, len(words)]))
    assert [x.tolist() for x in found] == [[50_000], [200_000], [40_000]]


def test_digests_name_the_run_that_repeats_most(spark):
    text = "u " + "a b " * 4 + "c d e " * 5 + "f g " * 5 + "end"
    got = periodic_runs.run_digests(periodic_runs.collapse_runs(spark.createDataFrame([(1, text), (2, "x y"), (3, None)], SCHEMA)))
    got = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    runs = all_runs(text.split())
    listed = sha("".join(f"{a},{b},{c}\n" for a, b, c in runs))
    assert len(runs) == 3 and got[1] == (3, 9, 15, 3, 5000, listed, sha("u a b c d e f g end"))
    assert got[2] == (0, None, None, None, None, sha(""), sha("x y")) and got[3][-1] == sha("")


@pytest.mark.parametrize("count", [0, 1])
def test_small_tables(spark, count):
    frame = spark.createDataFrame([(1, "")] * count, SCHEMA)
    assert periodic_runs.collapse_runs(frame).count() == count
