"""Lines that many texts share, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from opinio.llm import repeated_lines
from tests.llm.texts import SCHEMA, sentence

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_pages() -> list[tuple[int | None, str | None]]:
    """Invented pages with common lines in several spellings, and odd rows."""
    rng = random.Random(2)
    common = [" ".join(sentence(rng, 12)) for _ in range(6)] + ["é" * 40, "É" * 40, "x" * 39, "short"]
    pages: list[tuple[int | None, str | None]] = []
    for i in range(60):
        lines = [" ".join(sentence(rng, rng.randint(1, 15))) for _ in range(rng.randint(0, 8))]
        for line in common[:1 + i % len(common)]:
            lines.insert(rng.randint(0, len(lines)), rng.choice([line, line.upper() if line.isascii() else line, f" \t{line}\r"]))
        pages.append((i * 7 % 61, "\n".join(lines)))
    rare = " ".join(sentence(rng, 12))
    pages += [(100 + i, f"{rare}\n{rare}") for i in range(4)]
    # Repeated rows, and rows without an id.
    return [*pages, pages[5], pages[5], (None, pages[9][1]), (None, common[0]), (200, None), (201, ""), (202, "\n\n")]


def expected(pages):
    number = lambda key: -1 if key is None else key
    texts = defaultdict(set)
    for key, text in pages:
        for line in (text or "").split("\n"):
            texts[line.strip(SPACE).translate(LOWER)].add(number(key))
    out = []
    for key, text in pages:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            found = line.strip(SPACE).translate(LOWER)
            if len(found) < 40 or len(texts[found]) < 5 or max(texts[found]) == number(key):
                kept.append(line)
        out.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("segment_lines", [repeated_lines.SEGMENT_LINES, 64])
def test_shared_lines_match_brute_force(spark, monkeypatch, segment_lines):
    monkeypatch.setattr(repeated_lines, "SEGMENT_LINES", segment_lines)
    pages = made_up_pages()
    got = repeated_lines.drop_shared_lines(spark.createDataFrame(pages, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got), key=str) == expected(pages)
    assert sum(r.n_dropped for r in got) > 100


def test_few_lines_that_occur_once_pass_the_filters():
    rng = np.random.default_rng(1)
    segments = repeated_lines.Segments(200_000)
    once, again = (rng.integers(0, 1 << 63, 100_000).astype(np.uint64) for _ in range(2))
    import pyarrow as pa
    blocks = [(False, once), (False, again), (False, again[:50_000]), (True, again[50_000:])]
    table = pa.table({"segment": [0] * 4, "again": [a for a, _ in blocks], "hashes": [h.tobytes() for _, h in blocks]})
    bits = np.frombuffer(repeated_lines._fill_filters(segments)(table).column("twice")[0].as_py(), np.uint8)
    bits = np.unpackbits(bits, bitorder="little").astype(bool)

    def share(hashes):
        a, b = segments.places(repeated_lines.mix(hashes), segments.bits, 2)
        return (bits[a] & bits[b]).mean()
    assert share(again) == 1 and share(once) < 0.1


def test_empty_table_and_registered_digests(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repeated_lines.drop_shared_lines(nothing).count() == 0
    pages = [(i, f"{'a shared line ' * 4}\n{i}") for i in range(6)]
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in repeated_lines.drop_lines_documents_share(spark, str(tmp_path)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {i: (2, int(i < 5), sha(text if i == 5 else str(i))) for i, text in pages}
