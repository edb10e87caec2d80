"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

Instead of merging each text on its own, the distinct pieces of a whole block
of texts are encoded together: an inverted index lists, for every token pair,
the places where it stands, and the merges are applied in the order of their
ranks to all places at once. Only the neighbours of merged tokens enter the
index anew. Each text is then put together from its pieces' tokens.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opinio.llm.text import hash_parts, prepare, read_table, slices

#: How texts are cut into pieces, which are encoded separately (the vocabularies' own patterns).
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
#: Bytes of text whose distinct pieces are encoded together.
BLOCK_BYTES = 6 << 20

_NO_MERGE = np.iinfo(np.int32).max
_wide_space = regex.compile(r"[\s--[\x00-\x7f]]", regex.V1).search


class Vocabulary:
    """What merging needs: first tokens, merge ranks and how to cut a text.

    ``pairs`` gives the rank and the token of each pair that merges, with the
    lowest rank first to merge.
    """

    def __init__(self, first: list[int], last: list[int], pairs: dict[tuple[int, int], tuple[int, int]]):
        self.first, self.last = np.array(first, np.int64), np.array(last, np.int64)
        found = sorted((a << 32 | b, rank, token) for (a, b), (rank, token) in pairs.items())
        self._pairs, self._ranks, tokens = np.array(found, np.int64).T.copy()
        self.token_of_rank = np.zeros(self._ranks.max() + 1, np.int64)
        self.token_of_rank[self._ranks] = tokens

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or ``_NO_MERGE``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._ranks[at], _NO_MERGE)

    #: Whether white space belongs to tokens.
    keeps_space: bool

    def cut(self, part: str) -> list[str]:
        """The pieces of a part, which are encoded separately."""
        raise NotImplementedError

    def reaches_across(self, part: str) -> bool:
        """Whether a piece may reach from this part into the next."""
        return False


class ByteVocabulary(Vocabulary):
    """A file of base64 tokens with their ranks; white space belongs to the tokens."""

    keeps_space = True

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    pairs[ranks[token[:i]], ranks[token[i:]]] = rank, rank
        single = [ranks[bytes([b])] for b in range(256)]
        super().__init__(single, single, pairs)
        self._pieces = regex.compile(BYTE_PATTERN).findall

    def cut(self, part: str) -> list[str]:
        # Most parts are a space and letters.
        return [part] if part[part[:1] == " ":].isalpha() else self._pieces(part)

    def reaches_across(self, part: str) -> bool:
        # White space beyond ASCII is taken for a letter by the word search.
        return not part.isascii() and _wide_space(part) is not None


class WordVocabulary(Vocabulary):
    """A tokenizer file whose tokens mark the ends of words; white space is dropped."""

    keeps_space = False

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str
        with open(path, encoding="utf-8") as text:
            model = json.load(text)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        # Bytes are written as printable characters: their own where they have one, else the next from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        letters = [chr(b if b in printable else next(others)) for b in range(256)]
        super().__init__([ids[c] for c in letters], [ids[c + end] for c in letters], pairs)
        self._pieces = regex.compile(WORD_PATTERN).findall

    def cut(self, part: str) -> list[str]:
        if part.isascii():
            part = part.lower()
        elif "\u03a3" in part or not is_normalized("NFC", part):
            part = self._normalize(part)
        else:  # as the tokenizer does, but for the letter sigma at the end of words
            part = part.lower()
        return [part] if part.isalpha() else self._pieces(part)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, read once in each process."""
    return WordVocabulary(path) if path.endswith(".json") else ByteVocabulary(path)


def replay_merges(pieces: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and where each piece's begin."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    n = int(bounds[-1])
    if not n:
        return np.zeros(0, np.uint32), bounds
    # Tokens form linked lists; place n stands for "none" on either side.
    letters = np.frombuffer(b"".join(pieces), np.uint8)
    token = np.append(vocab.first[letters], -1)
    ends = bounds[1:][sizes > 0] - 1
    token[ends] = vocab.last[letters[ends]]
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends] = n
    before[bounds[:-1][sizes > 0]] = n
    rank = vocab.merge_rank(token, token[np.minimum(after, n)])
    rank[n] = _NO_MERGE
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(places: np.ndarray) -> None:
        """Enter pairs, given by the places of their left tokens, into the index."""
        order = np.argsort(rank[places], kind="stable")
        places = places[order]
        ranks = rank[places]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(places)]
        for a, b in zip(starts, starts[1:]):
            r = int(ranks[a])
            if r not in index:
                index[r] = []
                heappush(queue, r)
            index[r].append(places[a:b])

    if len(first := np.flatnonzero(rank != _NO_MERGE)):
        add(first)
    while queue:
        r = heappop(queue)
        found = index.pop(r)
        left = found[0] if len(found) == 1 else np.concatenate(found)
        left = left[rank[left] == r]
        if not len(left):
            continue
        left = np.sort(left)
        right = after[left]
        shared = np.flatnonzero(left[1:] == right[:-1]) + 1
        if len(shared):  # as in "aaa": the earlier pair takes the token
            keep = np.ones(len(left), dtype=bool)
            for i in shared.tolist():
                keep[i] = not keep[i - 1]
            left, right = left[keep], right[keep]
        token[left] = vocab.token_of_rank[r]
        token[right] = -1
        rank[right] = _NO_MERGE
        after[left] = after[right]
        before[after[left]] = left
        previous = before[left]
        fresh = previous != n
        fresh[1:] &= previous[1:] != left[:-1]
        touched = np.concatenate([left, previous[fresh]])
        rank[touched] = vocab.merge_rank(token[touched], token[after[touched]])
        touched = touched[rank[touched] != _NO_MERGE]
        if len(touched):
            add(touched)
    alive = token[:n] >= 0
    return token[:n][alive].astype(np.uint32), np.concatenate([[0], np.cumsum(alive)])[bounds]


def encode_block(texts: pa.Array, vocab: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: their token ids in a row, and where each text's begin.

    Each distinct part of the texts (told apart by 64-bit hashes) is cut into
    pieces and encoded once.
    """
    runs = [hash_parts(run.column(0), vocab.keeps_space) for run in slices(pa.record_batch([texts], ["text"]), "text")]
    if not runs:
        return
    distinct, example, which = np.unique(np.concatenate([r.hashes for r in runs]), return_index=True, return_inverse=True)
    order = np.argsort(example)
    lengths = np.cumsum([0, *(len(r.hashes) for r in runs)])
    within = np.searchsorted(example[order], lengths)
    number: dict[str, int] = {}
    pieces, sizes, across = [], np.zeros(len(distinct), np.int64), np.zeros(len(distinct), dtype=bool)
    for run, at, a, b in zip(runs, lengths, within, within[1:]):
        for i, part in zip(range(a, b), run.bytes_of(example[order[a:b]] - at)):
            part = part.decode("utf-8", "replace")
            across[i] = vocab.reaches_across(part)
            found = vocab.cut(part)
            sizes[i] = len(found)
            pieces.extend([number.setdefault(p, len(number)) for p in found])
    ids, bounds = replay_merges([p.encode() for p in number], vocab)
    ids, starts = _gather(ids, bounds, np.array(pieces, np.int64))
    bounds = starts[np.concatenate([[0], np.cumsum(sizes)])]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    which = place[which]
    row = 0
    for run, at in zip(runs, lengths):
        parts = which[at:at + len(run.hashes)]
        tokens, starts = _gather(ids, bounds, parts)
        first = starts[run.first]
        n = len(first) - 1
        if across[parts].any():  # such texts are cut as a whole
            odd = np.add.reduceat(np.append(across[parts], False), np.minimum(run.first[:-1], len(parts)))
            each = [tokens[a:b] for a, b in zip(first, first[1:])]
            for k in np.flatnonzero((odd > 0) & (run.counts() > 0)):
                each[k] = replay_merges([p.encode() for p in vocab.cut(texts[row + int(k)].as_py())], vocab)[0]
            tokens, first = np.concatenate(each), np.cumsum([0, *map(len, each)])
        yield tokens, first
        row += n


def _gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given runs of ``values`` in a row, and where each begins."""
    counts = bounds[which + 1] - bounds[which]
    starts = np.concatenate([[0], np.cumsum(counts)])
    return values[np.repeat(bounds[which] - starts[:-1], counts) + np.arange(starts[-1])], starts


def encode(rows: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text without special tokens: ``key, ids``.

    ``path`` names a vocabulary file that executors can open. Null and empty
    texts get no ids; texts of any length are encoded whole.
    """
    prepare(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            for block in slices(batch, "text", BLOCK_BYTES):
                at = 0
                for ids, first in encode_block(block.column("text"), vocab):
                    lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.view(np.int32)))
                    yield pa.record_batch([block.column("key").slice(at, len(lists)), lists], ["key", "ids"])
                    at += len(lists)

    return (rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key))


def decode(rows: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes that token ids stand for, beside the ids: ``key, ids, decoded``."""
    prepare(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary(path).tokens.__getitem__
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts = [b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else None for x in part.column("ids")]
                yield pa.record_batch([part.column("key"), part.column("ids"), pa.array(texts, pa.binary())], ["key", "ids", "decoded"])

    return (rows.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
            .mapInArrow(run, f"key {kind}, ids array<int>, decoded binary").withColumnRenamed("key", key))


def round_trip_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
