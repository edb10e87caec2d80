"""Align two tokenizers: which tokens of one stand where those of the other do.

Both tokenizers tell which span of the text each token covers. Where spans of
both end together, the text is cut into groups, such as two tokens of one
tokenizer that are three of the other. Spans are no finer than characters. So
tokens that share a character, and tokens for single bytes, get their exact
place from the bytes they decode to.

No token of either kind reaches over the space between two words. So each
word of a block of text is tokenised once, however often it occurs.

Tokens that end together are linked. How often the corpus links two ids tells
which token of one vocabulary is the other's usual counterpart.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.text import hash_spaced_words, prepare, read_table, slices, small_batches, together
from opinio.session import new_run_folder

#: Text whose words are tokenised together, and how many of them at a time; spans take much memory.
BLOCK_BYTES = 3 << 20
WORDS_AT_ONCE = 1 << 12
WORDS_IN_LINE = 64
#: Links that are counted together.
LINKS_AT_ONCE = 1 << 20


@dataclass
class Tokens:
    """Tokens of several texts: ids, which text each is of, and the byte where it ends."""

    ids: np.ndarray
    text: np.ndarray
    end: np.ndarray


@dataclass
class Vocabulary:
    """Bytes of each id, and the id as it is written within a group and at the end of its part of one."""

    decoded: list[bytes]
    sizes: np.ndarray
    inner: np.ndarray
    last: np.ndarray
    encode: object


def _vocabulary(pieces: list[bytes], end: bytes, encode) -> Vocabulary:
    inner, last = (np.array([b"%d%b" % (i, sign) for i in range(len(pieces))], object) for sign in (b",", end))
    return Vocabulary(pieces, np.array([len(p) for p in pieces], np.int64), inner, last, encode)


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level tokenizer file of the ``tokenizers`` library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = tokenizer.get_added_tokens_decoder()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return _vocabulary([n.encode() if i in special else bytes(byte[c] for c in n) for i, n in enumerate(names)], b"|", tokenizer.encode_batch)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A model file of the ``sentencepiece`` library."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    single = re.compile("<0x([0-9A-F]{2})>")
    decoded = [bytes.fromhex(m[1]) if (m := single.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
    return _vocabulary(decoded, b";", model.encode)


def _placed(vocabulary: Vocabulary, flat: np.ndarray, counts: list[int], begin: np.ndarray, end: np.ndarray) -> Tokens:
    """Tokens with the exact byte where each ends, given spans that are no finer than characters."""
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(flat):
        return Tokens(flat, text, end)
    # A span's end is exact unless the next token begins before it, or is still within its character.
    exact = np.append((begin[1:] >= end[:-1]) & (end[:-1] > begin[:-1]) | (np.diff(text) != 0), True)
    exact = np.flatnonzero(exact)
    following = exact[np.searchsorted(exact, np.arange(len(flat)))]
    decoded = np.cumsum(vocabulary.sizes[flat])
    return Tokens(flat, text, end[following] - (decoded[following] - decoded))


def byte_tokens(vocabulary: Vocabulary, texts: list[str]) -> Tokens:
    """Tokens of the texts put one after the other, each tokenised by itself."""
    found = vocabulary.encode(texts, add_special_tokens=False)
    ids = [e.ids for e in found]
    counts = [len(i) for i in ids]
    spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in found)), np.int64, 2 * sum(counts)).reshape(-1, 2)
    first = np.cumsum([0, *map(len, texts)])
    spans += np.repeat(first[:-1], counts)[:, None]
    # These spans count characters.
    joined = np.frombuffer("".join(texts).encode(), np.uint8)
    byte = np.append(np.flatnonzero((joined & 0xC0) != 0x80), len(joined))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(counts))
    return _placed(vocabulary, flat, counts, byte[spans[:, 0]], byte[spans[:, 1]])


def piece_tokens(vocabulary: Vocabulary, texts: list[str]) -> Tokens:
    """The same for texts that begin with a space, which this kind of model adds itself."""
    found = [text.pieces for text in vocabulary.encode([t[1:] for t in texts], return_type="proto", num_threads=1)]
    counts = [len(pieces) for pieces in found]
    # One number for both, as each look at a piece costs time.
    both = np.array([p.id << 32 | p.end for pieces in found for p in pieces], np.int64)
    ids, end = both >> 32, both & 0xFFFFFFFF
    first = np.cumsum([0, *(len(t.encode()) for t in texts)])[:-1]
    end += np.repeat(first + 1, counts)  # spans count bytes after the added space
    # Each span begins where the one before it ends.
    begin = np.concatenate([[-1], end[:-1]])[:len(end)]
    return _placed(vocabulary, ids, counts, begin, end)


def _decode_to(vocabulary: Vocabulary, tokens: Tokens, texts: list[bytes]) -> np.ndarray:
    """Which texts their tokens decode to, byte by byte."""
    first = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
    pieces = list(map(vocabulary.decoded.__getitem__, tokens.ids.tolist()))
    # Normally all do: then the whole is the same, and each text's tokens end where it does.
    ends = np.concatenate([[0], np.cumsum(vocabulary.sizes[tokens.ids])])[first[1:]]
    if np.array_equal(ends, np.cumsum([len(t) for t in texts])) and b"".join(pieces) == b"".join(texts):
        return np.ones(len(texts), bool)
    first = first.tolist()
    return np.array([b"".join(pieces[a:b]) == t for a, b, t in zip(first, first[1:], texts)], bool)


def _written_groups(a: Tokens, b: Tokens, a_vocabulary: Vocabulary, b_vocabulary: Vocabulary, cuts: np.ndarray, n: int) -> list[bytes]:
    """Groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    groups, parts = [], []
    for tokens, vocabulary in ((a, a_vocabulary), (b, b_vocabulary)):
        group = np.searchsorted(cuts, tokens.end)
        final = np.append(np.diff(group) != 0, True)[:len(group)]
        groups.append(group)
        parts.append(np.where(final, vocabulary.last[tokens.ids], vocabulary.inner[tokens.ids]))
    # Within a group, tokens of the first tokenizer come first.
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    written = np.concatenate(parts)[order].tolist()
    first = (np.searchsorted(a.text, np.arange(n + 1)) + np.searchsorted(b.text, np.arange(n + 1))).tolist()
    return [b"".join(written[x:y])[:-1] for x, y in zip(first, first[1:])]


@dataclass
class Aligned:
    """Alignments of several words: numbers of tokens and links, linked ids one after the other, and groups."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray
    groups: list[bytes]
    right: np.ndarray


def align_words(words: list[bytes], alone: np.ndarray, a_vocabulary: Vocabulary, b_vocabulary: Vocabulary) -> Aligned:
    """Align the tokens of words that each begin with a space.

    Words are tokenised in lines of several, which is faster. Those with other
    white space at an end are ``alone``, as tokens could reach over it.
    """
    n = len(words)
    line = np.cumsum(alone | np.append(True, alone[:-1])[:n] | (np.arange(n) % WORDS_IN_LINE == 0))
    edges = np.flatnonzero(np.append(True, np.diff(line) != 0)[:n]).tolist() + [n]
    texts = [b"".join(words[x:y]).decode() for x, y in zip(edges, edges[1:])]
    ends = np.cumsum([len(w) for w in words])
    a, b = byte_tokens(a_vocabulary, texts), piece_tokens(b_vocabulary, texts)
    for tokens in (a, b):
        tokens.text = np.minimum(np.searchsorted(ends, tokens.end), max(0, n - 1))
    right = _decode_to(a_vocabulary, a, words) & _decode_to(b_vocabulary, b, words)
    beside = np.isin(line, line[~right]) & ~alone
    if beside.any():  # what a tokenizer changes must not touch other words
        return align_words(words, alone | beside, a_vocabulary, b_vocabulary)
    a, b = (Tokens(t.ids[keep], t.text[keep], t.end[keep]) for t in (a, b) for keep in (right[t.text],))
    cuts, at_a, at_b = np.intersect1d(a.end, b.end, assume_unique=True, return_indices=True)
    counts = [np.bincount(text, minlength=n) for text in (a.text, b.text, a.text[at_a])]
    return Aligned(*counts, a.ids[at_a], b.ids[at_b], _written_groups(a, b, a_vocabulary, b_vocabulary, cuts, n), right)


def align_block(texts: pa.Array, a_vocabulary: Vocabulary, b_vocabulary: Vocabulary, digest: bool) -> pa.RecordBatch:
    """Align whole texts by way of their distinct words."""
    texts = pc.fill_null(texts, "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    words = together([hash_spaced_words(part.column(0)) for part in slices(pa.record_batch([spaced], ["text"]), "text")])
    _, where, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    alone = np.zeros(len(words.hashes), bool)
    alone[words.first[:-1][words.counts() > 0]] = alone[words.first[1:][words.counts() > 0] - 1] = True
    parts = [align_words(words.bytes_of(some), alone[some], a_vocabulary, b_vocabulary)
             for some in np.split(where, range(WORDS_AT_ONCE, len(where), WORDS_AT_ONCE))]
    n_a, n_b, n_links, linked_a, linked_b, right = (
        np.concatenate([getattr(p, name) for p in parts]) for name in ("n_a", "n_b", "n_links", "linked_a", "linked_b", "right"))
    groups = list(chain.from_iterable(p.groups for p in parts))

    # A text that some word's tokens don't decode to has no tokens.
    text = np.repeat(np.arange(len(texts)), words.counts())
    whole = np.bincount(text, ~right[word], len(texts)) == 0
    total = lambda n: pa.array(np.bincount(text, n[word], len(texts)).astype(np.int64) * whole)
    taken = word[whole[text]]
    links = n_links[taken]
    place = np.repeat(np.cumsum(n_links)[taken] - np.cumsum(links), links)
    place += np.arange(len(place))
    first = np.concatenate([[0], np.cumsum(np.bincount(text, n_links[word], len(texts)) * whole)]).astype(np.int32)
    linked = [pa.ListArray.from_arrays(pa.array(first), pa.array(ids[place], pa.int32())) for ids in (linked_a, linked_b)]
    edges = words.first.tolist()
    written = (b";".join([groups[i] for i in word[a:b].tolist()]) if ok else b"" for a, b, ok in zip(edges, edges[1:], whole.tolist()))
    written = [hashlib.sha256(g).hexdigest() if g else "" for g in written] if digest else list(written)
    return pa.record_batch([total(n_a), total(n_b), *linked, pa.array(written, pa.string())], ["n_a", "n_b", "linked_a", "linked_b", "groups"])


def align_tokens(rows: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """How a byte-level tokenizer (a) and a sentencepiece model (b) cut each text.

    Returns ``key, n_a, n_b, linked_a, linked_b, groups``: the numbers of
    tokens, the ids of tokens that end at the same byte, in order, and the
    groups between these places, written as ``a1,a2|b1;a3|b2,b3``. With
    ``digest``, ``groups`` is the SHA-256 of that instead, which takes much
    less room.

    Texts are tokenised with a space before them. Null and empty texts have no
    tokens, nor do those that a tokenizer changes, so that its tokens decode to
    other bytes. Keys may be of any type, null or repeated.
    """
    prepare(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_vocabulary(a_path), piece_vocabulary(b_path)
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                found = align_block(part.column("text"), a, b, digest)
                yield pa.record_batch([part.column("key"), *found.columns], ["key", *found.schema.names])

    return (rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {rows.schema[key].dataType.simpleString()}, n_a bigint, n_b bigint, "
                             "linked_a array<int>, linked_b array<int>, groups string")
            .withColumnRenamed("key", key))


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often the corpus links two ids: ``a, b, n``, with ``best`` if no other ``a`` has more links with ``b``.

    Of two tokens that end together, the shorter one's bytes end the longer
    one. So there are at most as many pairs as the vocabularies have bytes,
    however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, "linked_a", LINKS_AT_ONCE) for b in batches):
            a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("linked_a", "linked_b"))
            pairs, n = np.unique(a << 32 | b, return_counts=True)
            yield pa.record_batch([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n, pa.int64())], ["a", "b", "n"])

    pairs = aligned.select("linked_a", "linked_b").mapInArrow(count, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to stored alignments: what the corpus says of each text's links.

    ``n_best`` links are with the most frequent counterpart of their ``b``;
    ``count_sum`` adds up how often the corpus has each link's pair.
    """
    pairs = linked_pairs(aligned).toPandas()  # bounded by the vocabularies
    code = pairs["a"].to_numpy(np.int64) << 32 | pairs["b"].to_numpy(np.int64)
    order = np.argsort(code)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (code[order], pairs["n"].to_numpy(np.int64)[order], pairs["best"].to_numpy(bool)[order]))
    schema = aligned.drop("linked_a", "linked_b").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n, best = shared.value
        for batch in chain.from_iterable(slices(b, "linked_a", LINKS_AT_ONCE) for b in batches):
            linked = batch.column("linked_a")
            a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("linked_a", "linked_b"))
            at = np.searchsorted(code, a << 32 | b)
            links = pc.list_value_length(linked).to_numpy()
            ends = np.cumsum(links)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (best[at], n[at])]
            kept = batch.drop_columns(["linked_a", "linked_b"])
            yield pa.record_batch([*kept.columns, pa.array(links, pa.int64()), *[pa.array(s[ends] - s[ends - links], pa.int64()) for s in sums]],
                                  [*kept.schema.names, "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(run, schema)


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document under two public tokenizers.

    Alignments are stored in the session's shared folder, so texts are
    tokenised once. The result is stored there as well, as batches are small
    only for queries that run here.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    path = new_run_folder(spark, "alignment")
    with small_batches(spark, BLOCK_BYTES):
        aligned.write.parquet(f"{path}/aligned")
        with_link_counts(spark.read.parquet(f"{path}/aligned")).write.parquet(f"{path}/counted")
    return (spark.read.parquet(f"{path}/counted")
            .select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")))
