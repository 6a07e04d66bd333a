"""Alignment of two tokenizers: which tokens of one cover the text of which
tokens of the other, to carry embeddings or labels from one vocabulary to another.

A token ends where the decoded bytes of all tokens up to it end, so one may end
inside a character or stand for a single byte.  The texts of a slice are aligned
together, on whole arrays of such ends.

Texts are cut before single spaces between words.  Neither tokenizer has a token
across such a place, so each distinct word is encoded once in a while, not at each
of its occurrences, and the tokens of the words are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.documents import broadcast_if_small, slices

_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
#: Characters of distinct words after which a worker forgets them all.
REMEMBERED = 8_000_000


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The two tokenizers' files in ``folder``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """For every whole text ``doc_id``, ``n_a`` and ``n_b`` (tokens by the
    byte-level and by the piece tokenizer), ``n_groups``, ``n_links``, ``groups``
    and, for each distinct pair of linked ids, ``pairs`` and ``times``.

    Both tokenizers see the text with a space before it.  Where tokens of both end
    at the same byte, a group ends: ``groups`` lists the ids of each, like
    ``a1,a2|b1;a3|b2,b3``.  Tokens whose bytes overlap are linked; a pair is
    ``a * 2 ** 32 + b``.  Texts that are null, empty or not valid UTF-8, and texts
    that either tokenizer changes, have no tokens.  Repeated rows stay, each with
    the same result, and an empty table gives no rows."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(byte_level, pieces)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                found = words.align(batch.column(1)[start:stop].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *found], names=columns)

    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).mapInArrow(
        align, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
               "pairs array<bigint>, times array<int>")


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair``, how many links of all documents hold it (``n``), and whether no
    other pair with its second id has more (``best``)."""
    linked = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).toDF("pair", "times")
    counted = linked.groupBy("pair").agg(F.sum("times").alias("n"))
    # At most one row for each id of the first vocabulary stands beside another.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2 ** 32 - 1)))
    return counted.withColumn("best", F.col("n") == F.max("n").over(same_b))


def weigh_links(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """For each document with links, named by the column ``row``: how many of
    them are the best for their second id (``n_best``), and the sum of their
    counts (``count_sum``).  ``counts`` is the stored result of :func:`count_links`."""
    linked = aligned.select(row, F.inline(F.arrays_zip("pairs", "times"))).toDF(row, "pair", "times")
    return (linked.join(broadcast_if_small(counts), "pair").groupBy(row)
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))


@lru_cache(maxsize=2)
def _byte_level(path: str) -> tuple[Tokenizer, list[bytes]]:
    """The tokenizer and the bytes of each id."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # inside texts their strings are text
    # Byte-level vocabularies write printable bytes as themselves and the others,
    # in order, as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = {i: bytes(byte[c] for c in token) for token, i in tokenizer.get_vocab().items()}
    return tokenizer, [content.get(i, b"") for i in range(max(content) + 1)]


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], bool]:
    """The tokenizer, the bytes of each id, and whether none joins two words."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    content = [bytes([int(name[3:5], 16)]) if tokenizer.is_byte(i) else name.replace("▁", " ").encode()
               for i, name in enumerate(names)]
    return tokenizer, content, not any(re.search("[^▁]▁", name) for name in names)


@lru_cache(maxsize=1)
def _words(byte_level: str, pieces: str) -> _Words:
    """One memory of words for all tasks of a Python worker."""
    return _Words(byte_level, pieces)


def _lists(ids: Iterable[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))


class _Vocabulary:
    """The bytes of each id of a tokenizer."""

    def __init__(self, content: list[bytes]):
        self.content = pa.array(content, pa.binary())
        self.sizes = np.array([*map(len, content)])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes, if the first one starts at 0."""
        return np.cumsum(self.sizes[ids])

    def spells(self, tokens: pa.ListArray, words: pa.BinaryArray) -> pa.BooleanArray:
        """Whether the tokens of each word have its bytes."""
        _, ends, content = self.content.take(tokens.values).buffers()
        ends = np.frombuffer(ends, np.int32)[tokens.offsets.to_numpy()]
        return pc.equal(pa.BinaryArray.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), content]), words)


class _Words:
    """Aligns texts and remembers the tokens of their words."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.a, a_content = _byte_level(byte_level)
        self.b, b_content, self.apart = _pieces(pieces)
        self.a_bytes, self.b_bytes = _Vocabulary(a_content), _Vocabulary(b_content)
        # Each id as it is written in a list of groups, with what can follow it.
        self.n_names = max(len(a_content), len(b_content))
        self.names = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.n_names)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.a_tokens = self.b_tokens = _lists([])
        self.size = 0

    def _cut(self, text: bytes) -> list[str]:
        try:
            whole = " " + text.decode()
        except UnicodeDecodeError:
            return []
        if not text:
            return []
        return _BETWEEN_WORDS.split(whole) if self.apart else [whole]

    def _learn(self, words: list[str]) -> None:
        """Remembers the tokens of new words; null for a word that a tokenizer changes."""
        # Words that end in white space would change with a word after them.
        words.sort(key=lambda word: word[-1].isspace())
        together = sum(not word[-1].isspace() for word in words)
        written = pa.array([word.encode() for word in words], pa.binary())
        found = self.a.encode_batch_fast(["".join(words[:together]), *words[together:]], add_special_tokens=False)
        ids = np.array([*chain.from_iterable(e.ids for e in found)], np.int32)
        ends = np.searchsorted(self.a_bytes.ends(ids), np.cumsum(pc.binary_length(written).to_numpy()), side="right")
        a = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
        same = self.a_bytes.spells(a, written)
        if not pc.all(same).as_py():
            a = _lists([e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)])
            same = self.a_bytes.spells(a, written)
        b = _lists(self.b.encode([word[1:] for word in words], num_threads=1))
        same = pc.and_(same, self.b_bytes.spells(b, written))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.a_tokens, self.b_tokens = (pa.concat_arrays([old, pc.if_else(same, new, None)])
                                        for old, new in ((self.a_tokens, a), (self.b_tokens, b)))
        self.size += sum(map(len, words))

    def align(self, texts: list[bytes]) -> list[pa.Array]:
        """The columns of :func:`align_documents` after ``doc_id``."""
        if self.size > REMEMBERED:
            self._forget()
        cut = [self._cut(text) for text in texts]
        words = [*chain.from_iterable(cut)]
        new = set(words).difference(self.known)
        if new:
            self._learn([*new])
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(texts)), [*map(len, cut)])
        changed = np.zeros(len(texts), bool)
        changed[owner[self.a_tokens.is_null().to_numpy(False)[rows]]] = True
        rows, owner = rows[~changed[owner]], owner[~changed[owner]]
        # The numbers of words, tokens, links and groups before each text, and after the last.
        first_word = np.searchsorted(owner, np.arange(len(texts) + 1))
        (a, first_a), (b, first_b) = (_joined(tokens.take(pa.array(rows)), first_word)
                                      for tokens in (self.a_tokens, self.b_tokens))

        # A link ends wherever a token does, and a group where two do.
        a_ends, b_ends = self.a_bytes.ends(a), self.b_bytes.ends(b)
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        closing = a_ends[a_at] == b_ends[b_at]
        first_link = np.searchsorted(ends, np.append(0, a_ends)[first_a], side="right")
        first_group = np.append(0, np.cumsum(closing))[first_link]
        groups = self._written(a, b, a_at[closing], b_at[closing], first_a, first_b)

        n_a, n_b = len(self.a_bytes.sizes), len(self.b_bytes.sizes)
        text = np.repeat(np.arange(len(texts)), np.diff(first_link))
        found, times = np.unique((text * n_a + a[a_at]) * n_b + b[b_at], return_counts=True)
        first_pair = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * n_a * n_b), pa.int32())
        pairs = (found // n_b % n_a << 32) + found % n_b
        return [*(pa.array(np.diff(first)) for first in (first_a, first_b, first_group, first_link)), groups,
                *(pa.ListArray.from_arrays(first_pair, v) for v in (pa.array(pairs), pa.array(times, pa.int32())))]

    def _written(self, a, b, a_last, b_last, first_a, first_b) -> pa.StringArray:
        """The groups of each text; ``a_last`` and ``b_last`` are the last tokens of each group."""
        a_closes, b_closes = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_closes[a_last] = b_closes[b_last] = 1
        # A token comes after those of the other side in earlier groups; in its own group, a comes first.
        a_place = np.arange(len(a)) + np.append(0, b_last + 1)[np.cumsum(a_closes) - a_closes]
        b_place = np.arange(len(b)) + (a_last + 1)[np.cumsum(b_closes) - b_closes]
        b_closes *= 2
        b_closes[first_b[1:][np.diff(first_b) > 0] - 1] = 3
        names = np.empty(len(a) + len(b), np.int64)
        names[a_place], names[b_place] = a_closes * self.n_names + a, b_closes * self.n_names + b
        _, ends, content = self.names.take(pa.array(names)).buffers()
        ends = np.frombuffer(ends, np.int32)[first_a + first_b]
        return pa.StringArray.from_buffers(len(first_a) - 1, pa.py_buffer(ends), content)


def _joined(tokens: pa.ListArray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of some words, and how many come before each of ``first_word``."""
    return tokens.flatten().to_numpy(), tokens.offsets.to_numpy().astype(np.int64)[first_word]
