"""Near-duplicate lines by an exact set-similarity join.

A line is its set of words, with A-Z lower-cased.  A line is removed if an
earlier line, by document id and then line number, has a Jaccard similarity of
``PERCENT`` or more, whether or not that one stays itself.

1. Words are ordered by rarity.  How often they occur is counted over all
   texts in a table of fixed size; words that share a counter only look more
   frequent than they are, and any common order gives the same pairs.
2. Lines with equal sets are one set, at its earliest place.  Sets are numbered in
   the order of their places.
3. Two sets similar enough share a word among their rarest ones (the prefix),
   so sets meet only under those: first the earliest sets under the last words of
   their prefixes, which settle most of a large group of near copies, then all
   earlier ones of similar size.  Pairs are dropped before they leave the join if their sizes, the
   places of the shared word or 128-bit sketches of the sets show that they have too
   little in common.
4. The remaining pairs are compared on all their words.

Texts are read a few MB at a time, so a task's memory does not grow with its batches.

Lines without words are never removed, nor compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.documents import broadcast_if_small, slices, whole_text
from ledgerflow.llm.word_hashing import mix, word_hashes, words_per_line
from ledgerflow.operators.ordering import materialize
from ledgerflow.session import short_lived_shuffles

#: A line of ten words still repeats one that has another word in one place.
PERCENT = 80
#: The sets under one word are dealt into so many groups, each with an earliest one,
#: so that several tasks share a word that very many near copies have.
GROUPS = 16
#: So many of the last words of a prefix lead to the earliest sets.  These are its most
#: frequent ones, which the sets of a large group of near copies share.
LAST = 3
COUNTERS = 1 << 20
_COUNTER = np.uint64(64 - 20)
_BELOW = np.uint64((1 << 44) - 1)
_POSTING = ["number", "size", "sketch", "other_sketch", "at"]


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words occur, by the first 20 bits of their hash."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                words = word_hashes(b"\n".join(batch.column(0)[start:stop].to_pylist()))
                total += np.bincount((words >> _COUNTER).astype(np.int64), minlength=COUNTERS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["counter", "n"])

    # At most one row for each counter reaches the driver.
    counted = (docs.select(whole_text().cast("binary").alias("text")).mapInArrow(count, "counter int, n bigint")
               .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(COUNTERS, np.int64)
    total[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return total


def prefix_length(size, percent: int = PERCENT):
    """So many of a set's rarest words must meet a similar set's (a number or
    an array of numbers)."""
    return size - -(-percent * size // 100) + 1


def rarity_order(counts: np.ndarray) -> np.ndarray:
    """The place of each counter when the rarest come first."""
    places = np.empty(COUNTERS, np.uint64)
    places[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return places


def distinct_words(text: bytes, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the lines of a text that have words: their numbers and set ids, how many
    distinct words each has, and these words, line by line and the rarest first."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), words
    per_line = words_per_line(text)
    line = np.repeat(np.arange(len(per_line), dtype=np.min_scalar_type(len(per_line))), per_line)
    # The counter's place instead of its number: rare words have small keys.
    keys = places[words >> _COUNTER] << _COUNTER | words & _BELOW
    order = np.argsort(keys)
    order = order[np.argsort(line[order], kind="stable")]
    words = words[order]
    new = np.append(True, (words[1:] != words[:-1]) | (line[1:] != line[:-1]))
    words, sizes = words[new], np.bincount(line[new])
    held = np.flatnonzero(sizes)
    sizes = sizes[held]
    total = np.add.reduceat(mix(words), np.cumsum(sizes) - sizes)
    return held, mix(total + sizes.astype(np.uint64)).astype(np.int64), sizes, words


def describe_lines(text: bytes, places: np.ndarray) -> list[np.ndarray]:
    """For the lines of a text that have words: their numbers, set ids, sizes
    and two sketches, and all their prefixes with the length of each.  The sketches
    of two sets differ in no more bits than the sets do in words."""
    held, set_ids, sizes, words = distinct_words(text, places)
    if not len(held):
        return [held] * 7
    starts = np.cumsum(sizes) - sizes
    bit, half = np.uint64(1) << (words & np.uint64(63)), (words >> np.uint64(6)) & np.uint64(1)
    lengths = prefix_length(sizes)
    chosen = np.arange(len(words)) - np.repeat(starts, sizes) < np.repeat(lengths, sizes)
    return [held, set_ids, sizes,
            *(np.bitwise_xor.reduceat(bit * side, starts).astype(np.int64) for side in (half, half ^ np.uint64(1))),
            words[chosen].astype(np.uint32).astype(np.int32), lengths]


def _described(docs: DataFrame, places) -> DataFrame:
    """One row for each line with words, or one without a line for a document
    that has none; ``row`` numbers the documents' rows."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["row", "doc_id", "n_lines", "line", "set_id", "size", "sketch", "other_sketch", "prefix"]

    def described(row: int, ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        # All texts are described as one, then told apart.
        n_lines = np.array([text.count(b"\n") + 1 for text in texts])
        ends = np.cumsum(n_lines)
        line, *values, prefixes, lengths = describe_lines(b"\n".join(texts), places.value)
        owner = np.searchsorted(ends, line, side="right")
        line = line - (ends - n_lines)[owner]
        bare = np.setdiff1d(np.arange(len(texts)), owner)
        owner, line = np.append(owner, bare), np.append(line, np.full(len(bare), -1))
        set_ids, sizes, one, other, lengths = (np.append(v, np.zeros(len(bare), np.int64)) for v in (*values, lengths))
        return pa.RecordBatch.from_arrays([
            pa.array(row + owner), ids.take(pa.array(owner)), pa.array(n_lines[owner], pa.int32()),
            pa.array(line, pa.int32(), mask=line < 0), pa.array(set_ids), pa.array(sizes, pa.int32()), pa.array(one),
            pa.array(other), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()),
                                                      pa.array(prefixes, pa.int32()))], names=columns)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                yield described(row + start, batch.column(0)[start:stop], batch.column(1)[start:stop].to_pylist())
            row += batch.num_rows

    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(
        describe, f"row bigint, doc_id {id_type}, n_lines int, line int, set_id bigint, size int, sketch bigint, "
                  "other_sketch bigint, prefix array<int>")


def _enough(common: Column, one: Column, other: Column) -> Column:
    return common * (100 + PERCENT) >= (one + other) * PERCENT


def _postings(sets: DataFrame, *further: Column) -> DataFrame:
    """Each set under every word of its prefix."""
    return sets.select("number", "size", "sketch", "other_sketch", *further, F.posexplode("prefix").alias("at", "word"))


def _may_match(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Whether two postings under one word can be of similar enough sets."""
    size_a, size_b, at_a, at_b = a["size"], b["size"], a["at"], b["at"]
    around = F.least(at_a, at_b) + F.least(size_a - at_a, size_b - at_b)
    differing = sum(F.bit_count(a[c].bitwiseXOR(b[c])) for c in ("sketch", "other_sketch"))
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * PERCENT)
            & _enough(around, size_a, size_b) & _enough((size_a + size_b - differing) / 2, size_a, size_b))


def pairs_with_earliest(sets: DataFrame) -> DataFrame:
    """Pairs of a set (``one``) and the earliest one (``other``) of its group under one
    of the last words of its prefix, that may be similar enough."""
    under = (Window.partitionBy("word", F.col("number") % GROUPS).orderBy("number")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = _postings(sets, F.size("prefix").alias("length")).filter(F.col("at") >= F.col("length") - LAST).drop("length")
    met = last.withColumns({f"first_{c}": F.first(c).over(under) for c in _POSTING})
    one, first = ({c: F.col(f"{prefix}{c}") for c in _POSTING} for prefix in ("", "first_"))
    return (met.filter((one["number"] > first["number"]) & _may_match(one, first))
            .select(one["number"].alias("one"), first["number"].alias("other")).distinct())


def pairs_with_earlier(sets: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of a set that is not in ``found`` (``one``) and any earlier one
    (``other``), that may be similar enough."""
    # Both sides are the same postings, so these are shuffled once.  Sets in ``found``
    # have a negative number there, which comes after no other.
    marked = sets.join(broadcast_if_small(found.withColumn("settled", F.lit(True))), "number", "left")
    number = F.when(F.col("settled"), F.bitwise_not("number")).otherwise(F.col("number"))
    # Sets meet in a class of sizes.  One that is near the end of its class is in the next
    # one too, with the larger sets that it can be similar to.
    classes = F.array_distinct(F.array(*(F.log2(size).cast("int") for size in (
        F.col("size"), F.col("size") * 100 / PERCENT))))
    postings = _postings(marked.withColumns({"number": F.coalesce(number, F.lit(0)), "class": F.explode(classes)}), F.col("class"))
    postings = postings.withColumn("word", F.col("word").cast("long") * 64 + F.col("class")).drop("class")
    earlier = F.greatest("b.number", F.bitwise_not("b.number"))
    a, b = ({c: F.col(f"{side}.{c}") for c in _POSTING} for side in "ab")
    pairs = postings.alias("a").join(postings.alias("b"), (F.col("a.word") == F.col("b.word"))
                                     & (a["number"] > earlier) & _may_match(a, b))
    return pairs.select(F.col("a.number").alias("one"), earlier.alias("other")).distinct()


def _sets_of_words(texts: DataFrame) -> DataFrame:
    """The set id and the words of every line that has words."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(COUNTERS, dtype=np.uint64)
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                _, set_ids, sizes, words = distinct_words(
                    b"\n".join(batch.column(0)[start:stop].to_pylist()), places)
                ends = np.append(0, np.cumsum(sizes) * words.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(set_ids), pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(words)])], names=["set_id", "words"])

    return texts.select(whole_text().cast("binary").alias("text")).mapInArrow(find, "set_id bigint, words binary")


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for one, other in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            similar.append(100 * common >= PERCENT * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["one", "other"]).filter(pa.array(similar, pa.bool_()))


def _confirmed(docs: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets (``number``) that are similar enough to an earlier one of
    ``pairs``, compared on all their words."""
    pairs = materialize(pairs)
    asked = materialize(pairs.select(F.explode(F.array("one", "other")).alias("number")).distinct()
                        .join(firsts.select("number", "set_id", "place.doc_id"), "number"))
    sources = materialize(asked.select(F.col("doc_id").alias("_id")).distinct())
    texts = docs.join(broadcast_if_small(sources), docs["doc_id"].eqNullSafe(F.col("_id")), "left_semi")
    words = materialize(_sets_of_words(texts).join(broadcast_if_small(asked.select("set_id", "number")), "set_id")
                        .select("number", "words").dropDuplicates(["number"]))
    one, other = words.toDF("one", "words"), words.toDF("other", "other_words")
    similar = pairs.join(one, "one").join(other, "other").select("one", "other", "words", "other_words").mapInArrow(
        _confirm, "one bigint, other bigint")
    return materialize(similar.select(F.col("one").alias("number")).distinct())


def _repeating(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The sets (``number``) that are similar enough to an earlier one.

    One earlier set is enough, and in a large group of near copies nearly all
    are similar to the earliest ones under a common word.  So sets meet only
    those first, and those without a match then meet all earlier ones."""
    found = _confirmed(docs, firsts, pairs_with_earliest(firsts))
    return found.unionAll(_confirmed(docs, firsts, pairs_with_earlier(firsts, found)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document with ``n_lines`` and ``removed``, the numbers (from 0)
    of its lines that repeat an earlier one.  Rows without an id come after
    all others; a row that repeats an id and a text repeats its lines.  Null
    and empty texts have one line, which stays."""
    with short_lived_shuffles(docs.sparkSession):
        order = docs.sparkSession.sparkContext.broadcast(rarity_order(word_counts(docs)))
        lines = materialize(_described(docs, order))
        place = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row", "line").alias("place")
        firsts = materialize(lines.filter("line IS NOT NULL").groupBy("set_id")
                             .agg(F.min(F.struct(place, "size", "sketch", "other_sketch", "prefix")).alias("first"))
                             .select("set_id", "first.*").orderBy("place")
                             .withColumn("number", F.monotonically_increasing_id()))
        later = _repeating(docs, firsts)
        stays = materialize(firsts.join(later, "number", "left_anti")
                            .select("set_id", F.col("place.row").alias("row"), F.col("place.line").alias("line"),
                                    F.lit(True).alias("stays")))
    judged = lines.select("row", "doc_id", "n_lines", "line", "set_id").join(stays, ["row", "line", "set_id"], "left")
    return (judged.groupBy("row", "doc_id", "n_lines")
            .agg(F.sort_array(F.collect_list(F.when(F.col("stays").isNull(), F.col("line")))).alias("removed"))
            .drop("row"))


def without_lines(text: str = "text", removed: str = "removed") -> Column:
    """The text without the lines whose numbers ``removed`` lists."""
    lines = F.split(whole_text(text), "\n", -1)
    return F.array_join(F.filter(lines, lambda _, number: ~F.array_contains(removed, number)), "\n")
