"""Near duplicates by a join of MinHash signatures on their coordinates.

A text's set holds its distinct runs of five words, with A-Z lower-cased; a
shorter text is one run as a whole.  Its signature has ``COORDINATES``
minimum hashes, and two signatures agree in a coordinate with the probability
of the sets' Jaccard similarity.  Pairs with at least ``matches`` equal
coordinates are candidates, and those with a similarity of ``percent`` or more
are linked.  ``matches`` decides how many are missed: at a similarity of 0.85,
fewer than three pairs in a million have less than 40 equal coordinates; at
0.8, fewer than five in a million have less than 36.

1. Texts with equal sets are one class, represented by a row with its smallest
   id.  Rows are numbered, as an id may stand for several texts.
2. Representatives are posted under coordinate-value pairs.  Ordered by
   rarity, two signatures with ``matches`` pairs in common share one of the
   first ``COORDINATES - matches + 1``; only those are posted, so the long
   lists of frequent pairs are skipped, and most texts are never posted.
3. Documents that share a list, directly or through others, form a group.
   Inside a group, collisions of whole signatures are counted, and pairs above
   the threshold are confirmed on the full sets unless they are connected
   already.  A group larger than a block is spread over pairs of blocks.
4. Only links that connect something new leave a task, so their number
   follows the number of documents, not of pairs.

Null and empty texts, and rows without an id, are linked with nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.documents import any_columns, broadcast_if_small, map_texts, whole_text
from ledgerflow.llm.word_hashing import constants, minimum_hashes, shingle_hashes, word_hashes
from ledgerflow.operators.ordering import materialize

WORDS = 5
COORDINATES = 64
#: Links need 100 * intersection >= percent * union.
PERCENT = 85
MATCHES = 40
BLOCK_DOCUMENTS = 2_000
BLOCK_SHINGLES = 2_000_000

_FUNCTIONS = constants(COORDINATES, 3)
_COORDINATE = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), WORDS))


def _set_id(items: np.ndarray) -> bytes | None:
    return hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None


def _signed(text: bytes) -> tuple:
    items = shingle_set(text)
    if not len(items):
        return 0, None, None
    postings = minimum_hashes(items, _FUNCTIONS) | _COORDINATE
    return len(items), _set_id(items), postings.astype(np.int64)


def _full(text: bytes) -> tuple:
    items = shingle_set(text)
    return len(items), _set_id(items), minimum_hashes(items, _FUNCTIONS).astype(np.uint32).tobytes(), items.tobytes()


def link_block(nodes: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], sides: np.ndarray,
               percent: int = PERCENT, matches: int = MATCHES) -> list[tuple[int, int]]:
    """Links (node, smaller node) that connect all similar pairs of a block.

    With two sides only pairs across them are compared.  A pair that is
    connected already needs no further look."""
    places = np.concatenate(sets)
    values, places = np.unique(places, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    root = np.arange(len(nodes))
    marked = np.zeros(len(values), bool)
    crossing = sides.any() and not sides.all()
    for k in range(len(nodes) - 1):
        near = (signatures[k + 1:] == signatures[k]).sum(axis=1) >= matches
        near &= root[k + 1:] != root[k]
        near &= 100 * np.minimum(sizes[k + 1:], sizes[k]) >= percent * np.maximum(sizes[k + 1:], sizes[k])
        if crossing:
            near &= sides[k + 1:] != sides[k]
        found = np.flatnonzero(near) + k + 1
        if not len(found):
            continue
        own = places[starts[k]:starts[k + 1]]
        marked[own] = True
        for other in found:
            if root[other] == root[k]:
                continue
            common = int(marked[places[starts[other]:starts[other + 1]]].sum())
            if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                low, high = sorted((root[k], root[other]))
                root[root == high] = low
        marked[own] = False
    # nodes are sorted, so the smallest place has the smallest node.
    return [(int(nodes[k]), int(nodes[root[k]])) for k in range(len(nodes)) if root[k] != k]


def _link_group(rows: pd.DataFrame, percent: int, matches: int) -> pd.DataFrame:
    rows = rows.sort_values(["node", "side"], kind="stable")
    links = link_block(
        rows.node.to_numpy(), np.stack([np.frombuffer(s, np.uint32) for s in rows.signature]),
        [np.frombuffer(s, np.uint64) for s in rows.shingles], rows.side.to_numpy().astype(bool),
        percent, matches)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _groups(signed: DataFrame, matches: int) -> DataFrame:
    """``node`` (a row's number) and ``group`` of all documents that share a
    posting list."""
    postings = signed.select(F.col("row").alias("node"), F.explode("postings").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("frequency")).filter("frequency > 1")
    rarest = (postings.join(shared, "posting").groupBy("node")
              .agg(F.sort_array(F.collect_set(F.struct("frequency", "posting"))).alias("shared"))
              .filter(F.size("shared") >= matches)
              .select("node", F.explode(F.slice("shared", F.lit(1), F.size("shared") - matches + 1)).alias("entry"))
              .select("node", "entry.posting"))
    lists = materialize(rarest)
    first = lists.groupBy("posting").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    stars = connected_components(lists.join(first, "posting").select(F.col("node").alias("a"), F.col("low").alias("b")))
    return stars.select("node", F.col("component").alias("group")).unionAll(
        stars.select("component", "component").distinct())


def _links(docs: DataFrame, signed: DataFrame, groups: DataFrame, percent: int, matches: int) -> DataFrame:
    """``node`` and ``component`` of linked representatives."""
    members = materialize(groups.join(signed.select(F.col("row").alias("node"), "doc_id", "set_id"), "node"))
    ids = broadcast_if_small(members.select(F.col("doc_id").alias("_id")))
    texts = docs.join(ids, docs["doc_id"] == F.col("_id"), "left_semi")
    full = materialize(map_texts(texts, lambda: _full, "size bigint, set_id binary, signature binary, shingles binary")
                       .join(members, ["doc_id", "set_id"]).drop("doc_id", "set_id"))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_SHINGLES))
    spread = materialize(full.groupBy("group").agg(blocks.cast("int").alias("blocks")))
    own, other = F.col("block"), F.col("with")
    rows = (full.join(spread, "group")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("group", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
                    (own > other).cast("int").alias("side"), "node", "signature", "shingles"))
    links = materialize(rows.groupBy("group", "low", "high").applyInPandas(
        lambda block: _link_group(block, percent, matches), "a bigint, b bigint"))
    if spread.filter("blocks > 1").isEmpty():
        # Rows that repeat an id and a text give the same links.
        return links.filter("a != b").distinct().toDF("node", "component")
    return connected_components(links)


def _judged(docs: DataFrame, percent: int, matches: int) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles``, ``set_id`` and ``component_id``,
    and ``first``, true for one row of each component."""
    signed = materialize(map_texts(docs, lambda: _signed, "n_shingles bigint, set_id binary, postings array<bigint>")
                         .withColumn("row", F.monotonically_increasing_id()))
    usable = signed.filter("doc_id IS NOT NULL AND set_id IS NOT NULL")
    classes = (usable.groupBy("set_id").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("rows"))
               .filter("rows > 1")
               .select("set_id", F.col("first.row").alias("node"), F.col("first.doc_id").alias("class_id")))
    copies = materialize(usable.select("row", "set_id").join(classes, "set_id")
                         .filter("row != node").select("row", "node", "class_id"))
    known = broadcast_if_small(copies, 200_000)
    single = usable.join(known, "row", "left_anti")
    groups = materialize(_groups(single, matches))
    linked = materialize(_links(docs, single, groups, percent, matches))
    parts = linked.unionAll(linked.select("component", "component").distinct())
    firsts = (parts.join(usable.select(F.col("row").alias("node"), "doc_id"), "node")
              .groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first")))
    named = materialize(parts.join(firsts, "component").select(
        "node", F.col("first.doc_id").alias("component_id"), F.col("first.node").alias("first_row")))
    return (signed.select("row", "doc_id", "n_shingles", "set_id").join(known, "row", "left")
            .withColumn("node", F.coalesce("node", "row"))
            .join(broadcast_if_small(named), "node", "left")
            .select("doc_id", "n_shingles", "set_id",
                    F.coalesce("component_id", "class_id", "doc_id").alias("component_id"),
                    (F.col("row") == F.coalesce("first_row", "node")).alias("first")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, matches: int = MATCHES) -> DataFrame:
    """Every document with ``n_shingles``, its ``component_id`` (the smallest
    id it is linked with, directly or through others) and ``kept``, true for
    the document that stands for its component.  Rows that repeat an id are
    each linked by their own text."""
    return _judged(docs, percent, matches).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


@any_columns
def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, matches: int = MATCHES) -> DataFrame:
    """The documents, all columns, with one row for each component."""
    judged = materialize(_judged(docs, percent, matches))
    dropped = materialize(judged.filter("NOT first").select(F.col("doc_id").alias("_id")).distinct())
    known = broadcast_if_small(dropped)
    # Texts without words are linked with nothing, whatever their id.
    worded = whole_text().rlike(r"[^\x20\x09-\x0D]")
    left = docs.join(known, (docs["doc_id"] == F.col("_id")) & worded, "left_anti")
    staying = materialize(judged.filter("first AND set_id IS NOT NULL")
                          .join(known, F.col("doc_id") == F.col("_id"), "left_semi")
                          .select(F.col("doc_id").alias("_id"), F.col("set_id").alias("_set_id")))
    if staying.isEmpty():
        return left

    # Some ids stand for several texts, of which only some go.
    def set_ids(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _set_id(shingle_set(text)))

    ids = broadcast_if_small(staying)
    shared = (docs.join(ids, docs["doc_id"] == F.col("_id"), "left_semi")
              .withColumn("_text", F.pandas_udf(set_ids, "binary")(whole_text().cast("binary"))))
    return left.unionByName(
        shared.join(ids, (F.col("doc_id") == F.col("_id")) & (F.col("_text") == F.col("_set_id")), "left_semi")
        .dropDuplicates(["doc_id", "_text"]).drop("_text"))
