"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after each run of white space is
replaced by one space.  One scan gives every text's length and the hash of
its first characters; groups of one in either need no more work.  Only the
remaining texts are hashed in full.  No step moves a text between machines:
only lengths, hashes and ids are shuffled, combined before they are sent, so
a group with a third of all rows is no heavier than others.

Null text is empty text.  Of equal texts the row with the smallest id stays;
rows without an id come last.  If several rows have that id, one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.documents import any_columns, broadcast_if_small, whole_text
from ledgerflow.operators.ordering import materialize

HEAD = 64
SHAPE = ["text_length", "head_hash"]


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(whole_text(text), r"[\x20\x09-\x0D]+", " ")


def _shaped(docs: DataFrame) -> DataFrame:
    return (docs.select("doc_id", normalised().alias("text"))
            .select("doc_id", "text", F.length("text").alias("text_length"),
                    F.xxhash64(F.substring("text", 1, HEAD)).alias("head_hash")))


def _repeated_rows(docs: DataFrame) -> DataFrame:
    """The texts that share their length and head with another one, hashed in
    full: ids with the number of rows that have that id and text."""
    shaped = _shaped(docs)
    open_groups = materialize(shaped.groupBy(*SHAPE).count().filter("count > 1").drop("count"))
    known = broadcast_if_small(open_groups)
    if known is open_groups:
        # Too many to send to every task: hashing a text where it lies is
        # then cheaper than moving it to a join.
        hashed = (shaped.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
                  .join(open_groups, SHAPE, "left_semi"))
    else:
        hashed = (shaped.join(known, SHAPE, "left_semi")
                  .withColumn("text_sha256", F.sha2("text", 256)).drop("text"))
    return hashed.groupBy(*SHAPE, "text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("rows"))


def _groups(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("text_sha256")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "rows")).alias("first"),
                 F.sum("rows").alias("group_size"))
            .filter("group_size > 1")
            .select("text_sha256", F.col("first.doc_id").alias("keep_id"), "group_size",
                    F.col("first.rows").alias("keep_rows")))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row for each text that occurs more than once: ``text_sha256``, the
    ``keep_id`` that stays, ``group_size`` and ``keep_rows``, the number of
    rows with that id."""
    return _groups(_repeated_rows(docs))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of its normalised text.  Rows that repeat the id that
    stays are all marked as kept, as they stand for one document."""
    groups = materialize(duplicate_groups(docs))
    texts = docs.select("doc_id", F.sha2(normalised(), 256).alias("text_sha256"))
    alone = F.col("group_size").isNull()
    return (texts.join(broadcast_if_small(groups, 100_000), "text_sha256", "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


@any_columns
def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one row for each text.  Only the ids
    and hashes of rows to drop are joined with the texts."""
    rows = materialize(_repeated_rows(docs))
    found = materialize(rows.join(_groups(rows), "text_sha256")
                        .filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")) | (F.col("keep_rows") > 1))
                        .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"),
                                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("_stays")))
    hashed = docs.withColumn("_text", F.sha2(normalised(), 256))
    # Rows may share an id, or have none, and still differ in their texts.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_sha256"))
    single = hashed.join(broadcast_if_small(found), same, "left_anti").drop("_text")
    repeated = found.filter("_stays")
    if repeated.isEmpty():
        return single
    # Rows that repeat the id that stays: one of them, whichever comes first.
    return single.unionByName(hashed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text"))
