"""Document fingerprints: quartile digests of hashed byte triplets.

Every three bytes in a row are hashed into one of ``BUCKETS`` counters.  The
digest stores the text's length on a logarithmic scale and, for each bucket,
in which quarter of all counts it lies (two bits).  Small edits move few
buckets across a quartile, so digests of similar texts differ little.
``likeness`` turns the difference, bounded for each bucket, into 1 for equal
digests down to 0.

A text with fewer than three bytes has a digest of its own bytes' hash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.documents import whole_text
from ledgerflow.llm.word_hashing import mix
from ledgerflow.operators.ordering import materialize

BUCKETS = 1024
SEGMENT = 1 << 20
_SHIFT = np.uint32(32 - 10)
_HEX_LENGTH = 2


def triplet_counts(data: bytes) -> np.ndarray:
    """How many byte triplets fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(data) - 2, 0), SEGMENT):
        part = np.frombuffer(data, np.uint8, min(SEGMENT + 2, len(data) - at), at).astype(np.uint32)
        code = part[:-2] | (part[1:-1] << np.uint32(8)) | (part[2:] << np.uint32(16))
        code = (code ^ (code >> np.uint32(11))) * np.uint32(0x9E3779B1)
        counts += np.bincount((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA77) >> _SHIFT, minlength=BUCKETS)
    return counts


def fingerprint(text: str) -> str:
    """The digest in hexadecimal: two digits for the length, then two bits
    for each bucket."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) < 3:
        short = mix(np.arange(BUCKETS // 32, dtype=np.uint64) + np.uint64(int.from_bytes(data, "big") + 1))
        return f"{len(data):02x}" + short.astype(">u8").tobytes().hex()
    counts = triplet_counts(data)
    limits = np.partition(counts, (BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4))[
        [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quarters = np.searchsorted(limits, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = quarters[:, 0] << 6 | quarters[:, 1] << 4 | quarters[:, 2] << 2 | quarters[:, 3]
    return f"{min(255, round(8 * math.log2(len(data)))):02x}" + packed.astype(np.uint8).tobytes().hex()


def _quarters(digest: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(digest[_HEX_LENGTH:]), np.uint8)
    return np.stack([packed >> 6, packed >> 4 & 3, packed >> 2 & 3, packed & 3]).astype(np.int16)


def likeness(one: str, other: str) -> float:
    """1 for equal digests, less by each bucket's distance in quarters (3 at
    most, opposite quarters counting double) and by the distance in length."""
    if one == other:
        return 1.0
    apart = np.abs(_quarters(one) - _quarters(other))
    score = int(apart.sum() + 3 * (apart == 3).sum())
    length = min(32, abs(int(one[:_HEX_LENGTH], 16) - int(other[:_HEX_LENGTH], 16)))
    # Unrelated digests score about 1.6 for each bucket.
    return max(0.0, 1.0 - score / (1.6 * BUCKETS) - length / 128)


def spliced(text: str, following: str) -> str:
    """The text with its last third replaced by as many characters (or all)
    from the start of the following one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


_COLUMNS = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            "near_edited", "near_next", "part", "first_text", "last_text")


def _measure(text: str, digest: str, following: str, next_digest: str) -> tuple:
    edited = spliced(text, following)
    edited_digest = fingerprint(edited)
    return (hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest(), bytes.fromhex(digest),
            bytes.fromhex(edited_digest), likeness(digest, edited_digest), likeness(digest, next_digest))


def _readable(found: DataFrame) -> DataFrame:
    """Digests are stored as bytes and returned in hexadecimal."""
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def edit_stability(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """How fingerprints react to an edit and to another document.

    Documents are taken by descending id, the last followed by the first;
    each is compared with itself after its last third was replaced by the
    start of the next one (``edited_sha256``, ``edited_fingerprint``,
    ``near_edited``) and with the next one (``near_next``).  A single
    document is its own next one.  Rows without an id come last; rows with
    equal ids follow by text.

    Texts are shuffled once, by ranges of ids.  Each task compares neighbours
    as they pass; only the first and last text of each range travel further."""
    spark = docs.sparkSession
    ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    rows = (docs.select("doc_id", whole_text().alias("text"))
            .repartitionByRange(ranges, order[0]).sortWithinPartitions(*order))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_chars bigint, edited_sha256 binary, fingerprint binary, "
              "edited_fingerprint binary, near_edited double, near_next double, part int, "
              "first_text string, last_text string")

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, first = TaskContext.get().partitionId(), None, None

        def packed(found: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
            kinds = [ids, pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64(),
                     pa.int32(), pa.string(), pa.string()]
            columns = zip(*found) if found else [[] for _ in kinds]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)], names=list(_COLUMNS))

        ids = None
        for batch in batches:
            found, ids = [], batch.schema.field(0).type
            for at in range(batch.num_rows):
                doc_id, text = batch.column(0)[at].as_py(), batch.column(1)[at].as_py()
                digest = fingerprint(text)
                if held is None:
                    first = text
                else:
                    found.append((held[0], len(held[1]), *_measure(held[1], held[2], text, digest), None, None, None))
                held = (doc_id, text, digest)
            yield packed(found, ids)
        if held is not None:
            yield packed([(held[0], len(held[1]), None, bytes.fromhex(held[2]), None, None, None, part, first, held[1])], ids)

    measured = materialize(rows.mapInArrow(neighbours, schema))
    inner = measured.filter("part IS NULL").drop("part", "first_text", "last_text")
    ends = measured.filter("part IS NOT NULL")
    # One row for each range: its number and the next range that has rows.
    parts = sorted(row.part for row in ends.select("part").collect())
    if not parts:
        return _readable(inner)
    after = F.create_map(*[F.lit(p) for pair in zip(parts, parts[1:] + parts[:1]) for p in pair])
    heads = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    seams = ends.withColumn("next_part", after[F.col("part")]).join(heads, "next_part")

    names = inner.columns

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_measure(text.as_py(), digest.as_py().hex(), following.as_py(), fingerprint(following.as_py()))
                     for digest, text, following in zip(*(batch.column(k) for k in (2, 3, 4)))]
            kinds = [pa.binary()] * 3 + [pa.float64()] * 2
            columns = zip(*found) if found else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                names=names)

    seams = seams.select("doc_id", "n_chars", "fingerprint", "last_text", "next_text").mapInArrow(compare, inner.schema)
    return _readable(inner.unionByName(seams))
