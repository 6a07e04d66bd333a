"""Helpers that the corpus operators share: reading texts in Arrow batches,
bounded broadcasts and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

BROADCAST_ROWS = 500_000
SLICE_BYTES = 2 << 20


def whole_text(text: str = "text") -> Column:
    """The text column, with null read as empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def any_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets a step that returns documents with all their columns work whatever the
    further columns are called: they travel in one column."""
    @wraps(step)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        own = ("doc_id", "text", "source")
        further = [F.col(f"`{c}`") for c in docs.columns if c not in own]
        if not further:
            return step(docs, *args, **options)
        packed = docs.select(*[c for c in docs.columns if c in own], F.struct(*further).alias("further"))
        return step(packed, *args, **options).select(
            *[c if c in own else F.col("further").getField(c).alias(c) for c in docs.columns])
    return run


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts a batch of texts, given as (start, stop), into runs of about ``most``
    bytes, so that a task holds the results of few long texts at a time."""
    start = size = 0
    for at, length in enumerate(pc.binary_length(texts).to_pylist(), 1):
        size += length or 0
        if size >= most or at == len(texts):
            yield start, at
            start, size = at, 0


def map_texts(docs: DataFrame, make: Callable[[], Callable[[bytes], tuple]],
              schema: str, text: str = "text") -> DataFrame:
    """``doc_id`` and the columns of ``schema`` for every document.

    ``make`` runs once in each task and returns the function that turns one
    text (UTF-8 bytes) into one tuple of values."""
    declared = _parse_datatype_string(schema)
    result = StructType([docs.select("doc_id").schema[0], *declared.fields])
    arrow = to_arrow_schema(declared)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                values = [of(value.as_py()) for value in batch.column(1)[start:stop]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop],
                     *(pa.array(list(c), f.type) for c, f in zip(zip(*values), arrow))], names=result.names)

    rows = docs.select("doc_id", F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    return rows.mapInArrow(run, result)


def broadcast_if_small(stored: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored narrow table for broadcast if it has at most ``most``
    rows; a larger one is joined by a shuffle."""
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column,
                    per_class: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` documents of
    each class, the same ones in every run.

    ``training`` is a condition on ``doc_id`` that says which labels may be
    used.  Rows without an id or a label are left out."""
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & training)
             .dropDuplicates(["doc_id"]))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.filter("label = 0").orderBy(*order).limit(per_class)
              .unionAll(known.filter("label = 1").orderBy(*order).limit(per_class)))
    # At most 2 * per_class rows, so the broadcast is bounded.
    return (docs.select("doc_id", whole_text().alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"))
