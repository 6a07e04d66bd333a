"""Training-corpus pipeline: from raw documents to token ids.

Toxic documents, exact copies and near duplicates go, the sources are mixed to
target weights, and the mix is encoded and decoded.  Each stage is written as
Parquet in the session's shared checkpoint folder and read again by the next
one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import exact_dedup, mixing, near_dedup, tokenization, toxicity
from ledgerflow.llm.queries import held_out
from ledgerflow.operators.ordering import materialize
from ledgerflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not toxic; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"), ~held_out())
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, apart from white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of texts that share at least 80% of their
    five-word runs, directly or through others."""
    return near_dedup.drop_near_duplicates(docs, percent=80, matches=36)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them: not at all, once or twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (packed 32-bit integers) of every
    text, and ``intact``, whether decoding them gives the text again."""
    path = tokenization.rank_file()
    return tokenization.encode_documents(docs, path, check=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
