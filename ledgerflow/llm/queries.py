"""Ready-made corpus jobs: one function of (spark, folder) each, with
production settings, over the whole ``documents`` table of the folder.

Classifiers learn only from labels of documents whose id, hashed, is not
divisible by five, so that the others can measure them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (exact_dedup, fingerprints, line_dedup, mixing, near_dedup, quality, secret_scan,
                            sharding, token_alignment, tokenization, top_k, toxicity, vectors, whitening)
from ledgerflow.operators.ordering import materialize
from ledgerflow.sources.tables import read_table


def held_out() -> Column:
    """Whether a document's label is kept for measuring; never true without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each text?  Scores from 0.3 on are worth keeping."""
    docs = _documents(spark, folder)
    weights = quality.fit_quality(docs, read_table(spark, folder, "labels"), ~held_out())
    return _judged(quality.score_quality(docs, weights), quality.THRESHOLD)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say the same, apart from white space, and which of
    them stays?"""
    return exact_dedup.mark_duplicates(_documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic is each text?  Scores from 0.5 on are toxic."""
    docs = _documents(spark, folder)
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"), ~held_out())
    return _judged(toxicity.score_toxicity(docs, model), 0.5)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 85% of their five-word runs with
    another one, directly or through others?"""
    return near_dedup.near_duplicates(_documents(spark, folder))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where does a text give away passwords, access keys or tokens?  Counts
    and spans (``kind:start:end``) for each document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE))
    return secret_scan.scan_documents(_documents(spark, folder)).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def encode_and_decode(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, with digests of the ids and of the text decoded from
    them, to compare tokenizer versions and to prove the round trip."""
    path = tokenization.rank_file(tokenizer_dir)
    encoded = tokenization.encode_documents(_documents(spark, folder), path)
    return tokenization.decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Do fingerprints stay close under an edit, and apart from other texts?"""
    return fingerprints.edit_stability(_documents(spark, folder))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does a mix with target weights take of each document?"""
    mix = mixing.mix_sources(_documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards whose numbers of
    rows differ by one at most."""
    return sharding.shuffle_into_shards(_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document nearly repeat an earlier line?"""
    return line_dedup.repeated_lines(_documents(spark, folder))


def _embeddings(spark: SparkSession, folder: str, scale: int) -> DataFrame:
    """Usable embeddings as whole numbers, to compare them exactly."""
    stored = read_table(spark, folder, "embeddings").filter(vectors.is_usable(F.col("embedding")))
    return stored.select("vec_id", vectors.whole_parts(F.col("embedding"), scale).alias("x"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar embeddings of every hundredth one, exact, to
    measure approximate indexes against."""
    candidates = _embeddings(spark, folder, 1024)
    return top_k.exact_top_k(candidates, candidates.filter("vec_id % 100 = 0"), 10)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest components of the table, each of
    variance one, with figures that show how good the fit is."""
    done = whitening.whiten(_embeddings(spark, folder, 256), components=4)
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return done.select("vec_id", "n", "deviation", "identity_error", values).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("bigint").alias("deviation"),
        "value.whitened", "value.explained", "identity_error")


def align_tokenizers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each other in each document, and
    how common its links are in all documents, to map one vocabulary to the other."""
    aligned = token_alignment.align_documents(
        _documents(spark, folder), *token_alignment.tokenizer_files(tokenizer_dir))
    stored = materialize(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "pairs", "times",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")))
    weights = token_alignment.weigh_links(stored, materialize(token_alignment.count_links(stored)), "row")
    common = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]
    return stored.join(weights, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *common, "groups_sha256")
