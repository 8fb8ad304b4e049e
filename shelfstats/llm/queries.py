"""Named corpus jobs over the ``documents`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm import (
    bpe, divergence, hidden_markov, jaccard_join, language, licenses, mixing, passages, sharding, top_scores, vector_codes, vector_graph, warc,
)
from shelfstats.llm.tables import stored
from shelfstats.session import output_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document and where."""
    return licenses.scan_licenses(_documents(spark, folder))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into 16 shards."""
    return sharding.shard_documents(_documents(spark, folder), shards=16)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each document in a mix of the sources by weight."""
    return mixing.mix_documents(_documents(spark, folder))


def markov_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each text under a model trained on nine tenths of them."""
    docs = _documents(spark, folder).withColumn("training", F.coalesce(_fold(10) != 0, F.lit(True)))
    return hidden_markov.score_documents(docs)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document has too."""
    return passages.repeated_passages(_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return jaccard_join.join_similar(_documents(spark, folder), jaccard_join.Threshold(words=4, part=85))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens and of the text they decode to."""
    encoded = bpe.encode_documents(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Components of embeddings with a cosine of 0.95 or more."""
    return vector_graph.near_duplicates(_embeddings(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    predicted = language.identify_languages(docs, model)
    return predicted.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring embeddings for every hundredth one."""
    vectors = _embeddings(spark, folder)
    return top_scores.top_scores(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, their errors, and the errors of equal labels together."""
    vectors = _embeddings(spark, folder)
    codebooks = vector_codes.fit_codebooks(vectors)
    codes = stored(vector_codes.encode_vectors(vectors, codebooks, keep=("vec_id", "label")), "embedding-codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from other sources and from its language."""
    return divergence.source_divergence(_documents(spark, folder))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of all pages as read back from archives that hold each payload once."""
    path = output_path(spark, "page-archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return warc.payload_headers(warc.read_archives(spark, path))
