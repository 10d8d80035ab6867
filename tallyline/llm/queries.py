"""Each operator applied to its table in a folder of Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    contamination, language, language_model, mixing, near_copies, packing, personal_data, quality, repeated_lines, similar_vectors, token_files,
    vector_codes,
)
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir
from tallyline.sources.tables import read_table

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"


def _share(parts: int) -> Column:
    """A fixed pseudo-random number from 0 to parts - 1 for every doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document repeat earlier ones."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs).select("doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.find_personal_data(read_table(spark, folder, DOCUMENTS))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point the same way."""
    return similar_vectors.similar_vectors(read_table(spark, folder, EMBEDDINGS))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = read_table(spark, folder, DOCUMENTS)
    held_out = F.coalesce(_share(3) == 1, F.lit(False))
    predicted = language.predict_language(docs, language.training_text(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence holds each piece of each document."""
    return packing.pack_documents(read_table(spark, folder, DOCUMENTS))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_copies.near_copies(read_table(spark, folder, DOCUMENTS), shingle_words=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    sizes = write_table(mixing.document_sizes(read_table(spark, folder, DOCUMENTS)), new_run_dir(spark, "source-mix"))
    return mixing.mixed_words(sizes, mixing.mixing_plan(sizes))


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token files, and where each document lies in them."""
    path = new_run_dir(spark, "corpus-tokens")
    token_files.write_token_files(read_table(spark, folder, DOCUMENTS), path)
    return token_files.token_spans(token_files.read_token_files(spark, path))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability, learned from nine tenths of the documents."""
    return language_model.score_documents(read_table(spark, folder, DOCUMENTS), _share(10) == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with their counts."""
    return quality.assess(read_table(spark, folder, DOCUMENTS), "doc_id")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's compressed form and error, the error of all with its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_table(spark, folder, EMBEDDINGS))
    totals = codes.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("other")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs = read_table(spark, folder, DOCUMENTS)
    found = contamination.document_matches(contamination.build_index(docs, read_table(spark, folder, "benchmark")), docs)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
