"""Preparing a training corpus from a table of documents, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``,
with the same columns; the last returns where each piece of text lies in the
training sequences. ``run`` writes every stage's result below the session's
shared folder and hands it to the next, so a failed run has lost one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import mixing, near_copies, packing, quality, repeated_lines
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir
from tallyline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones; n_chars follows the text."""
    pruned = repeated_lines.remove_repeated_lines(docs, places=False)
    return pruned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its five-word runs."""
    return near_copies.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    sizes = write_table(mixing.document_sizes(docs), new_run_dir(spark, "mix-sources"))
    return mixing.mix_documents(docs, mixing.mixing_plan(sizes))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    work = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, folder), f"{work}/{number}")
    return docs
