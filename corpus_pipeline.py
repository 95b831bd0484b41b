"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
it kept and ``folder`` holds the other tables, and returns a DataFrame.  ``run``
writes every stage's result as Parquet in the shared working folder and reads it
back for the next one, so a lost executor repeats part of one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import line_dedup, mixing, packing, quality, simhash
from roadpulse.llm.tables import read_table
from roadpulse.sources.storage import cut_lineage


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is out of line with trusted text of their language."""
    trusted = quality.trusted_labels(read_table(spark, folder, "labels"))
    return quality.judge(docs, trusted).where("_judged.keep").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that match an earlier one; ``n_chars`` follows the shorter text."""
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    others = cut_lineage(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_other")).distinct())
    return docs.join(others.hint("shuffle_hash"), F.col("doc_id") == F.col("_other"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; documents of scarce sources repeat."""
    return mixing.mix_documents(docs).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into pieces and place them in training windows."""
    return packing.pack(docs, packing.ranks_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
