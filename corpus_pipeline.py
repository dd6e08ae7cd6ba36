"""From raw documents to sampled token pieces, in five stages.

Each stage takes (spark, documents, folder of the tables) and returns a
DataFrame, which ``run`` writes as Parquet and reads back for the next one. All
but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcredit.functions.sizing import broadcast_if_small
from mixcredit.llm.frames import stored
from mixcredit.llm.near_duplicates import near_duplicates
from mixcredit.llm.quality_labels import good_documents
from mixcredit.llm.repeated_spans import remove_repeats
from mixcredit.llm.sampled_pieces import sampled_segmentations
from mixcredit.llm.source_mix import mix_sources
from mixcredit.llm.token_files import default_tokenizer
from mixcredit.sources.workdir import new_run_folder


ROW = "__row"


def _numbered(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a number of its own for every row, stored so that it stays
    the same: ids can be null or name several rows, so decisions follow the row."""
    return stored(docs.select("*", F.monotonically_increasing_id().alias(ROW)), folder, "numbered")


def _without(rows: DataFrame, rejected: DataFrame, folder: str) -> DataFrame:
    """Numbered ``rows`` without those whose number is in ``rejected``, and without the numbers."""
    rejected = broadcast_if_small(stored(rejected.select(ROW), folder, "rejected"))
    return rows.join(rejected, ROW, "left_anti").drop(ROW)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of documents linked by sharing 80 hundredths of
    their shingles or more: the one with the smallest doc_id, or any of them
    where all ids are null."""
    folder = new_run_folder(spark, "one_of_each")
    rows = _numbered(docs, folder)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), folder, percent=80)
    groups = stored(groups.select(F.col("doc_id").alias(ROW), "component_id"), folder, "grouped")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = rows.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return _without(rows, groups.join(first.select(f"first.{ROW}"), ROW, "left_anti"), folder)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that repeat elsewhere; those with no words left go."""
    left = remove_repeats(docs, new_run_folder(spark, "without_repeats"))
    left = left.where("n_removed = 0 or n_removed < n_words").drop("n_words", "n_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents that meets the target token shares."""
    folder = new_run_folder(spark, "mixed")
    rows = _numbered(docs, folder)
    return _without(rows, mix_sources(rows, folder, carried=(ROW,)).where("not kept"), folder)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sampled segmentation of each document into vocabulary pieces."""
    return sampled_segmentations(docs, default_tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("MinHash near-dedup", one_of_each),
    ("substring dedup", without_repeats),
    ("mixing sources", mixed),
    ("SentencePiece encoding", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage{i}")
    return docs
