"""The corpus operators applied to the tables of a folder.

Each job takes a SparkSession and the folder of ``<table>.parquet`` tables,
and returns a row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcredit.llm.collocations import collocations
from mixcredit.llm.exact_copies import exact_copies
from mixcredit.llm.licences import scan_licences
from mixcredit.llm.near_duplicates import near_duplicates
from mixcredit.llm.page_text import extract_pages
from mixcredit.llm.quality_labels import score_quality
from mixcredit.llm.quality_rules import ledger, passes
from mixcredit.llm.repeated_spans import remove_repeats
from mixcredit.llm.sampled_pieces import sampled_segmentations
from mixcredit.llm.similar_vectors import similar_vectors
from mixcredit.llm.source_mix import mix_sources
from mixcredit.llm.token_files import default_tokenizer, read_document_checksums, write_token_files
from mixcredit.sources.workdir import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose shingle sets share 85 hundredths, grouped; one of each group kept."""
    return near_duplicates(table(spark, folder, "documents"), new_run_folder(spark, "near_duplicates"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in runs of 35 words or more, with a digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    left = remove_repeats(docs, new_run_folder(spark, "repeated_passages"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into Arrow token files and read each one's place, length and checksum back from them."""
    out = new_run_folder(spark, "token_files")
    files = write_token_files(table(spark, folder, "documents"), out, default_tokenizer())
    return read_document_checksums(files, out)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to sample so that sources, languages and topics meet their target token shares."""
    return mix_sources(table(spark, folder, "documents"), new_run_folder(spark, "mixed_sources"))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licences(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, counted and grouped; one of each group kept."""
    return similar_vectors(table(spark, folder, "embeddings"), new_run_folder(spark, "near_duplicate_vectors"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_pages(table(spark, folder, "pages"), new_run_folder(spark, "page_texts"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sampled SentencePiece segmentation of every document."""
    return sampled_segmentations(table(spark, folder, "documents"), default_tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good prose, judged without hand labels."""
    return score_quality(table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for each document."""
    return ledger(table(spark, folder, "documents")).withColumns({"base_failed": ~passes("base-1"), "kept": passes("standard-1")})


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z, grouped; one of each group kept."""
    return exact_copies(table(spark, folder, "documents"), new_run_folder(spark, "exact_duplicates"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest two- and three-word collocations of each language."""
    return collocations(table(spark, folder, "documents"), new_run_folder(spark, "phrase_collocations"))
