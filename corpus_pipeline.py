"""From raw documents to token ids: drop poor texts, near-duplicates and benchmark leaks, mask secrets, encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the next stage's ``docs``.
``run`` writes every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.llm.bpe_transducer import encode_texts
from stationpulse.llm.byte_bpe import vocabulary_path
from stationpulse.llm.compression_quality import fit_quality, keep_good
from stationpulse.llm.secret_scan import redact_secrets
from stationpulse.llm.simhash_pivots import near_duplicates
from stationpulse.llm.template_decontamination import find_leaks
from stationpulse.llm.texts import read_texts
from stationpulse.sources.tables import stored

#: Names a row by its id and text, also where ids are null or repeated.
ROW = "row_of_text"


def with_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text``, the row's name, and all of ``docs`` in the struct ``doc``, whatever its columns are called."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias(ROW), F.struct("*").alias("doc"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality(docs, read_texts(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group; one without an id comes last."""
    groups = near_duplicates(with_row(docs).drop("doc"), keep=("doc_id", ROW))
    group = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(ROW))
    kept = groups.groupBy(group).agg(F.min(order)[ROW].alias(ROW)).select(ROW)
    return with_row(docs).join(kept, ROW, "left_semi").dropDuplicates([ROW]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents without a benchmark item."""
    leaks = find_leaks(with_row(docs).drop("doc"), read_texts(spark, tables_dir, "benchmark"), key=ROW)
    return with_row(docs).join(leaks.select(ROW).distinct(), ROW, "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by the name of their kind; every document stays."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_texts(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
