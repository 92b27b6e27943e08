"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one. Results are written as Parquet to storage shared by all
executors and read back, so losing an executor recomputes at most part of one stage. Every stage except the last
preserves its input columns, whatever their names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemart.llm import pieces, selection
from coursemart.llm.jobs import load_default_vocabulary, read_table
from coursemart.llm.scratch import release_shuffles, staging
from coursemart.operators.staging import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including null and blank texts. Uses only each row's text."""
    return selection.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the largest id (nulls last). Null and empty texts are treated as equal."""
    return selection.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate cluster. Texts without words never match."""
    return selection.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return selection.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids (null for null text) and verify them by decoding."""
    return pieces.encode(docs, load_default_vocabulary())


PIPELINE_STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Intermediate results are cleaned up on exit."""
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark, "pipeline") as write:
        for _, stage in filter_stages:
            docs = write(stage(spark, docs, sf_dir))
            release_shuffles(spark)
        return materialize(final_stage(spark, docs, sf_dir))
