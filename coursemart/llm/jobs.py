"""Jobs that run the corpus operators with default settings on the tables in a source directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.llm import pieces
from coursemart.llm.decontamination import SpacedSeeds
from coursemart.llm.exact_dedup import find_exact_duplicates
from coursemart.llm.jaccard_join import JaccardJoin
from coursemart.llm.language_id import LanguageIdModel
from coursemart.llm.line_dedup import remove_duplicate_lines
from coursemart.llm.lm_scoring import score_documents
from coursemart.llm.quality import QualityModel
from coursemart.llm.substring_dedup import remove_repeated_windows
from coursemart.llm.url_filter import RULES_SCHEMA, apply_url_rules
from coursemart.session import create_small_df
from coursemart.sources.exports import table_path

PIECE_MODEL = "piece_bpe_32k.model"

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> pieces.Vocabulary:
    """Load the default vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return pieces.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components (Jaccard similarity >= 0.8 on 5-word shingles)."""
    components = JaccardJoin().components(read_table(spark, source_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member to keep."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and return each document's word counts and remaining text digest."""
    deduplicated = remove_repeated_windows(read_table(spark, source_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def piece_ids(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, verified by round-trip decoding."""
    return pieces.encode(
        read_table(spark, source_dir, "documents"),
        load_default_vocabulary(tokenizer_dir),
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training by id checksum."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = LanguageIdModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return remove_duplicate_lines(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, source_dir, "pages"),
        create_small_df(spark, URL_RULES, RULES_SCHEMA),
    )


def backoff_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_documents(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a model fitted on the documents alone."""
    docs = read_table(spark, source_dir, "documents")
    return QualityModel.fit(docs).classify(docs)


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that share a 13-word span with a benchmark item, allowing up to two substitutions."""
    return SpacedSeeds().report(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
