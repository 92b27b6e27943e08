"""Document filters built on the operators. Each returns the retained rows of `docs` with all columns unchanged.

Helper columns are kept separate from the input columns, so names cannot collide. Empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemart.llm.decontamination import SpacedSeeds
from coursemart.llm.exact_dedup import find_exact_duplicates, normalise_text
from coursemart.llm.groups import text_digest, document_key
from coursemart.llm.jaccard_join import JaccardJoin
from coursemart.llm.quality import MIN_QUALITY_SCORE, QualityModel
from coursemart.llm.scratch import release_shuffles
from coursemart.operators.staging import materialize


def _to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def _select_one_row_per_key(
    docs: DataFrame, text_key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one row per (id, text key) pair in `selected_keys`, breaking ties by a hash of the whole row."""
    release_shuffles(docs.sparkSession)
    keyed_df = _to_keyed_rows(
        docs,
        F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    # Rank before the join so that duplicate rows are dropped map-side and never shuffled.
    keyed_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    join_keys = selected_keys.toDF("doc_id", "text_key").select(
        F.struct("*").alias("key")
    )
    return keyed_df.join(join_keys, "key", "left_semi").select("row.*")


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Drop rows scoring below `min_score`; null and blank texts score 0. Fits a model on `docs` if none is given."""
    return docs.filter(
        (model or QualityModel.fit(docs)).score(F.col("text")) >= min_score
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null and empty texts are treated as equal."""
    selected_keys = (
        find_exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    )
    return _select_one_row_per_key(
        docs, F.sha2(normalise_text(F.col("text")), 256), selected_keys
    )


def drop_near_duplicates(docs: DataFrame, join: JaccardJoin | None = None) -> DataFrame:
    """Keep the row with the smallest id in each connected component of similar texts.

    A text without words matches no other text and is retained, but duplicates of its row are dropped.
    """
    representatives = (
        (join or JaccardJoin())
        .components(docs)
        .filter("leads")
        .select("doc_id", "digest")
    )
    return _select_one_row_per_key(docs, text_digest(F.col("text")), representatives)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop rows that overlap a benchmark item. Null texts, null ids and duplicate rows are kept if uncontaminated."""
    contaminated_keys = (
        (seeds or SpacedSeeds())
        .overlaps(docs, benchmark)
        .select(F.col("document").alias("key"))
    )
    # Materialize the keys so that Spark knows their size and shuffles the documents only if it cannot broadcast the keys.
    return (
        _to_keyed_rows(docs, document_key())
        .join(materialize(contaminated_keys.distinct()), "key", "left_anti")
        .select("row.*")
    )
