"""Measure the surrogate key drift that rebuilding the dimensions without the facts would cause.

Every foreign key would still resolve and every row count would match, so standard checks would not detect that the keys
now refer to different rows. This is why `build_mart` replaces dimensions and facts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.mart.models import FACTS, MODELS, NATURAL_KEYS
from coursemart.operators.relations import union_all
from coursemart.operators.staging import materialize
from coursemart.sources.exports import Tables


def detect_key_drift(old: Tables, new: Tables) -> DataFrame:
    """For each dimension, count the keys reassigned between `old` and `new`, and the fact rows that reference them."""
    keys = [MODELS[dimension].key for dimension in NATURAL_KEYS]
    key_usage = materialize(
        union_all(_count_facts_per_key(old[fact], keys) for fact in FACTS)
    )
    return union_all(
        _compute_dimension_drift(dimension, old, new, key_usage)
        for dimension in NATURAL_KEYS
    )


def _count_facts_per_key(fact_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the `row_count` per value of each foreign key in one scan. The other key columns in a row are null."""
    foreign_keys = [key for key in keys if key in fact_df.columns]
    return fact_df.groupingSets([[key] for key in foreign_keys], *foreign_keys).agg(
        F.count("*").alias("row_count")
    )


def _compute_dimension_drift(
    dimension: str, old: Tables, new: Tables, key_usage: DataFrame
) -> DataFrame:
    surrogate_key = MODELS[dimension].key
    natural_key = F.struct(*NATURAL_KEYS[dimension])
    fact_counts = (
        key_usage.filter(F.isnotnull(surrogate_key))
        .groupBy(surrogate_key)
        .agg(F.sum("row_count").alias("facts"))
    )
    return (
        old[dimension]
        .select(surrogate_key, natural_key.alias("was"))
        .join(
            new[dimension].select(surrogate_key, natural_key.alias("now")),
            surrogate_key,
            "full",
        )
        .join(fact_counts, surrogate_key, "left")
        .selectExpr(
            f"'{dimension}' AS dimension",
            "count(was) AS old_rows",
            "count(now) AS new_rows",
            "count_if(was != now) AS reassigned_keys",
            "coalesce(sum(facts) FILTER (WHERE was != now), 0) AS misdirected_facts",
        )
    )
