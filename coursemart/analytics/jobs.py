"""Jobs that each run one analytics query on the raw tables in `source_dir`.

Each job derives only the star schema tables it needs. Jobs that persist results write to the warehouse at
`warehouse_dir`, or to a new one in scratch space. To query a stored mart instead, see `questions.answer_question`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from coursemart.analytics import (
    activity,
    assessment,
    engagement,
    estimates,
    predictions,
    shapes,
    withdrawal,
)
from coursemart.analytics.build import LAYER, build_analytics
from coursemart.clean.tables import derive_clean, cast_raw_columns
from coursemart.mart.build import derive_mart
from coursemart.mart.models import FACTS, MODELS
from coursemart.session import create_small_df
from coursemart.sources.exports import Tables, read_raw_tables
from coursemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _derive_mart_from_source(
    spark: SparkSession, source_dir: str, *names: str
) -> Tables:
    return derive_mart(spark, read_raw_tables(spark, source_dir), names, by_day=False)


def _derive_unkeyed_mart(
    spark: SparkSession, source_dir: str, *names: str, by_day: bool = False
) -> Tables:
    """Derive a mart with unkeyed facts, for queries that join the enrollment dimension themselves."""
    names = ("dim_student_enrollment", *names)
    return derive_mart(
        spark, read_raw_tables(spark, source_dir), names, by_day=by_day, keyed=False
    )


def _derive_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    return MODELS["dim_student_enrollment"].rows(
        derive_clean(read_raw_tables(spark, source_dir))
    )


def _rebuild_analytics_table(
    name: str, spark: SparkSession, mart: Tables, warehouse_dir: str | None
) -> DataFrame:
    return build_analytics(Warehouse.open(spark, warehouse_dir), mart, [name])[name]


def _report_model_metrics(
    name: str, result: predictions.Predictions, warehouse: Warehouse
) -> DataFrame:
    logger.info("%s on held-out students: %s", name, result.quality)
    metrics_df = create_small_df(
        warehouse.spark, result.quality.items(), "figure string, value double"
    ).coalesce(1)
    warehouse.replace(
        LAYER,
        f"{name}_quality",
        metrics_df,
        "How the model did on students that it wasn't trained on.",
    )
    return result.rows


def engagement_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of clicks, active days and mean scores per enrollment."""
    return _rebuild_analytics_table(
        "engagement_performance",
        spark,
        _derive_unkeyed_mart(spark, source_dir, *FACTS),
        warehouse_dir,
    )


def activity_over_time(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of clicks per course, activity type and course week."""
    mart = derive_mart(
        spark,
        read_raw_tables(spark, source_dir),
        ["fact_activity"],
        by_day=False,
        keyed=False,
    )
    mart = {**mart, "dim_student_enrollment": _derive_enrollments(spark, source_dir)}
    return _rebuild_analytics_table("activity_over_time", spark, mart, warehouse_dir)


def engagement_score_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correlation of clicks and active days with scores for each course."""
    return engagement.score_correlation(
        engagement.engagement_performance(
            _derive_unkeyed_mart(spark, source_dir, *FACTS)
        )
    )


def engagement_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare outcomes across each course's engagement quartiles."""
    return engagement.engagement_bands(
        engagement.engagement_performance(
            _derive_unkeyed_mart(spark, source_dir, *FACTS)
        )
    )


def activity_by_course_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distribution of activity over a course, normalized by course length."""
    return activity.activity_by_course_progress(
        _derive_unkeyed_mart(spark, source_dir, "fact_activity", "dim_course")
    )


def resource_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which learning resources are used, by how many students, and when."""
    return activity.resource_usage(
        _derive_mart_from_source(spark, source_dir, "fact_activity")
    )


def withdrawal_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down withdrawals by course and by each demographic attribute."""
    return withdrawal.withdrawal_patterns(_derive_enrollments(spark, source_dir))


def withdrawal_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down withdrawals by course and week."""
    return withdrawal.withdrawal_timing(_derive_enrollments(spark, source_dir))


def activity_before_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the decline in activity in the weeks before a student withdraws."""
    return withdrawal.activity_before_withdrawal(
        _derive_unkeyed_mart(spark, source_dir, "fact_activity")
    )


def retake_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report module retakes and their outcomes for students who withdrew or failed."""
    return withdrawal.retake_outcomes(_derive_enrollments(spark, source_dir))


def missed_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the assessments that were due but never submitted for each enrollment."""
    return assessment.missed_assessments(
        _derive_unkeyed_mart(spark, source_dir, "fact_assessment")
    )


def failure_rates(
    spark: SparkSession, source_dir: str, pass_mark: float = assessment.PASS_MARK
) -> DataFrame:
    """Rank module and assessment type pairs by failure rate."""
    return assessment.failure_rates(
        _derive_mart_from_source(spark, source_dir, "fact_assessment"), pass_mark
    )


def assessment_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize submission counts, lateness and mean score per assessment."""
    return assessment.assessment_outcomes(
        _derive_mart_from_source(spark, source_dir, "fact_assessment")
    )


def assessment_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate assessment difficulty, adjusted for student ability."""
    return assessment.assessment_difficulty(
        _derive_mart_from_source(spark, source_dir, "fact_assessment")
    )


def approx_active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct active students per course and per course week."""
    return estimates.active_students(
        cast_raw_columns(read_raw_tables(spark, source_dir)["student_vle"])
    )


def approx_daily_click_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each course's median and upper quantiles of daily clicks per student."""
    return estimates.daily_click_quantiles(
        cast_raw_columns(read_raw_tables(spark, source_dir)["student_vle"])
    )


def activity_shape_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster enrollments by the distribution of their clicks over the course."""
    return shapes.shape_clusters(
        _derive_unkeyed_mart(spark, source_dir, "fact_activity", by_day=True)
    )


def withdrawal_risk_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict withdrawal risk for students still enrolled after four weeks, and store the holdout metrics."""
    result = predictions.predict_withdrawal_risk(
        _derive_unkeyed_mart(spark, source_dir, *FACTS)
    )
    return _report_model_metrics(
        "withdrawal_risk", result, Warehouse.open(spark, warehouse_dir)
    )


def score_from_engagement_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict mean scores from engagement to identify underperforming students, and store the holdout metrics."""
    result = predictions.predict_mean_scores(
        _derive_unkeyed_mart(spark, source_dir, *FACTS)
    )
    return _report_model_metrics(
        "expected_scores", result, Warehouse.open(spark, warehouse_dir)
    )
