"""Query a warehouse's stored star schema, which is cheaper than recomputing it from the raw tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import DataFrame

from coursemart.analytics import activity, assessment, predictions, shapes, withdrawal
from coursemart.analytics.engagement import (
    engagement_bands,
    engagement_performance,
    score_correlation,
)
from coursemart.sources.exports import Tables
from coursemart.sources.warehouse import Warehouse

QUESTIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "engagement_performance": engagement_performance,
    "engagement_score_correlation": lambda mart: score_correlation(
        engagement_performance(mart)
    ),
    "engagement_bands": lambda mart: engagement_bands(engagement_performance(mart)),
    "activity_over_time": activity.activity_over_time,
    "activity_by_course_progress": activity.activity_by_course_progress,
    "resource_usage": activity.resource_usage,
    "withdrawal_patterns": lambda mart: withdrawal.withdrawal_patterns(
        mart["dim_student_enrollment"]
    ),
    "withdrawal_timing": lambda mart: withdrawal.withdrawal_timing(
        mart["dim_student_enrollment"]
    ),
    "activity_before_withdrawal": withdrawal.activity_before_withdrawal,
    "retake_outcomes": lambda mart: withdrawal.retake_outcomes(
        mart["dim_student_enrollment"]
    ),
    "missed_assessments": assessment.missed_assessments,
    "failure_rates": assessment.failure_rates,
    "assessment_outcomes": assessment.assessment_outcomes,
    "assessment_difficulty": assessment.assessment_difficulty,
    "activity_shape_clusters": shapes.shape_clusters,
    "withdrawal_risk_model": lambda mart: predictions.predict_withdrawal_risk(
        mart
    ).rows,
    "score_from_engagement_model": lambda mart: predictions.predict_mean_scores(
        mart
    ).rows,
}


def answer_question(warehouse: Warehouse, question: str) -> DataFrame:
    """Run a query from `QUESTIONS`. If `dim_course` is missing, read course lengths from the clean `courses` table."""
    fallback_tables = {"dim_course": warehouse.tables("clean").get("courses")}
    return QUESTIONS[question](ChainMap(warehouse.tables("mart"), fallback_tables))
