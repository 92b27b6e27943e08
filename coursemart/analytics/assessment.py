"""Assessment analytics: submissions, missed and late work, failure rates and difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemart.mart.models import enrollment_join_keys
from coursemart.operators.relations import join_totals
from coursemart.operators.staging import materialize
from coursemart.schemas import COURSE_COLUMNS, ENROLLMENT_COLUMNS, ENROLLMENT_KEY
from coursemart.sources.exports import Tables

PASS_MARK = 40.0
# A banked score was carried over from an earlier attempt, so it does not reflect performance on this assessment.
IS_NOT_BANKED = "is_banked IS DISTINCT FROM 1"


def failure_rates(mart: Tables, pass_mark: float = PASS_MARK) -> DataFrame:
    """Rank module and assessment type pairs by the fraction of scored submissions below the pass mark.

    The source does not record whether unscored submissions failed, so a second rate counts them as failures.
    """
    count_exprs = {
        "submissions": "count(*)",
        "unscored": "count_if(score IS NULL)",
        "failed": f"count_if(score < {pass_mark})",
    }
    assessment_counts = (
        mart["fact_assessment"]
        .filter(IS_NOT_BANKED)
        .groupBy("assessment_key")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
    )
    rates = (
        mart["dim_assessment"]
        .join(assessment_counts, "assessment_key", "left")
        .groupBy("code_module", "assessment_type")
        .agg(*[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs])
        .selectExpr(
            "*",
            "try_divide(failed, submissions - unscored) AS failure_rate",
            "try_divide(failed + unscored, submissions) AS failure_rate_with_unscored",
        )
    )
    # An unpartitioned window is safe: there is one row per module and type, regardless of the student count.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("failure_rate")))
    return rates.withColumn(
        "failure_rank", F.when(F.isnotnull("failure_rate"), rank.cast("bigint"))
    )


def assessment_outcomes(mart: Tables) -> DataFrame:
    """Summarize submissions per assessment, including those with none. Lateness and mean score exclude banked work."""
    assessments = mart["dim_assessment"]
    is_late = f"{IS_NOT_BANKED} AND date_submitted > due_day_offset"
    outcomes = (
        mart["fact_assessment"]
        .join(assessments.select("assessment_key", "due_day_offset"), "assessment_key")
        .groupBy("assessment_key")
        .agg(
            F.expr("count(*) AS submissions"),
            F.expr("count_if(is_banked = 1) AS banked"),
            F.expr(f"count_if({is_late}) AS late"),
            F.expr(
                f"avg(bigint(date_submitted) - due_day_offset) FILTER (WHERE {is_late}) AS mean_days_late"
            ),
            F.expr(f"avg(score) FILTER (WHERE {IS_NOT_BANKED}) AS mean_earned_score"),
        )
    )
    return (
        assessments.select(
            "assessment_key", "id_assessment", *COURSE_COLUMNS, "assessment_type"
        )
        .join(outcomes, "assessment_key", "left")
        .fillna(0, ["submissions", "banked", "late"])
    )


def missed_assessments(mart: Tables) -> DataFrame:
    """Count the assessments due during each enrollment and how many of them were never submitted.

    Late, banked and unscored work counts as submitted. Assessments with no submissions are treated as never assigned.
    Both sides are pre-aggregated into arrays bounded by the course's assessment count, which avoids join fan-out.
    """
    facts = mart["fact_assessment"]
    submitted_keys = facts.select("assessment_key").distinct()
    scheduled = (
        mart["dim_assessment"]
        .filter("due_day_offset IS NOT NULL")
        .join(submitted_keys, "assessment_key", "left_semi")
    )
    assigned_by_course = scheduled.groupBy(*COURSE_COLUMNS).agg(
        F.expr(
            "sort_array(collect_list(struct(due_day_offset AS due, assessment_key, weight))) AS set_work"
        )
    )
    join_keys = enrollment_join_keys(facts)
    submitted_by_enrollment = facts.groupBy(*join_keys).agg(
        F.collect_set("assessment_key").alias("handed_in")
    )
    is_due_while_enrolled = (
        "(work.due < date_registration OR work.due >= date_unregistration) IS NOT TRUE"
    )
    is_missed = "array_contains(handed_in, work.assessment_key) IS NOT TRUE"
    return (
        join_totals(mart["dim_student_enrollment"], join_keys, submitted_by_enrollment)
        .join(assigned_by_course, list(COURSE_COLUMNS), "left")
        .withColumn(
            "owed",
            F.expr(
                f"filter(coalesce(set_work, array()), work -> {is_due_while_enrolled})"
            ),
        )
        .withColumn("missed", F.expr(f"filter(owed, work -> {is_missed})"))
        .selectExpr(
            ENROLLMENT_KEY,
            *ENROLLMENT_COLUMNS,
            "final_result",
            "bigint(size(owed)) AS owed",
            "bigint(size(missed)) AS missed",
            "aggregate(missed, 0D, (total, work) -> total + coalesce(work.weight, 0)) AS missed_weight",
            "get(missed, 0).due AS first_missed_day",
        )
    )


def assessment_difficulty(mart: Tables, iterations: int = 10) -> DataFrame:
    """Compute each assessment's mean score, both raw and adjusted for student ability.

    Weaker students drop out, so survivorship bias makes later assessments look easy. Each score is therefore modeled
    as an assessment effect plus a per-enrollment ability, and the two are fitted by alternating least squares.
    """
    cohort_scores = materialize(_aggregate_scores_by_cohort(mart["fact_assessment"]))
    window = Window.partitionBy("cohort")
    ability = F.expr("sum(score_sum - submissions * adjusted_score)").over(
        window
    ) / F.sum("submissions").over(window)
    assessment_stats = _aggregate_assessment_stats(
        cohort_scores.withColumn("strength", F.lit(0.0))
    )
    for _ in range(iterations - 1):
        joined = cohort_scores.join(
            assessment_stats.select("assessment_key", "adjusted_score"),
            "assessment_key",
        )
        assessment_stats = _aggregate_assessment_stats(
            joined.withColumn("strength", ability)
        )
    return assessment_stats


def _aggregate_assessment_stats(cohort_scores: DataFrame) -> DataFrame:
    return cohort_scores.groupBy("assessment_key").agg(
        F.expr("sum(submissions) AS submissions"),
        F.expr("sum(score_sum) / sum(submissions) AS mean_score"),
        F.expr(
            "sum(score_sum - submissions * strength) / sum(submissions) AS adjusted_score"
        ),
    )


def _aggregate_scores_by_cohort(facts: DataFrame) -> DataFrame:
    """Count and sum non-banked scores per cohort and assessment.

    A cohort groups enrollments with the same submission count for every assessment. Adjusted scores depend only on
    its mean ability, so the iterations can run on a cohort-level table that barely grows with the enrollment count.
    """
    enrollment_scores = (
        facts.filter(IS_NOT_BANKED)
        .dropna(subset=["score", "assessment_key", ENROLLMENT_KEY])
        .groupBy(ENROLLMENT_KEY, "assessment_key")
        .agg(F.count("*").alias("submissions"), F.sum("score").alias("score_sum"))
    )
    # Each enrollment's array is bounded by the number of assessments in its course.
    score_arrays = enrollment_scores.groupBy(ENROLLMENT_KEY).agg(
        F.expr(
            "sort_array(collect_list(struct(assessment_key, submissions, score_sum))) AS work"
        )
    )
    return (
        score_arrays.selectExpr(
            "string(struct(work.assessment_key, work.submissions)) AS cohort",
            "inline(work)",
        )
        .groupBy("cohort", "assessment_key")
        .agg(
            F.sum("submissions").alias("submissions"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
