"""Approximate aggregates over typed sessions, for activity data too large to count exactly on every refresh.

Sketches are fixed-size and mergeable, so skew (such as a course with a third of all sessions) causes no stragglers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.functions.numbers import try_cast_total, exact_sum
from coursemart.functions.times import course_week_number
from coursemart.schemas import COURSE_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_students(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct students per course and week. A null week marks the course total."""
    weekly_sketches = (
        sessions.dropna(subset=["id_student", "date"])
        .groupBy(*COURSE_COLUMNS, course_week_number("date").alias("week"))
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg("id_student", SKETCH_PRECISION).alias("students"),
        )
    )
    return (
        weekly_sketches.selectExpr(
            "*", "explode(array(week, NULL)) AS course_week_number"
        )
        .groupBy(*COURSE_COLUMNS, "course_week_number")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("active_students"),
        )
    )


def daily_click_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate each course's quantiles of daily clicks per student, to set plausible ranges and detect bots."""
    daily_clicks = (
        sessions.groupBy(*COURSE_COLUMNS, "id_student", "date")
        .agg(try_cast_total(exact_sum("sum_click")).alias("clicks"))
        .dropna(subset=["id_student", "date", "clicks"])
    )
    quantiles = F.percentile_approx(
        "clicks", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return daily_clicks.groupBy(*COURSE_COLUMNS).agg(
        F.count("*").alias("student_days"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("clicks").alias("max_clicks"),
    )
