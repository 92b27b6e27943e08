import numpy as np
import pytest

from coursemart.analytics import estimates, jobs
from tests.support import run_sql_definition

COURSE_COLUMNS = ["code_module", "code_presentation"]


@pytest.fixture(scope="module")
def sessions(source_dir):
    df = run_sql_definition("read_student_vle", source_dir).dropna(
        subset=["n_student", "n_date"]
    )
    return df.fillna(dict.fromkeys(COURSE_COLUMNS, "null"))


def test_approx_active_students_are_close_to_exact_counts(spark, source_dir, sessions):
    sessions_with_week = sessions.assign(week=(sessions.n_date // 7 + 1).clip(lower=0))
    exact_counts = {
        key: (len(group), group.n_student.nunique())
        for df in (sessions_with_week, sessions.assign(week=-1))
        for key, group in df.groupby([*COURSE_COLUMNS, "week"])
    }
    actual = (
        jobs.approx_active_students(spark, source_dir)
        .fillna("null")
        .fillna(-1)
        .collect()
    )
    assert sorted(row[:3] for row in actual) == sorted(exact_counts)
    for row in actual:
        session_count, student_count = exact_counts[row[:3]]
        assert row.sessions == session_count
        assert abs(row.active_students - student_count) <= max(2, 0.05 * student_count)


def test_student_active_in_multiple_weeks_is_counted_once_in_large_course(spark):
    df = spark.range(600_000).selectExpr(
        "'ART' AS code_module",
        "'2024B' AS code_presentation",
        "id div 3 AS id_student",
        "int(id % 3 * 7) AS date",
    )
    counts = [row.active_students for row in estimates.active_students(df).collect()]
    assert counts == pytest.approx([200_000] * 4, rel=0.03)


def assert_near_quantiles(row, values):
    values, count = np.sort(values), len(values)
    assert (row.student_days, row.max_clicks) == (count, values[-1])
    for name, quantile in estimates.QUANTILES.items():
        ranks = np.flatnonzero(values == row[name]) + 1
        assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


def test_approx_quantiles_are_within_rank_error_tolerance(spark, source_dir, sessions):
    daily_clicks = (
        sessions.dropna(subset=["n_clicks"])
        .groupby([*COURSE_COLUMNS, "n_student", "n_date"])
        .n_clicks.sum()
    )
    clicks_by_course = dict(iter(daily_clicks.groupby(COURSE_COLUMNS)))
    actual = (
        jobs.approx_daily_click_quantiles(spark, source_dir).fillna("null").collect()
    )
    assert sorted(row[:2] for row in actual) == sorted(clicks_by_course)
    for row in actual:
        assert_near_quantiles(row, clicks_by_course[row[:2]].to_numpy())


def test_approx_quantiles_stay_accurate_after_sketch_compression(spark):
    df = spark.range(200_000).selectExpr(
        "'ART' AS code_module",
        "'2024B' AS code_presentation",
        "id AS id_student",
        "0 AS date",
        "id AS sum_click",
    )
    assert_near_quantiles(
        estimates.daily_click_quantiles(df).first(), np.arange(200_000)
    )
