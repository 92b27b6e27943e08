import numpy as np
import pytest

from coursemart.analytics import assessment, jobs
from coursemart.analytics.questions import QUESTIONS, answer_question
from coursemart.clean.build import build_clean
from coursemart.mart.build import build_mart, derive_mart
from coursemart.mart.models import MODELS
from coursemart.session import run_concurrently
from coursemart.sources.exports import read_raw_tables
from coursemart.sources.warehouse import Warehouse
from tests.samples import NORTH_DEMOGRAPHICS, VALID_TABLES, extend_valid_tables
from tests.support import (
    DEFINITIONS,
    assert_same_table,
    run_sql_definition,
    get_physical_plan,
    create_raw_dfs,
    run_sql,
    collect_sorted_tuples,
)

QUERIES_WITH_JOINS = [
    "activity_over_time",
    "activity_by_course_progress",
    "activity_before_withdrawal",
]
# Synthetic sessions that make two students' click totals overflow a 64-bit integer.
OVERFLOW_SESSIONS = [f"ART,2024B,{student},10,2,{2**63 - 1}" for student in (100, 101)]


@pytest.fixture(scope="module")
def mart(spark):
    return derive_mart(spark, create_raw_dfs(spark, VALID_TABLES), MODELS)


@pytest.fixture(scope="module")
def stored(spark, source_dir):
    warehouse = Warehouse.open(spark, None)
    build_mart(warehouse, build_clean(warehouse, read_raw_tables(spark, source_dir)))
    return warehouse


def test_pass_mark_is_configurable(mart):
    def get_ranked_failure_rates(pass_mark):
        rates_df = assessment.failure_rates(mart, pass_mark).where(
            "failure_rank IS NOT NULL"
        )
        return collect_sorted_tuples(
            rates_df, "code_module", "assessment_type", "submissions", "failure_rate"
        )

    assert get_ranked_failure_rates(55) == [("ART", "TMA", 2, 0.0)]
    assert get_ranked_failure_rates(56) == [("ART", "TMA", 2, 0.5)]


@pytest.mark.parametrize(
    "question", [question for question in QUESTIONS if question in DEFINITIONS]
)
def test_query_on_stored_mart_matches_sql_definition(stored, source_dir, question):
    assert_same_table(
        answer_question(stored, question).toArrow(),
        run_sql(DEFINITIONS.statement(question), source_dir),
    )


def test_difficulty_matches_submission_level_alternating_means(spark, source_dir):
    facts = run_sql_definition("fact_assessment", source_dir).dropna(
        subset=["score", "assessment_key", "student_enrollment_key"]
    )
    facts = facts[facts.is_banked != 1]
    student_effects = 0.0
    for _ in range(10):
        adjusted_scores = (
            (facts.score - student_effects).groupby(facts.assessment_key).mean()
        )
        residuals = facts.score - facts.assessment_key.map(adjusted_scores)
        student_effects = residuals.groupby(facts.student_enrollment_key).transform(
            "mean"
        )
    actual = (
        jobs.assessment_difficulty(spark, source_dir)
        .toPandas()
        .set_index("assessment_key")
        .sort_index()
    )
    scores = facts.groupby("assessment_key").score
    assert list(actual.index) == list(adjusted_scores.index)
    assert list(actual.submissions) == list(scores.size())
    np.testing.assert_allclose(actual.mean_score, scores.mean())
    np.testing.assert_allclose(actual.adjusted_score, adjusted_scores)


def test_query_scans_sessions_once_and_prunes_lineage_columns(spark, source_dir):
    plan = get_physical_plan(jobs.engagement_bands(spark, source_dir))
    scans = [line for line in plan.splitlines() if "student_vle" in line]
    assert len(scans) == 1
    assert "_source_file" not in scans[0]


@pytest.mark.parametrize("question", QUERIES_WITH_JOINS)
def test_sessions_are_aggregated_before_enrollment_join(
    spark, source_dir, stored, as_if_large, question
):
    activity_tables = derive_mart(
        spark,
        read_raw_tables(spark, source_dir),
        ["fact_activity"],
        by_day=False,
        keyed=False,
    )
    mart = {
        "dim_course": stored.tables("clean")["courses"],
        **stored.tables("mart"),
        **activity_tables,
    }
    node, operators_below_join = (
        QUESTIONS[question](mart)._jdf.queryExecution().sparkPlan(),
        [],
    )
    while node.children().nonEmpty():
        if "/dim_student_enrollment/" not in node.toString():
            operators_below_join.append(node.nodeName())
        children = (node.children().apply(i) for i in range(node.children().size()))
        node = next(
            child for child in children if "student_vle.parquet" in child.toString()
        )
    assert "HashAggregate" in operators_below_join


def test_click_overflow_returns_null_total_without_failing_queries(spark):
    mart = derive_mart(
        spark,
        create_raw_dfs(spark, extend_valid_tables(student_vle=OVERFLOW_SESSIONS)),
        MODELS,
    )
    click_queries = [
        name
        for name in QUESTIONS
        if {"activity", "engagement", "resource", "risk"} & {*name.split("_")}
    ]
    results = run_concurrently(
        spark, lambda name: QUESTIONS[name](mart).collect(), click_queries
    )
    assert [row.total_clicks for row in sorted(results["engagement_performance"])] == [
        None,
        0,
        None,
    ]
    assert {
        row.course_week: row.total_clicks for row in results["activity_over_time"]
    } == {
        "Before course": 2,
        "Week 1": None,
        "Week 2": 5,
    }


def test_owed_assessments_include_registration_day_and_exclude_withdrawal_day(spark):
    registration_periods = {102: "20,60", 103: "21,61", 104: "?,?"}
    tables = extend_valid_tables(
        student_info=[
            f"ART,2024B,{student},{NORTH_DEMOGRAPHICS},Fail"
            for student in registration_periods
        ],
        student_registration=[
            f"ART,2024B,{student},{days}"
            for student, days in registration_periods.items()
        ],
    )
    missed_df = assessment.missed_assessments(
        derive_mart(spark, create_raw_dfs(spark, tables), MODELS)
    )
    assert collect_sorted_tuples(
        missed_df, "id_student", "owed", "missed", "missed_weight", "first_missed_day"
    ) == [
        (100, 0, 0, 0.0, None),
        (100, 2, 0, 0.0, None),
        (101, 0, 0, 0.0, None),
        (102, 1, 1, 40.0, 20),
        (103, 1, 1, 60.0, 60),
        (104, 2, 2, 100.0, 20),
    ]
