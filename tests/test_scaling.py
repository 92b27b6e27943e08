"""Tests for shuffle volume, sorts and partition sizes when jobs process many sessions."""

import pytest

from coursemart.clean.build import build_clean
from coursemart.clean.tables import derive_clean
from coursemart.mart.build import build_mart, derive_mart
from coursemart.operators.relations import may_be_orphan
from coursemart.operators.spreading import MAX_ROWS_PER_TASK, num_partitions_for
from coursemart.operators.staging import materialize
from coursemart.plans.quarantine import classify_rows
from coursemart.quality import clean_suites, mart_suites, raw_suites
from coursemart.quality.checks import CheckSuite, evaluate, has_parent
from coursemart.quality.diagnostics import find_invalid_sessions
from tests.samples import extend_valid_tables
from tests.support import (
    get_physical_plan,
    create_raw_dfs,
    get_shuffle_write_bytes,
    collect_sorted_tuples,
)

VALID_SESSION_COUNT = 60_000
# Synthetic sessions: unknown student, unknown site, site from another course, null student and zero clicks.
INVALID_SESSIONS = [
    "ART,2024B,999,10,1,1",
    "ART,2024B,100,99,1,2",
    "ART,2024B,100,12,1,3",
    "ART,2024B,NULL,10,1,4",
    "ART,2024B,100,10,1,0",
]

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def raw(spark):
    """Return the sample raw tables plus the invalid sessions and many valid sessions with distinct dates."""
    tables = create_raw_dfs(spark, extend_valid_tables(student_vle=INVALID_SESSIONS))
    generated_df = spark.range(VALID_SESSION_COUNT - 5, numPartitions=2).selectExpr(
        "'ART' AS code_module",
        "'2024B' AS code_presentation",
        "'100' AS id_student",
        "string(10 + pmod(hash(id), 2)) AS id_site",
        "string(id + 100) AS date",
        "string(1 + pmod(hash(id), 1000000)) AS sum_click",
    )
    sessions_df = tables["student_vle"].unionByName(
        generated_df, allowMissingColumns=True
    )
    return {**tables, "student_vle": materialize(sessions_df)}


def test_classify_rows_shuffles_only_candidate_orphan_sessions(spark, raw):
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    sessions_df = classify_rows(raw)["student_vle"]
    assert collect_sorted_tuples(sessions_df.groupBy("row_class").count()) == [
        ("invalid", 2),
        ("kept", VALID_SESSION_COUNT),
        ("orphaned", 3),
    ]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < VALID_SESSION_COUNT
    assert sessions_df.drop("row_class").exceptAll(raw["student_vle"]).isEmpty()


@pytest.mark.parametrize(("max_words", "most_let_through"), [(1 << 20, 520), (2, 5000)])
def test_bloom_filter_misses_no_orphans_even_when_saturated(
    spark, monkeypatch, max_words, most_let_through
):
    monkeypatch.setattr("coursemart.operators.relations.MAX_FILTER_WORDS", max_words)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS k")
    candidates_df = df.filter(
        may_be_orphan(df, ["k"], df.filter("k IS NULL OR k % 10 != 0"))
    )
    assert candidates_df.filter("k IS NULL OR k % 10 = 0").count() == 500
    assert candidates_df.count() <= most_let_through


def test_find_invalid_sessions_does_not_shuffle_valid_rows(spark, raw):
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    flags = ("incomplete", "bad_clicks", "unknown_site", "unknown_enrollment")
    assert collect_sorted_tuples(find_invalid_sessions(raw), "sum_click", *flags) == [
        ("0", False, True, False, False),
        ("1", False, False, False, True),
        ("2", False, False, True, False),
        ("4", True, False, False, True),
    ]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < VALID_SESSION_COUNT


def test_fact_activity_dimension_lookups_avoid_sort(spark, raw):
    fact_df = derive_mart(spark, raw, ["fact_activity"])["fact_activity"]
    assert fact_df.toArrow().num_rows == VALID_SESSION_COUNT + 4
    assert "Sort" not in get_physical_plan(fact_df)


def test_foreign_key_check_aggregates_sessions_before_join(spark, raw):
    suite = CheckSuite(
        "raw", "student_vle", (has_parent("fk_to_vle", ["id_site"], "vle"),)
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert collect_sorted_tuples(
        evaluate([suite], {"raw": raw}), "fail_count", "total_count"
    ) == [(1, VALID_SESSION_COUNT + 5)]
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before < VALID_SESSION_COUNT / 10
    )


@pytest.fixture
def tasks(monkeypatch):
    """Lower ROWS_PER_TASK and return the expected partition count for the sessions."""
    monkeypatch.setattr("coursemart.operators.spreading.ROWS_PER_TASK", 400)
    return 151


def run_check_with_plan(suites, layers, check_name):
    """Evaluate the suites and return the named check's (fail_count, metric_value) and the physical plan."""
    results_df = evaluate(suites, layers)
    metrics_by_check = {
        row.check_name: (row.fail_count, row.metric_value)
        for row in results_df.collect()
    }
    return metrics_by_check[check_name], get_physical_plan(results_df)


def test_rows_per_task_are_bounded_at_any_input_size():
    assert all(
        10**power / num_partitions_for(10**power) <= MAX_ROWS_PER_TASK
        for power in range(13)
    )


def test_daily_key_count_scales_partitions_with_row_count(raw, tasks):
    metrics, plan = run_check_with_plan(
        [raw_suites.STUDENT_VLE], {"raw": raw}, "fanout_ratio_stable"
    )
    assert metrics == (0, (VALID_SESSION_COUNT + 5) / (VALID_SESSION_COUNT + 4))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_clean_activity_write_scales_partitions_with_row_count(warehouse, raw, tasks):
    written_df = build_clean(warehouse, raw)["student_vle"]
    assert (written_df.count(), len(written_df.inputFiles())) == (
        VALID_SESSION_COUNT + 4,
        tasks,
    )


def test_daily_aggregation_runs_after_single_shuffle(raw):
    post_shuffle, pre_shuffle = get_physical_plan(
        derive_clean(raw)["student_vle"]
    ).split("Exchange")
    assert "HashAggregate" in post_shuffle and "HashAggregate" not in pre_shuffle


def test_clean_grain_check_scales_partitions_with_row_count(raw, tasks):
    clean = derive_clean(raw)
    daily_df = materialize(clean["student_vle"])
    layers = {
        "clean": {**clean, "student_vle": daily_df.union(daily_df.filter("date = 1"))}
    }
    metrics, plan = run_check_with_plan(
        [clean_suites.STUDENT_VLE], layers, "unique_student_site_date"
    )
    assert metrics == (5, None)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_fact_key_generation_and_grain_check_scale_partitions_with_row_count(
    warehouse, raw, tasks
):
    clean = build_clean(warehouse, raw)
    layers = {
        "clean": clean,
        "mart": build_mart(warehouse, clean, ["fact_activity"], stored=True),
    }
    fact_df = layers["mart"]["fact_activity"]
    assert len(fact_df.inputFiles()) == tasks
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            fact_df, *fact_df.columns[1:], fact_df.columns[0]
        )
    ] == [*range(1, VALID_SESSION_COUNT + 5)]
    metrics, plan = run_check_with_plan(
        [mart_suites.FACT_ACTIVITY], layers, "unique_declared_grain"
    )
    # The two daily rows with no enrollment are duplicates at the declared grain, as are the two with no site.
    assert metrics == (2, None)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_click_reconciliation_scales_partitions_with_row_count(raw, tasks):
    layers = {"raw": raw, "clean": derive_clean(raw)}
    metrics, plan = run_check_with_plan(
        clean_suites.RECONCILIATION, layers, "reconciliation_total_clicks"
    )
    assert metrics == (
        0,
        sum(
            int(clicks)
            for (clicks,) in collect_sorted_tuples(raw["student_vle"], "sum_click")
        ),
    )
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_submission_due_date_join_avoids_sort(spark):
    # Synthetic data with one duplicate assessment ID and two submissions with no matching assessment.
    assessments = [
        "ART,2024B,1,TMA,10,50",
        "ART,2024B,2,TMA,20,25",
        "ART,2024B,2,TMA,30,25",
    ]
    submissions = [
        "1,100,10,0,70",
        "1,101,11,0,70",
        "2,102,25,0,70",
        "9,103,99,0,70",
        "NULL,104,99,0,70",
    ]
    clean = derive_clean(
        create_raw_dfs(
            spark, {"assessments": assessments, "student_assessment": submissions}
        )
    )
    flagged_df = clean["student_assessment"].select("id_student", "is_late_submission")
    assert collect_sorted_tuples(flagged_df) == [
        (100, False),
        (101, True),
        (102, False),
        (102, True),
        (103, False),
        (104, False),
    ]
    assert "Sort [id_assessment" not in get_physical_plan(flagged_df)
