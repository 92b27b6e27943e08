from collections import Counter

import pytest
from pyspark.sql import functions as F

from coursemart.clean.tables import derive_clean
from coursemart.mart.build import build_mart
from coursemart.mart.models import DIMENSIONS
from coursemart.operators.staging import materialize
from coursemart.quality import clean_suites, diagnostics, mart_suites, raw_suites
from coursemart.quality.checks import CheckSuite, evaluate, forbid, measure
from coursemart.quality.log import ResultsLog
from coursemart.quality.runs import SUITES, check_layer, run_suites
from coursemart.schemas import CHECK_RESULTS
from tests.samples import NORTH_DEMOGRAPHICS, VALID_TABLES, result, extend_valid_tables
from tests.support import (
    executed_plans,
    create_raw_dfs,
    count_table_scans,
    collect_sorted_tuples,
)

# Synthetic rows that violate every raw check.
BREAKS_EVERY_RAW_CHECK = extend_valid_tables(
    courses=["ART,2024B,NULL"],
    assessments=["GEO,2024B,1,Quiz,?,NULL", "ART,2024B,6,TMA,soon,0"],
    vle=["10,GEO,NULL,blog,3,1", "13,ART,2024B,url,one,?"],
    student_info=[
        "GEO,2024B,NULL,?,x,x,10-20,x,-1,60,x,Withdrawn",
        "GEO,2024B,NULL,F,x,x,?,x,0,60,x,Absent",
    ],
    student_registration=[
        "ART,2024B,NULL,?,?",
        "ART,2024B,NULL,5,1",
        "ART,2024B,7,early,?",
    ],
    student_assessment=["9,999,NULL,2,101"] * 2,
    student_vle=["ART,2024B,NULL,99,today,0"] * 20,
)


def test_layers_have_expected_check_counts_and_unique_names():
    suites = [suite for layer in SUITES.values() for suite in layer]
    check_ids = [
        (suite.layer, suite.dataset, check.name)
        for suite in suites
        for check in suite.checks
    ]
    assert Counter(layer for layer, _, _ in check_ids) == {
        "raw": 57,
        "clean": 62,
        "mart": 48,
    }
    assert len(set(check_ids)) == len(check_ids)


def test_every_raw_check_detects_invalid_data(spark, any_size):
    results = run_suites(
        spark, raw_suites.ALL, {"raw": create_raw_dfs(spark, BREAKS_EVERY_RAW_CHECK)}
    )
    assert (
        collect_sorted_tuples(
            results.filter("status != severity"), "dataset", "check_name"
        )
        == []
    )


@pytest.mark.parametrize(("tolerant", "within"), [(False, "WARN"), (True, "PASS")])
def test_status_depends_on_threshold_and_severity(spark, tolerant, within):
    checks = (
        forbid("a_none", "RANGE", "id < 0", ""),
        forbid("b_at_threshold", "RANGE", "id < 5", "", threshold=0.005),
        forbid("c_above", "RANGE", "id < 6", "", threshold=0.005),
        forbid("d_mild", "RANGE", "id < 6", "", threshold=0.005, severity="WARN"),
        measure("e_measured", "count(*)", ""),
    )
    results = evaluate(
        [CheckSuite("any", "numbers", checks, tolerant=tolerant)],
        {"any": {"numbers": spark.range(1000)}},
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            results, "check_name", "status", "fail_count", "fail_pct", "metric_value"
        )
    ] == [
        ("PASS", 0, 0.0, None),
        (within, 5, 0.005, None),
        ("FAIL", 6, 0.006, None),
        ("WARN", 6, 0.006, None),
        ("INFO", 0, 0.0, 1000.0),
    ]


def test_empty_tables_fail_only_row_count_checks(spark, warehouse):
    run = check_layer(ResultsLog(warehouse), "raw", {"raw": create_raw_dfs(spark, {})})
    assert run.failures == sorted(
        f"{suite.dataset}.row_count_not_empty" for suite in raw_suites.ALL
    )
    assert not run.gate_open


def test_results_log_upserts_by_run_id(spark, warehouse):
    log = ResultsLog(warehouse)
    valid_layers = {"raw": create_raw_dfs(spark, VALID_TABLES)}
    assert check_layer(log, "raw", valid_layers, "first").gate_open
    extended_layers = {
        "raw": create_raw_dfs(spark, extend_valid_tables(courses=["GEO,2025B,90"]))
    }
    assert check_layer(log, "raw", extended_layers, "second").warnings == [
        "courses.volume_stable_vs_previous_run"
    ]
    assert check_layer(log, "raw", valid_layers, "second").warnings == []
    assert collect_sorted_tuples(log.rows().groupBy("run_id").count()) == [
        ("first", 73),
        ("second", 73),
    ]
    assert log.rows().columns == list(CHECK_RESULTS.columns)
    assert (
        log.rows()
        .filter("status = 'WARN' OR owner IS NULL OR length(details) = 0")
        .isEmpty()
    )


def test_corrupted_fact_table_fails_all_checks(spark, warehouse, any_size):
    clean = derive_clean(create_raw_dfs(spark, VALID_TABLES))
    mart = dict(build_mart(warehouse, clean, ["fact_activity"]))
    fact_df = mart["fact_activity"]
    first_row_df = fact_df.filter("fact_activity_key = 1")
    null_columns = dict.fromkeys(
        ["student_enrollment_key", "site_key", "total_clicks"],
        F.lit(None).cast("bigint"),
    )
    course_mismatch_df = first_row_df.withColumn("site_key", F.lit(3))
    mart["fact_activity"] = (
        fact_df.union(first_row_df)
        .union(first_row_df.withColumns(null_columns))
        .union(course_mismatch_df)
    )
    results = evaluate([mart_suites.FACT_ACTIVITY], {"clean": clean, "mart": mart})
    fail_counts = dict(
        collect_sorted_tuples(
            results.filter("status = 'FAIL'"), "check_name", "fail_count"
        )
    )
    check_names = [check.name for check in mart_suites.FACT_ACTIVITY.checks]
    assert fail_counts == {
        **dict.fromkeys(check_names, 1),
        "rowcount_matches_clean": 3,
        "reconcile_clicks_vs_clean": 4,
    }


def test_every_clean_check_detects_invalid_data(spark):
    # Synthetic rows that violate every clean check.
    invalid_tables = extend_valid_tables(
        courses=["ART,2024B,0", "NULL,NULL,x"],
        assessments=["GEO,2024B,1,Quiz,soon,120", "ART,2024B,x,NULL,1,NULL"],
        vle=["10,GEO,2024B,NULL,,", "x,ART,2024B,url,1,2"],
        student_info=[
            *["GEO,2024B,x,F,x,x,NULL,x,-1,0,x,NULL"] * 2,
            f"ART,2024B,102,{NORTH_DEMOGRAPHICS},Absent",
        ],
        student_registration=[
            *["ART,2024B,x,?,NULL"] * 2,
            "ART,2024B,7,500,1",
            "ART,2024B,102,1,NULL",
        ],
        student_assessment=[*["x,x,1,0,101"] * 2, "2,999,1,0,50"],
        student_vle=["ART,2024B,x,99,1,?", "ART,2024B,100,10,9,-1"],
    )
    clean = {
        name: materialize(df)
        for name, df in derive_clean(create_raw_dfs(spark, invalid_tables)).items()
    }
    clean["student_vle"] = clean["student_vle"].union(clean["student_vle"])
    results = run_suites(
        spark,
        clean_suites.ALL_SUITES,
        {"raw": create_raw_dfs(spark, VALID_TABLES), "clean": clean},
    )
    assert (
        collect_sorted_tuples(
            results.filter("status != severity"), "dataset", "check_name"
        )
        == []
    )


def test_every_dimension_check_detects_invalid_data(spark, warehouse):
    clean = derive_clean(create_raw_dfs(spark, VALID_TABLES))
    mart = dict(build_mart(warehouse, clean))
    for name in DIMENSIONS:
        invalid_values = [
            F.lit("unlisted" if dtype == "string" else None).cast(dtype)
            for _, dtype in mart[name].dtypes
        ]
        mart[name] = mart[name].union(mart[name].select(*invalid_values))
    suites = [suite for suite in mart_suites.ALL if suite.dataset in DIMENSIONS]
    results = run_suites(spark, suites, {"clean": clean, "mart": mart})
    assert (
        collect_sorted_tuples(
            results.filter("status != severity"), "dataset", "check_name"
        )
        == []
    )


def test_fact_activity_is_written_once_and_scanned_four_times_by_checks(
    spark, warehouse, as_if_large
):
    raw = create_raw_dfs(spark, VALID_TABLES)
    layers = {"raw": raw, "clean": derive_clean(raw)}
    with executed_plans(spark) as plans:
        build_mart(warehouse, layers["clean"])
        run = check_layer(
            ResultsLog(warehouse), "mart", {**layers, "mart": warehouse.tables("mart")}
        )
    assert run.gate_open and run.results.count() == 60
    assert (
        sum(
            "InsertIntoHadoopFsRelation" in plan
            and "activity_date, total_clicks]" in plan
            for plan in plans
        )
        == 1
    )
    assert count_table_scans("mart/fact_activity", plans) == 4


def test_positive_rule_probe_detects_injected_values_in_empty_table(spark):
    probes = diagnostics.probe_positive_rule(create_raw_dfs(spark, {}))
    assert [row[2:] for row in collect_sorted_tuples(probes)] == [
        (0, 3, 3, "FAIL (check works)")
    ] * 3


def test_unparseable_value_fails_null_count_reconciliation(spark):
    raw = create_raw_dfs(
        spark,
        extend_valid_tables(student_assessment=["2,101,60,0,absent", "4,100,30,0,?"]),
    )
    failed_df = diagnostics.reconcile_null_counts(raw, derive_clean(raw)).filter(
        "status = 'FAIL'"
    )
    assert collect_sorted_tuples(failed_df) == [
        ("student_assessment", "score", 1, 2, 1, "FAIL")
    ]
