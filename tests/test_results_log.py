from datetime import datetime

import pyarrow.parquet as pq
import pytest

from coursemart.cli import main
from coursemart.quality import report_jobs, reports
from coursemart.quality.log import ResultsLog, get_latest_results
from coursemart.schemas import CHECK_RESULTS
from coursemart.sources.exports import read_check_history
from coursemart.sources.warehouse import Warehouse
from tests.samples import result
from tests.support import (
    create_arrow_table,
    create_source_df,
    get_physical_plan,
    collect_sorted_tuples,
    write_source,
)


def results(spark, *rows):
    return create_source_df(spark, CHECK_RESULTS.name, rows)


def test_upsert_replaces_only_matching_run_and_check(spark, warehouse):
    log = ResultsLog(warehouse)
    log.upsert(
        results(spark, result("r1", 1, check_name="a"), result("r1", 1, check_name="b"))
    )
    log.upsert(results(spark, result("r2", 2, check_name="a")))
    other_run_files = set(
        log.rows().filter("run_id = 'r2'").select("_metadata.file_path").first()
    )
    updates_df = results(spark, result("r1", 3, check_name="a", status="FAIL"))
    for _ in range(2):
        log.upsert(updates_df)
        assert collect_sorted_tuples(log.rows(), "run_id", "check_name", "status") == [
            ("r1", "a", "FAIL"),
            ("r1", "b", "PASS"),
            ("r2", "a", "PASS"),
        ]
    assert (
        set(log.rows().filter("run_id = 'r2'").select("_metadata.file_path").first())
        == other_run_files
    )


def test_compaction_merges_small_writes_and_skips_large_one(
    spark, warehouse, monkeypatch
):
    def get_folders():
        return warehouse.state("quality").tables[CHECK_RESULTS.name].folders

    monkeypatch.setattr("coursemart.quality.log.MAX_FOLDERS", 4)
    log = ResultsLog(warehouse)
    log.record_run(
        "raw",
        "big",
        results(spark, *(result("big", check_name=str(7**n)) for n in range(700))),
    )
    large_run_folders = get_folders()
    for run_id in "abcd":
        log.record_run("raw", run_id, results(spark, result(run_id)))
    assert len(get_folders()) == 3 and get_folders()[:1] == large_run_folders
    assert collect_sorted_tuples(log.rows().filter("run_id != 'big'"), "run_id") == [
        (run_id,) for run_id in "abcd"
    ]


@pytest.mark.parametrize("tied_runs", [2, 150])
def test_latest_results_include_all_tied_runs(spark, tied_runs):
    tied_rows = [
        result(f"tied-{i}", minute) for i in range(tied_runs) for minute in (1, 9)
    ]
    latest_df = get_latest_results(
        results(spark, *tied_rows, result("older", 5), result("older", 2, layer="mart"))
    )
    assert collect_sorted_tuples(latest_df.groupBy("layer").count()) == [
        ("mart", 1),
        ("raw", 2 * tied_runs),
    ]


def test_latest_run_filter_is_pushed_down(spark, source_dir):
    assert "EqualTo(run_id,tied-a)" in get_physical_plan(
        get_latest_results(read_check_history(spark, source_dir))
    )


def test_view_matches_latest_results(spark, source_dir):
    latest_df = report_jobs.dq_latest_results(spark, source_dir)
    assert collect_sorted_tuples(spark.table("dq_latest")) == collect_sorted_tuples(
        latest_df
    )


def test_source_folder_view_reflects_new_results(spark, tmp_path):
    folder = tmp_path / f"{CHECK_RESULTS.name}.parquet"
    folder.mkdir()
    pq.write_table(
        create_arrow_table(CHECK_RESULTS.name, [result("r1", 1)]), folder / "a.parquet"
    )
    report_jobs.dq_latest_results(spark, str(tmp_path))
    pq.write_table(
        create_arrow_table(CHECK_RESULTS.name, [result("r2", 2)]), folder / "b.parquet"
    )
    assert collect_sorted_tuples(spark.table("dq_latest"), "run_id") == [("r2",)]


def test_warehouse_view_reflects_new_results(spark, tmp_path):
    log = ResultsLog(Warehouse(spark, str(tmp_path), catalog_prefix="followed"))
    log.upsert(results(spark, result("r1", 1), result("m1", 1, layer="mart")))
    log.upsert(results(spark, result("r2", 2)))
    assert collect_sorted_tuples(
        spark.table("followed_quality.dq_latest"), "run_id"
    ) == [("m1",), ("r2",)]


def test_reports_are_sorted_by_severity(spark):
    results_df = results(
        spark,
        result(check_name="measured", status="INFO"),
        result(check_name="large warning", status="WARN", fail_pct=0.9, dataset="b"),
        result(check_name="unsized failure", status="FAIL", dataset="c"),
        result(check_name="small failure", status="FAIL", fail_pct=0.1, dataset="d"),
        result(check_name="passed", dataset="a"),
    )
    expected_order = ["small failure", "unsized failure", "large warning"]
    assert [
        row.check_name for row in reports.open_issues(results_df).collect()
    ] == expected_order
    assert [row.check_name for row in reports.findings(results_df).collect()] == [
        *expected_order,
        "measured",
    ]
    assert [
        row.dataset for row in reports.results_by_dataset(results_df).collect()
    ] == ["c", "d", "b", "a"]


def test_measurement_only_run_is_healthy_with_null_pass_rate(spark):
    summary_df = reports.run_summary(
        results(spark, result(status="INFO", severity="INFO"))
    )
    assert collect_sorted_tuples(
        summary_df, "measurements", "pass_rate_pct", "overall"
    ) == [(1, None, "HEALTHY")]


def test_empty_log_creates_all_dashboard_tables_with_no_rows(
    spark, empty_dir, warehouse
):
    report_jobs.dq_dashboard_refresh(spark, empty_dir, str(warehouse.root))
    assert {
        name: df.count() for name, df in warehouse.tables("dashboard").items()
    } == dict.fromkeys(
        [
            "tile_measures",
            "open_issues",
            "measurements",
            "context_figures",
            "click_reconciliation",
            "quality_trend",
        ],
        0,
    )


def test_gate_trend_measurement_and_check_type_reports_are_sorted(spark):
    results_df = results(
        spark,
        result(
            "r2", 1, status="FAIL", dataset="a", check_type="UNIQUE", check_name="4"
        ),
        result("r1", 3, status="FAIL", dataset="b", check_type="RANGE", check_name="3"),
        result(
            "r1", 3, status="FAIL", dataset="a", check_type="UNIQUE", check_name="0"
        ),
        result(
            "r1", 3, status="FAIL", dataset="a", check_type="DOMAIN", check_name="2"
        ),
        result(
            "r1", 3, status="FAIL", dataset="a", check_type="DOMAIN", check_name="1"
        ),
        result("r3", 2, status="WARN", check_type="UNIQUE"),
        result("r3", 9, dataset="b", check_type="MEASURE", check_name="x"),
        result(
            "r3",
            9,
            dataset="a",
            check_type="RECONCILIATION",
            check_name="z",
            status="WARN",
        ),
        result("r3", 9, dataset="a", check_type="MEASURE", check_name="y"),
    )
    assert [row.check_name for row in reports.exit_gates(results_df).collect()] == list(
        "12034"
    )
    assert [row.run_id for row in reports.quality_trend(results_df).collect()] == [
        "r1",
        "r3",
        "r2",
    ]
    assert [
        row.check_name for row in reports.measurements(results_df).collect()
    ] == list("yzx")
    check_types = [
        row.check_type for row in reports.results_by_check_type(results_df).collect()
    ]
    assert check_types == ["UNIQUE", "DOMAIN", "RANGE", "RECONCILIATION", "MEASURE"]


def test_status_rescore_compares_logged_status_with_both_scoring_rules(spark):
    results_df = results(
        spark,
        result(),
        result(fail_count=5, threshold_pct=0.05),
        result(fail_count=2, threshold_pct=0.05),
        result(fail_count=6, threshold_pct=0.05, severity="WARN", status="WARN"),
        result(fail_count=3, total_count=0, status="FAIL"),
        result(fail_count=9, severity="INFO", status="FAIL"),
        result(fail_count=9, check_type="VOLUME"),
    )
    assert collect_sorted_tuples(reports.status_rescore(results_df).drop("layer")) == [
        ("FAIL", "FAIL", "FAIL", 1, None),
        ("FAIL", "INFO", "INFO", 1, 0.09),
        ("PASS", "PASS", "PASS", 1, 0.0),
        ("PASS", "WARN", "PASS", 2, 0.05),
        ("WARN", "WARN", "WARN", 1, 0.06),
    ]


def test_status_changes_classifies_transitions_between_runs(spark):
    changes = [
        (None, "FAIL", "new_problem"),
        (None, "PASS", "other"),
        ("FAIL", "PASS", "fixed"),
        ("FAIL", "WARN", "better"),
        ("PASS", None, "not_run"),
        ("PASS", "WARN", "new_problem"),
        ("WARN", "FAIL", "worse"),
        ("WARN", "INFO", "other"),
    ]
    log_rows = [
        result(run_id, minute, check_name=str(change), status=status)
        for change in changes
        for run_id, minute, status in zip(
            ("oldest", "previous", "latest"), (1, 5, 9), ("FAIL", *change)
        )
        if status
    ]
    # Each run uses its latest result, breaking ties by worst status. The two latest runs have the same end time.
    unchanged = [
        ("previous", 4, "PASS"),
        ("previous", 5, "WARN"),
        ("latest", 9, "PASS"),
        ("tied", 9, "WARN"),
    ]
    log_rows += [
        result(run_id, minute, status=status) for run_id, minute, status in unchanged
    ]
    changes_df = reports.status_changes(
        results(spark, *log_rows, result("only", layer="mart", status="FAIL"))
    )
    timestamps = datetime(2030, 1, 1, 0, 5), datetime(2030, 1, 1, 0, 9)
    assert collect_sorted_tuples(changes_df.drop("layer", "dataset", "check_name")) == [
        (*change, *timestamps) for change in changes
    ]


def test_run_report_accepts_any_run_id(spark, warehouse, empty_dir, tmp_path):
    statuses = ["PASS", "INFO", "WARN", "FAIL", "PASS"]
    old_run_rows = [
        result("old", 1, status=status, check_name=str(i))
        for i, status in enumerate(statuses)
    ]
    log_rows = [*old_run_rows, result("new", 2), result("tie", 0, status="FAIL")]
    source = write_source(tmp_path / "source", {CHECK_RESULTS.name: log_rows})
    report = [
        (row.check_name, *row[-3:])
        for row in report_jobs.dq_run_report(spark, source).collect()
    ]
    assert report == [(name, 5, 50.0, "STOP") for name in "32104"]
    assert collect_sorted_tuples(
        spark.table("dq_run_exit_gate"), "run_id", "check_name"
    ) == [("old", "3")]
    assert collect_sorted_tuples(
        report_jobs.dq_run_report(spark, source, "new"), "overall"
    ) == [("HEALTHY",)]
    assert report_jobs.dq_run_report(spark, empty_dir).isEmpty()

    ResultsLog(warehouse).upsert(results(spark, *log_rows))
    assert [
        main(["status", str(warehouse.root), "--run-id", run_id])
        for run_id in ("new", "old", "unknown")
    ] == [0, 1, 1]
