from datetime import datetime

import pytest

from coursemart.cli import main
from coursemart.jobs import JOBS
from coursemart.plans.catalog import warehouse_catalog
from coursemart.plans.quarantine import quarantine_refresh
from coursemart.plans.refresh import (
    GateClosed,
    full_refresh,
    gated_refresh,
    refresh_stages,
)
from coursemart.quality.log import ResultsLog
from coursemart.raw.load import load_deliveries
from tests.samples import (
    NORTH_DEMOGRAPHICS,
    VALID_TABLES,
    VALID_CLICK_TOTAL,
    extend_valid_tables,
)
from tests.support import (
    create_raw_dfs,
    make_raw_record,
    collect_sorted_tuples,
    write_landing,
    write_source,
)


def test_refresh_resumes_after_each_stage_and_ingests_new_files(
    spark, warehouse, tmp_path
):
    landing = write_landing(tmp_path / "landing", VALID_TABLES)
    root = str(warehouse.root)
    log = ResultsLog(warehouse)
    version = load_deliveries(warehouse, landing).raw_version
    for stop_layer in ("raw", "clean", "mart"):
        next(
            stage
            for stage in refresh_stages(log, warehouse.tables("raw"), version)
            if stage.layer == stop_layer
        )

    report = full_refresh(spark, landing, root, enforce_gates=True).collect()
    assert len(report) == 21
    assert [row.total_clicks for row in report if row.total_clicks is not None] == [
        VALID_CLICK_TOTAL
    ] * 5
    assert {row.failed_checks for row in report} == {0, None}
    assert collect_sorted_tuples(log.rows().groupBy("layer").count()) == [
        ("clean", 78),
        ("mart", 60),
        ("raw", 73),
    ]
    assert [
        warehouse.state(layer).number for layer in ("clean", "mart", "analytics")
    ] == [1, 1, 1]

    write_landing(
        tmp_path / "landing", {"student_vle": ["ART,2024B,999,10,1,100"]}, "second.csv"
    )
    report = full_refresh(spark, landing, root).filter("total_clicks IS NOT NULL")
    assert collect_sorted_tuples(report, "layer", "total_clicks", "failed_checks") == [
        ("analytics", VALID_CLICK_TOTAL, None),
        ("analytics", VALID_CLICK_TOTAL, None),
        ("clean", VALID_CLICK_TOTAL + 100, 1),
        ("mart", VALID_CLICK_TOTAL + 100, 2),
        ("raw", VALID_CLICK_TOTAL + 100, 1),
    ]
    failed_gates_df = warehouse.tables("quality")["gate_verdicts"].filter(
        "NOT gate_open"
    )
    assert collect_sorted_tuples(failed_gates_df, "layer") == [
        ("clean",),
        ("mart",),
        ("raw",),
    ]
    latest_df = spark.table(warehouse.namespace("quality") + ".dq_latest")
    assert (latest_df.count(), latest_df.filter("status = 'FAIL'").count()) == (211, 4)

    source = write_source(
        tmp_path / "source", extend_valid_tables(courses=["GEO,2025B,0"])
    )
    for job in ("dq_raw_run", "clean_courses", "dim_course", "activity_over_time"):
        JOBS[job](spark, source, root)
    failed_checks_df = spark.table(
        warehouse.namespace("quality") + ".dq_latest"
    ).filter("layer = 'raw' AND status = 'FAIL'")
    assert collect_sorted_tuples(failed_checks_df, "check_name") == [
        ("range_length_positive",)
    ]
    for layer in ("raw", "clean", "mart", "analytics", "quality"):
        for name, stored_df in warehouse.tables(layer).items():
            assert set(
                spark.table(f"{warehouse.namespace(layer)}.{name}").inputFiles()
            ) == set(stored_df.inputFiles())


def test_failed_gate_leaves_downstream_layers_unchanged(spark, warehouse, tmp_path):
    warehouse.replace("mart", "dim_site", spark.range(1), "")
    # An empty week passes the raw checks as missing, but becomes a null that the clean flag doesn't account for.
    source = write_source(
        tmp_path / "source", extend_valid_tables(vle=["13,ART,2024B,url,,"])
    )
    assert collect_sorted_tuples(
        gated_refresh(spark, source, str(warehouse.root)),
        "stage_no",
        "outcome",
        "first_failure",
    ) == [
        (1, "passed", None),
        (2, "failed", "vle.flag_has_missing_week_boundaries"),
        (3, "skipped", None),
        (4, "skipped", None),
    ]
    assert (warehouse.state("mart").number, warehouse.state("analytics").number) == (
        1,
        0,
    )
    assert collect_sorted_tuples(
        ResultsLog(warehouse).rows().groupBy("layer").count()
    ) == [("clean", 78), ("raw", 73)]
    assert main(["status", str(warehouse.root)]) == 1


def test_failed_gate_is_reevaluated_only_on_rebuild(spark, warehouse):
    def run_raw_stage(tables, **options):
        return next(
            refresh_stages(
                ResultsLog(warehouse),
                create_raw_dfs(spark, tables),
                "one version",
                **options,
            )
        )

    assert run_raw_stage(extend_valid_tables(courses=["GEO,2025B,0"])).failures == [
        "courses.range_length_positive"
    ]
    assert run_raw_stage(VALID_TABLES).failures == ["courses.range_length_positive"]
    assert (
        run_raw_stage(VALID_TABLES, rebuild=True).failures
        == run_raw_stage(VALID_TABLES).failures
        == []
    )
    assert ResultsLog(warehouse).rows().count() == 73


def test_valid_data_passes_all_gates(spark, warehouse, tmp_path):
    outcomes_df = gated_refresh(
        spark, write_source(tmp_path / "source", VALID_TABLES), str(warehouse.root)
    )
    assert collect_sorted_tuples(
        outcomes_df, "stage_no", "outcome", "failed_checks", "warnings"
    ) == [
        (1, "passed", 0, 0),
        (2, "passed", 0, 0),
        (3, "passed", 0, 1),
        (4, "passed", 0, 0),
    ]
    assert warehouse.tables("analytics")["engagement_performance"].count() == 3


def test_enforced_load_gate_failure_aborts_refresh(spark, warehouse, tmp_path):
    landing = write_landing(tmp_path / "landing", extend_valid_tables(vle=[""]))
    with pytest.raises(GateClosed) as exc_info:
        full_refresh(spark, landing, str(warehouse.root), enforce_gates=True)
    assert (exc_info.value.gate, exc_info.value.failures) == ("load", ["vle"])
    assert not warehouse.tables("clean")


def test_dirty_data_passes_all_gates_after_quarantine(spark, warehouse, tmp_path):
    # Synthetic rows covering every row class that applies to each table.
    superseded_record = make_raw_record(
        "courses", "BIO,2024J,999", _ingested_at=datetime(2020, 1, 1)
    )
    dirty_tables = extend_valid_tables(
        courses=["GEO,2025B,0", "ART,2024B,150", superseded_record],
        assessments=[
            "ART,2024B,6,TMA,?,0",
            "ART,2024B,x,Exam,?,0",
            "GEO,2025B,7,Exam,?,100",
            "ART,2024B,1,TMA,20,40",
        ],
        vle=["13,ART,2024B,url,,", "14,GEO,2025B,url,?,?", "15,ART,2024B,unlisted,?,?"],
        student_info=[
            f"ART,2024B,102,{NORTH_DEMOGRAPHICS},Pass",
            f"ART,2024B,103,{NORTH_DEMOGRAPHICS},pass",
            f"ART,2024B,100,{NORTH_DEMOGRAPHICS},Fail",
        ],
        student_registration=["ART,2024B,102,?,?", "ART,2024B,103,-5,?"],
        student_assessment=[
            "2,101,60,0,101",
            "2,101,60,0,?",
            "6,100,1,0,50",
            "4,101,1,0,50",
            "1,100,18,0,79",
        ],
        student_vle=[
            "ART,2024B,100,10,?,1",
            "ART,2024B,100,12,1,1",
            "ART,2024B,0100,10,1,1",
            "ART,2024B,100,10,0,4",
        ],
    )
    source = write_source(tmp_path / "source", dirty_tables)
    warehouse.replace("quarantine", "courses_set_aside", spark.range(9), "")
    assert collect_sorted_tuples(
        quarantine_refresh(spark, source, str(warehouse.root))
    ) == [
        ("assessments", 9, 2, 1, 1, 5, 4),
        ("courses", 5, 1, 0, 2, 2, 4),
        ("student_assessment", 8, 1, 2, 1, 4, 4),
        ("student_info", 6, 1, 1, 1, 3, 4),
        ("student_registration", 5, 1, 1, 0, 3, 4),
        ("student_vle", 9, 1, 2, 0, 6, 4),
        ("vle", 6, 1, 1, 0, 4, 4),
    ]
    quarantined_df = warehouse.tables("quarantine")["courses_set_aside"]
    assert collect_sorted_tuples(
        quarantined_df, "module_presentation_length", "row_class", "_source_file"
    ) == [
        ("0", "invalid", "courses.csv"),
        ("150", "superseded", "courses.csv"),
        ("999", "superseded", "courses.csv"),
    ]
    assert warehouse.tables("analytics")["engagement_performance"].count() == 3


def test_catalog_tables_reflect_consecutive_loads(spark, warehouse, tmp_path):
    first_load_record = make_raw_record(
        "courses", "GEO,2023B,0", _ingested_at=datetime(2023, 1, 1)
    )
    source = write_source(
        tmp_path / "source", extend_valid_tables(courses=[first_load_record])
    )
    table_stats = {
        row[:3]: row[3:]
        for row in warehouse_catalog(spark, source, str(warehouse.root)).collect()
    }
    assert len(table_stats) == 46
    names = [
        ("clean", "courses"),
        ("mart", "fact_activity"),
        ("analytics", "activity_over_time"),
    ]
    assert [[table_stats[(load, *name)][0] for load in (1, 2)] for name in names] == [
        [1, 3],
        [0, 4],
        [0, 3],
    ]
    # Load 1: the invalid length plus seven empty datasets. Load 2: that length plus 27 new rows across all datasets.
    assert [table_stats[load, "raw", "dq_latest_results"] for load in (1, 2)] == [
        (73, 8),
        (73, 28),
    ]
    assert [table_stats[load, "raw", "dq_check_results"] for load in (1, 2)] == [
        (73, 8),
        (146, 36),
    ]
    with pytest.raises(ValueError, match="would double"):
        warehouse_catalog(spark, source, str(warehouse.root))
