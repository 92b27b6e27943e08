import json
import os
from datetime import datetime

import pytest

from coursemart.raw import load
from coursemart.raw.ledger import build_delivery_report
from coursemart.raw.load import load_deliveries
from coursemart.schemas import DATASETS, SOURCE_COLUMNS
from tests.samples import VALID_TABLES
from tests.support import (
    executed_plans,
    count_table_scans,
    settings,
    collect_sorted_tuples,
    write_csv,
    write_landing,
)

AUDIT_COLUMNS = (
    "files",
    "source_data_lines",
    "rows_loaded",
    "rows_rescued",
    "row_delta",
    "status",
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


def load_courses(warehouse, landing):
    return collect_sorted_tuples(
        load_deliveries(warehouse, str(landing), ["courses"]).audit, *AUDIT_COLUMNS
    )[0]


def test_all_datasets_round_trip_and_pass_quality_gate(warehouse, landing):
    write_landing(
        landing,
        {
            name: lines
            for name, lines in VALID_TABLES.items()
            if name not in ("student_info", "vle")
        },
    )
    write_csv(landing / "studentInfo.csv", "student_info", VALID_TABLES["student_info"])
    write_csv(landing / "notes" / "other.csv", "courses", ["not,a,dataset"])
    load_result = load_deliveries(warehouse, str(landing))
    assert load_result.gate_open()
    assert collect_sorted_tuples(
        load_result.audit.filter("dataset = 'vle'"), *AUDIT_COLUMNS
    ) == [(0, 0, 0, 0, 0, "PASS")]
    raw = warehouse.tables("raw")
    loaded_lines = {
        name: [
            ",".join(row)
            for row in collect_sorted_tuples(raw[name], *SOURCE_COLUMNS[name])
        ]
        for name in DATASETS
    }
    assert loaded_lines == {
        **{name: sorted(lines) for name, lines in VALID_TABLES.items()},
        "vle": [],
    }


def test_field_values_are_preserved_and_extra_fields_are_rescued(warehouse, landing):
    # Synthetic lines with varying field counts and CSV parsing edge cases.
    lines = [
        '"A,1", b ,?',
        "B",
        "C,,",
        'D,x,y,extra,"q,""r"""',
        "E,x,y,",
        '#F,"back\\",Süd',
        '"G,g",x',
    ]
    write_csv(landing / "courses" / "a.csv", "courses", lines)
    assert load_courses(warehouse, landing) == (1, 7, 7, 2, 0, "WARN")
    rows = collect_sorted_tuples(
        warehouse.tables("raw")["courses"], *SOURCE_COLUMNS["courses"], "_rescued_data"
    )
    assert [(*row[:3], row[3] and json.loads(row[3])) for row in rows] == [
        ("#F", "back\\", "Süd", None),
        ("A,1", " b ", "?", None),
        ("B", None, None, None),
        ("C", None, None, None),
        ("D", "x", "y", {"_c3": "extra", "_c4": 'q,"r"'}),
        ("E", "x", "y", {"_c3": ""}),
        ("G,g", "x", None, None),
    ]


def test_lineage_is_recorded_for_file_name_with_special_characters(warehouse, landing):
    file = landing / "courses" / "a+b {1,2} [x] 50% ü.csv"
    write_csv(file, "courses", VALID_TABLES["courses"])
    os.utime(file, (86_400, 86_400))
    assert (
        load_courses(warehouse, landing)
        == load_courses(warehouse, landing)
        == (1, 2, 2, 0, 0, "PASS")
    )
    lineage = (
        warehouse.tables("raw")["courses"]
        .select("_source_file", "_source_modified_at")
        .distinct()
    )
    assert collect_sorted_tuples(lineage) == [
        (f"courses/{file.name}", datetime(1970, 1, 2))
    ]


def test_blank_lines_fail_audit(warehouse, landing):
    write_csv(landing / "courses" / "a.csv", "courses", ["ART,2024B,200", "", "  "])
    assert load_courses(warehouse, landing) == (1, 3, 1, 0, -2, "FAIL")


def test_whitespace_lines_with_tabs_are_loaded_as_records(warehouse, landing):
    write_csv(landing / "courses" / "a.csv", "courses", ["ART,2024B,200", "\t", " \t "])
    assert load_courses(warehouse, landing) == (1, 3, 3, 0, 0, "PASS")
    assert collect_sorted_tuples(warehouse.tables("raw")["courses"], "code_module") == [
        ("\t",),
        (" \t ",),
        ("ART",),
    ]


@pytest.mark.parametrize("header", ["", "same,as,records"])
def test_only_first_line_is_header_when_file_spans_partitions(
    spark, warehouse, landing, header
):
    (landing / "courses").mkdir(parents=True)
    for name in ("a.csv", "b.csv"):
        (landing / "courses" / name).write_text(
            "\r\n".join([header, *["same,as,records"] * 200])
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert load_courses(warehouse, landing) == (2, 400, 400, 0, 0, "PASS")


def test_extra_fields_are_rescued_from_very_wide_rows(warehouse, landing):
    write_csv(
        landing / "courses" / "a.csv",
        "courses",
        ["A,b,c" + ",x" * 200_004, '"B",b,c' + ',"x"' * 200_004],
    )
    assert load_courses(warehouse, landing) == (1, 2, 2, 2, 0, "WARN")
    rows = collect_sorted_tuples(
        warehouse.tables("raw")["courses"], "code_module", "_rescued_data"
    )
    assert [
        (module, len(json.loads(rescued_data))) for module, rescued_data in rows
    ] == [("A", 200_004), ("B", 200_004)]


@pytest.mark.parametrize(
    ("name", "delivery"), [("_late.csv", "_late.csv"), ("big/.part.csv", "big")]
)
def test_hidden_file_is_reported_and_fails_audit_until_renamed(
    warehouse, landing, name, delivery
):
    write_csv(landing / "courses" / "big" / "part-0.csv", "courses", ["GEO,2025B,90"])
    (landing / "courses" / "big" / "_SUCCESS").touch()
    write_csv(
        hidden_file := landing / "courses" / name, "courses", VALID_TABLES["courses"]
    )
    audit = load_deliveries(warehouse, str(landing), ["courses"]).audit
    assert collect_sorted_tuples(audit, "status", "held_back") == [
        ("FAIL", f"courses/{delivery}")
    ]
    hidden_file.rename(hidden_file.with_name("late.csv"))
    assert load_courses(warehouse, landing)[1:] == (3, 3, 0, 0, "PASS")


def test_new_empty_file_is_skipped_but_truncated_file_fails_audit(warehouse, landing):
    (file := landing / "courses" / "a.csv").parent.mkdir(parents=True)
    file.touch()
    assert load_courses(warehouse, landing) == (0, 0, 0, 0, 0, "PASS")
    write_csv(file, "courses", VALID_TABLES["courses"])
    assert load_courses(warehouse, landing) == (1, 2, 2, 0, 0, "PASS")
    file.write_text("")
    assert load_courses(warehouse, landing) == (1, 0, 2, 0, 2, "FAIL")


def test_load_without_new_files_skips_raw_table_scan(spark, warehouse, landing):
    write_csv(landing / "courses" / "a.csv", "courses", VALID_TABLES["courses"])
    for expected_scans in (1, 0):
        with executed_plans(spark) as plans:
            assert load_courses(warehouse, landing) == (1, 2, 2, 0, 0, "PASS")
        assert count_table_scans("raw/courses", plans) == expected_scans


def test_directory_of_part_files_counts_as_one_delivery(warehouse, landing):
    for part in range(3):
        write_csv(
            landing / "courses" / "big" / f"part-{part}.csv",
            "courses",
            VALID_TABLES["courses"],
        )
    write_csv(landing / "courses" / "header-only.csv", "courses", [])
    assert load_courses(warehouse, landing) == (2, 6, 6, 0, 0, "PASS")


def test_replaced_file_is_reported_and_not_reloaded(warehouse, landing):
    write_csv(landing / "courses" / "a.csv", "courses", VALID_TABLES["courses"][:1])
    initial_load = load_deliveries(warehouse, str(landing), ["courses"])
    write_csv(landing / "courses" / "a.csv", "courses", VALID_TABLES["courses"])
    assert (
        load_deliveries(warehouse, str(landing), ["courses"]).raw_version
        == initial_load.raw_version
    )
    write_csv(landing / "courses" / "b.csv", "courses", ["GEO,2025B,90"])
    assert load_courses(warehouse, landing) == (2, 3, 2, 0, -1, "FAIL")
    report = build_delivery_report(warehouse.tables("raw"))
    assert collect_sorted_tuples(
        report, "delivery", "loaded_in_run", "rows_loaded", "row_delta"
    ) == [
        ("courses/a.csv", 1, 1, -1),
        ("courses/b.csv", 3, 1, 0),
    ]
    assert (
        warehouse.tables("raw")["ingest_audit"]
        .select("ingest_batch_id")
        .distinct()
        .count()
        == 3
    )


def test_reload_overwrites_only_rows_from_replaced_file(warehouse, landing):
    write_csv(landing / "courses" / "a.csv", "courses", ["CUT,20"])
    write_csv(landing / "courses" / "b.csv", "courses", ["GEO,2025B,90"])
    initial_load = load_deliveries(warehouse, str(landing), ["courses"])
    write_csv(landing / "courses" / "a.csv", "courses", VALID_TABLES["courses"])
    reloads = [
        load_deliveries(warehouse, str(landing), ["courses"], reload_replaced=True)
        for _ in range(2)
    ]
    assert initial_load.raw_version != reloads[0].raw_version == reloads[1].raw_version
    assert collect_sorted_tuples(reloads[1].audit, *AUDIT_COLUMNS) == [
        (2, 3, 3, 0, 0, "PASS")
    ]
    assert collect_sorted_tuples(warehouse.tables("raw")["courses"], "code_module") == [
        ("ART",),
        ("BIO",),
        ("GEO",),
    ]


def test_retry_after_post_write_failure_is_idempotent(warehouse, landing, monkeypatch):
    write_csv(landing / "courses" / "a.csv", "courses", VALID_TABLES["courses"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, "audit_load", lambda *_: 1 / 0)
        load_courses(warehouse, landing)
    assert load_courses(warehouse, landing) == (1, 2, 2, 0, 0, "PASS")


def test_sessions_are_clustered_by_course(warehouse, landing):
    lines = [
        f"{module},2024B,{student},10,0,1"
        for student in range(20)
        for module in ("ART", "BIO", "GEO")
    ]
    write_csv(landing / "student_vle" / "a.csv", "student_vle", lines)
    load_deliveries(warehouse, str(landing), ["student_vle"])
    modules = [
        row.code_module for row in warehouse.tables("raw")["student_vle"].collect()
    ]
    assert (
        sum(previous != current for previous, current in zip(modules, modules[1:])) == 2
    )
