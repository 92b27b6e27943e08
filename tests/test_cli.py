import pyarrow.parquet as pq
import pytest

from coursemart.clean.build import build_clean
from coursemart.cli import main
from coursemart.jobs import JOBS
from coursemart.mart.build import build_mart
from coursemart.streaming.activity import WEEKLY_ACTIVITY
from tests.samples import VALID_TABLES, VALID_CLICK_TOTAL
from tests.support import create_arrow_table, create_raw_dfs, write_landing


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 3 for line in lines)


def test_job_writes_to_warehouse_and_output_path(
    spark, source_dir, warehouse, tmp_path
):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "job",
                "dim_course",
                source_dir,
                "--warehouse",
                str(warehouse.root),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path).count()
        == warehouse.tables("mart")["dim_course"].count()
        > 0
    )


def test_read_only_job_rejects_warehouse_option(source_dir, capsys):
    with pytest.raises(SystemExit):
        main(["job", "failure_rates", source_dir, "--warehouse", "anywhere"])
    assert "stores nothing" in capsys.readouterr().err


def test_exit_code_reflects_quality_gate_status(warehouse, tmp_path):
    landing = write_landing(tmp_path / "landing", VALID_TABLES)
    root = str(warehouse.root)
    assert main(["load", landing, root]) == 0
    write_landing(tmp_path / "landing", {"courses": [""]}, "blank.csv")
    assert main(["refresh", landing, root, "--enforce-gates"]) == 1


def test_status_fails_for_warehouse_without_check_results(warehouse):
    assert main(["status", str(warehouse.root)]) == 1


def test_persisted_mart_supports_batch_and_streaming_queries(
    spark, warehouse, tmp_path
):
    build_mart(warehouse, build_clean(warehouse, create_raw_dfs(spark, VALID_TABLES)))
    root = str(warehouse.root)
    output_path = str(tmp_path / "answer")
    stream_input_dir = tmp_path / "arrivals"
    pq.write_to_dataset(
        create_arrow_table("student_vle", VALID_TABLES["student_vle"]), stream_input_dir
    )
    assert (
        main(["ask", "activity_by_course_progress", root, "--output", output_path]) == 0
    )
    assert main(["follow", "weekly_activity", str(stream_input_dir), root]) == 0
    for df in (spark.read.parquet(output_path), WEEKLY_ACTIVITY.read(warehouse)):
        assert df.selectExpr("sum(total_clicks)").first()[0] == VALID_CLICK_TOTAL
