from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from coursemart.clean.tables import derive_clean
from coursemart.schemas import CHECK_RESULTS, raw_schema
from coursemart.streaming import activity, check_status, running
from coursemart.streaming.running import RunningAggregateTable, read_file_stream
from tests.samples import EDGE_CASE_TABLES, result
from tests.support import (
    create_arrow_table,
    get_physical_plan,
    create_raw_dfs,
    make_raw_record,
    collect_sorted_tuples,
)


class FileStreamSource:
    """A file-based streaming source for one table, with one Parquet file per micro-batch."""

    def __init__(self, spark, folder, table, schema):
        self._folder = folder
        self._table = table
        self._numbers = count()
        folder.mkdir()
        self.stream = read_file_stream(spark, str(folder), schema, files_per_batch=1)

    def receive(self, *batches):
        for rows in batches:
            pq.write_table(
                create_arrow_table(self._table, rows),
                self._folder / f"{next(self._numbers)}.parquet",
            )
        return self.stream


@pytest.fixture
def sessions(spark, tmp_path):
    return FileStreamSource(
        spark, tmp_path / "inbox", "student_vle", raw_schema("student_vle")
    )


def test_daily_clicks_match_clean_table_after_restart(spark, warehouse, sessions):
    lines = EDGE_CASE_TABLES["student_vle"]
    activity.follow_daily_clicks(warehouse, sessions.receive([])).awaitTermination()
    assert activity.DAILY_CLICKS.read(warehouse).count() == 0
    activity.follow_daily_clicks(
        warehouse, sessions.receive(lines[::3], lines[1::3], lines[2::3])
    ).awaitTermination()
    clean_df = derive_clean(create_raw_dfs(spark, EDGE_CASE_TABLES))["student_vle"]
    assert collect_sorted_tuples(
        activity.DAILY_CLICKS.read(warehouse), *clean_df.columns
    ) == collect_sorted_tuples(clean_df)


def test_late_row_batch_writes_one_row_and_small_batches_are_compacted(
    spark, warehouse, sessions, monkeypatch
):
    monkeypatch.setattr(running, "MAX_FOLDERS", 3)
    table = activity.DAILY_CLICKS
    late_record = make_raw_record(
        "student_vle", "A,B,7,1,1,4", _ingested_at=datetime(2030, 1, 1)
    )
    history = [f"A,B,{student},1,1,3" for student in range(5000)]
    activity.follow_daily_clicks(
        warehouse, sessions.receive(history)
    ).awaitTermination()
    activity.follow_daily_clicks(
        warehouse, sessions.receive(*[[late_record]] * 4)
    ).awaitTermination()
    all_written_df = spark.read.parquet(
        str(warehouse.root / table.layer / table.parts / "*")
    )
    assert all_written_df.count() == 5000 + 4
    assert len(warehouse.state(table.layer).tables[table.parts].folders) == 3
    for daily_df in (
        table.read(warehouse),
        spark.table(f"{warehouse.namespace(table.layer)}.{table.name}"),
    ):
        merged_rows = collect_sorted_tuples(
            daily_df.filter("had_multiple_records"),
            "sum_click",
            "source_rows",
            "last_ingested_at",
        )
        assert merged_rows == [(19, 5, datetime(2030, 1, 1))]


def test_daily_click_aggregation_scales_partitions_with_row_count(
    warehouse, sessions, monkeypatch
):
    monkeypatch.setattr("coursemart.operators.spreading.ROWS_PER_TASK", 200)
    table = activity.DAILY_CLICKS
    lines = [f"A,B,{student},1,1,3" for student in range(5000)]
    activity.follow_daily_clicks(warehouse, sessions.receive(lines)).awaitTermination()
    assert len(warehouse.tables(table.layer)[table.parts].inputFiles()) == 100
    _, pre_shuffle = get_physical_plan(table.read(warehouse)).split("Exchange")
    assert (
        ", 100), REPARTITION_BY_NUM" in pre_shuffle
        and "HashAggregate" not in pre_shuffle
    )


def test_hot_null_key_is_split_across_tasks_and_merged_on_read(spark, warehouse):
    table = activity.DAILY_CLICKS
    key_columns = activity.DAILY_CLICKS.key
    measure_exprs = ["2L AS sum_click", "1L AS source_rows", "id AS last_ingested_at"]
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(
        *[f"string(NULL) AS {column}" for column in key_columns], *measure_exprs
    )
    table.merge(warehouse, skewed_df, batch_number=0)
    assert (
        collect_sorted_tuples(warehouse.tables(table.layer)[table.parts], "source_rows")
        == [(500,)] * 8
    )
    assert collect_sorted_tuples(table.read(warehouse)) == [
        (*[None] * len(key_columns), 8000, 4000, 3999, True)
    ]


@pytest.mark.parametrize("first_batch", [2, 3])
def test_click_overflow_depends_only_on_final_sum(
    spark, warehouse, sessions, first_batch
):
    max_long = 2**63 - 1
    lines = [
        f"A,B,1,1,{day},{clicks}"
        for clicks_per_day in ((max_long, max_long), (1, 1), (5, -5))
        for day, clicks in enumerate(clicks_per_day)
    ]
    for batch in (lines[: 2 * first_batch], lines[2 * first_batch :]):
        activity.follow_daily_clicks(
            warehouse, sessions.receive(batch)
        ).awaitTermination()
    clean_df = derive_clean(create_raw_dfs(spark, {"student_vle": lines}))[
        "student_vle"
    ]
    for daily_df in (activity.DAILY_CLICKS.read(warehouse), clean_df):
        assert collect_sorted_tuples(daily_df, "date", "sum_click") == [
            (0, None),
            (1, max_long - 4),
        ]


def test_batch_replayed_after_crash_is_not_double_counted(
    warehouse, sessions, monkeypatch
):
    def make_session_record(source_file, line, **lineage):
        return make_raw_record("student_vle", line, _source_file=source_file, **lineage)

    original_merge = RunningAggregateTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise OSError("made-up crash before Spark has committed the batch")

    first_batch = [
        make_session_record("a", "A,1,1,1,1,2"),
        make_session_record("b", "A,1,1,1,?,3", _rescued_data="{}"),
        make_session_record("c", "A,1,1,1,1,1"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningAggregateTable, "merge", merge_and_crash)
        activity.follow_file_checks(
            warehouse, sessions.receive(first_batch)
        ).awaitTermination()
    activity.follow_file_checks(
        warehouse, sessions.receive([make_session_record("a", "A,1,1,1,x,NULL")])
    ).awaitTermination()
    assert collect_sorted_tuples(activity.FILE_CHECKS.read(warehouse)) == [
        ("a", 2, 1, 1, 1, 0, 2, "FAIL"),
        ("b", 1, 0, 0, 0, 1, 3, "WARN"),
        ("c", 1, 0, 0, 0, 0, 1, "PASS"),
    ]


def test_merge_rejects_mismatched_checkpoint(spark, warehouse):
    with pytest.raises(RuntimeError, match="don't belong together"):
        activity.FILE_CHECKS.merge(warehouse, spark.range(1), batch_number=3)


def test_late_result_does_not_override_newer_and_ties_use_worst_status(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(
        spark, tmp_path / "inbox", CHECK_RESULTS.name, CHECK_RESULTS.schema
    )
    newer_batch = [
        result(minute=9, check_name="late"),
        result(minute=9, check_name="tied", status="INFO"),
    ]
    late_batch = [
        result(minute=1, check_name="late", status="FAIL"),
        result(minute=9, check_name="tied", status="WARN"),
    ]
    for batch in (newer_batch, late_batch):
        check_status.follow_check_status(
            warehouse, source.receive(batch)
        ).awaitTermination()
    status_df = check_status.CHECK_STATUS.read(warehouse)
    assert collect_sorted_tuples(
        status_df, "check_name", "status", "last_passed", "results", "failed"
    ) == [
        ("late", "PASS", datetime(2030, 1, 1, 0, 9), 2, 1),
        ("tied", "WARN", None, 2, 0),
    ]
