"""Helpers for building test inputs and comparing results."""

import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coursemart.schemas import (
    CHECK_RESULTS,
    DATASETS,
    INGEST_AUDIT,
    SOURCE_COLUMNS,
    raw_schema,
)
from tests.definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()
LOADED_AT = datetime(2024, 6, 1)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SCHEMAS = {
    **{dataset: raw_schema(dataset) for dataset in DATASETS},
    CHECK_RESULTS.name: CHECK_RESULTS.schema,
    INGEST_AUDIT.name: INGEST_AUDIT.schema,
}


def make_raw_record(dataset, line, **lineage):
    """Parse a comma-separated line into a raw record with lineage columns."""
    fields = [None if field == "NULL" else field for field in line.split(",")]
    defaults = {
        "_source_file": f"{dataset}.csv",
        "_source_modified_at": LOADED_AT,
        "_ingested_at": LOADED_AT,
    }
    return {
        **dict(zip(SOURCE_COLUMNS[dataset], fields, strict=True)),
        **defaults,
        **lineage,
    }


def create_arrow_table(name, rows):
    """Build an Arrow source table from comma-separated lines or record dicts."""
    records = [
        make_raw_record(name, row) if isinstance(row, str) else row for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(_SCHEMAS[name]))


def create_source_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), _SCHEMAS[name])


def create_raw_dfs(spark, tables):
    """Create DataFrames for all seven raw tables; those missing from `tables` are empty."""
    return {
        dataset: create_source_df(spark, dataset, tables.get(dataset, []))
        for dataset in DATASETS
    }


def write_source(source_dir, tables, base=None):
    """Write `tables` to `source_dir` as Parquet, prepending the rows from the `base` directory if given."""
    source_dir.mkdir(exist_ok=True)
    for name in _SCHEMAS:
        base_tables = [pq.read_table(base / f"{name}.parquet")] if base else []
        table = pa.concat_tables(
            [*base_tables, create_arrow_table(name, tables.get(name, []))],
            promote_options="default",
        )
        pq.write_table(table.replace_schema_metadata(), source_dir / f"{name}.parquet")
    return str(source_dir)


def write_csv(path, dataset, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(SOURCE_COLUMNS[dataset]), *lines]) + "\n", encoding="utf-8"
    )


def write_landing(landing_dir, tables, file_name="first.csv"):
    for dataset, lines in tables.items():
        write_csv(landing_dir / dataset / file_name, dataset, lines)
    return str(landing_dir)


def run_sql(statement, source_dir, where="true"):
    """Run DuckDB SQL on a source directory and return an Arrow table. `where` filters the raw tables."""
    with duckdb.connect() as connection:
        for file in Path(source_dir).glob("*.parquet"):
            condition = where if file.stem in DATASETS else "true"
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM '{file}' WHERE {condition}"
            )
        return pa.table(connection.sql(statement))


def run_sql_definition(name, source_dir, where="true"):
    """Run the SQL definition `name` and return a pandas DataFrame."""
    return run_sql(DEFINITIONS.statement(name), source_dir, where).to_pandas()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and floating-point noise."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual.column_names]
    frames = [
        table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
        for table in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*frames, rtol=1e-11, atol=1e-11)


def collect_sorted_tuples(df, *columns):
    """Collect `df`, or only the given columns, as sorted tuples with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df):
    """Return the physical plan as text. After an action on `df`, this is the plan that was executed."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the plan of every query run in the block, including writes."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    prior_executions, plans = list_executions(), []
    last_prior_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_prior_id
    ):
        plans.append(execution.physicalPlanDescription())


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def count_table_scans(table, plans):
    """Count scans of a stored table. Adaptive plans repeat scans, so deduplicate by output columns within each plan."""
    scan_pattern = (
        rf"Scan parquet *\nOutput[^:]*: (.*)\n(?:.+\n)*?Location: .*/{table}/"
    )
    return sum(len(set(re.findall(scan_pattern, plan))) for plan in plans)


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
