from datetime import datetime

from pyspark.sql import functions as F

from coursemart.clean.tables import derive_clean
from coursemart.mart.build import build_mart
from coursemart.mart.jobs import mart_key_drift
from coursemart.mart.models import FACTS, MODELS, NATURAL_KEYS, STAR
from coursemart.mart.stable_keys import merge_enrollments
from coursemart.operators.staging import materialize
from tests.samples import NORTH_DEMOGRAPHICS, VALID_TABLES, extend_valid_tables
from tests.support import (
    run_sql_definition,
    create_source_df,
    get_physical_plan,
    create_raw_dfs,
    make_raw_record,
    collect_sorted_tuples,
)


def build(spark, warehouse, tables, names=STAR):
    return build_mart(warehouse, derive_clean(create_raw_dfs(spark, tables)), names)


def test_orphan_facts_are_retained_with_null_foreign_keys(spark, warehouse):
    sessions = ["ART,2024B,999,10,1,8", "ART,2024B,100,12,1,9"]
    mart = build(
        spark,
        warehouse,
        extend_valid_tables(student_vle=sessions, student_assessment=["9,100,1,0,7"]),
    )
    assert collect_sorted_tuples(mart["fact_activity"]) == [
        (1, None, 1, 1, 8),
        (2, 1, None, 1, 9),
        (3, 1, 1, -1, 2),
        (4, 1, 1, 0, 7),
        (5, 1, 2, 7, 5),
        (6, 3, 1, 6, 1),
    ]
    assert collect_sorted_tuples(mart["fact_assessment"])[0] == (
        1,
        None,
        None,
        1,
        0,
        7.0,
    )


def test_dimension_rebuild_cascades_to_persisted_facts(spark, warehouse):
    build(spark, warehouse, VALID_TABLES)
    assert set(build(spark, warehouse, VALID_TABLES, ["dim_course"])) == {"dim_course"}
    assert set(
        build(
            spark,
            warehouse,
            extend_valid_tables(vle=["1,ART,2024B,page,?,?"]),
            ["dim_site"],
        )
    ) == set(STAR)
    mart = warehouse.tables("mart")
    clicks = (
        mart["fact_activity"]
        .join(mart["dim_site"], "site_key")
        .groupBy("id_site")
        .agg(F.sum("total_clicks"))
    )
    assert collect_sorted_tuples(clicks) == [(10, 10), (11, 5)]


def test_skewed_student_key_triggers_skew_join_with_large_dimension(
    spark, with_skew_scaled_down
):
    course_exprs = ("'ART' AS code_module", "'2024B' AS code_presentation")
    tables = {
        "student_vle": spark.range(90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS id_student",
            *course_exprs,
            "id % 50 AS id_site",
            "hash(id) AS date",
            "id AS sum_click",
        ),
        "dim_site": spark.range(50).selectExpr(
            "id AS site_key", "id AS id_site", *course_exprs
        ),
        "dim_student_enrollment": spark.range(1000).selectExpr(
            "id AS student_enrollment_key", "id AS id_student", *course_exprs
        ),
    }
    fact_df = MODELS["fact_activity"].rows(
        {name: materialize(df) for name, df in tables.items()}
    )
    assert fact_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(fact_df)


def test_merge_enrollments_preserves_existing_surrogate_keys(spark, warehouse):
    def create_batch(day, *students):
        lines = [
            f"ART,2024B,{student},{NORTH_DEMOGRAPHICS.replace('60', str(day))},Pass"
            for student in students
        ]
        records = [
            make_raw_record("student_info", line, _ingested_at=datetime(2024, 1, day))
            for line in lines
        ]
        return create_source_df(spark, "student_info", records)

    columns = (
        "student_enrollment_key",
        "id_student",
        "studied_credits",
        "first_load",
        "last_load",
    )
    merge_enrollments(warehouse, create_batch(1, 20, 30, "x"), load_no=1)
    merged = collect_sorted_tuples(
        merge_enrollments(warehouse, create_batch(2, 30, "010", 10), load_no=2),
        *columns,
    )
    assert merged == [(1, 20, 1, 1, 1), (2, 30, 2, 1, 2), (3, 10, 2, 2, 2)]
    assert (
        collect_sorted_tuples(
            merge_enrollments(warehouse, create_batch(2, 30, 10), load_no=2), *columns
        )
        == merged
    )


def test_key_drift_matches_row_by_row_comparison(spark, source_dir):
    previous_mart = {
        name: run_sql_definition(name, source_dir, where="_ingested_at < '2024-01-01'")
        for name in STAR
    }
    expected = []
    for name, natural_key in NATURAL_KEYS.items():
        surrogate_key = MODELS[name].key
        previous_df, current_df = (
            df.set_index(surrogate_key)[list(natural_key)].convert_dtypes().astype(str)
            for df in (previous_mart[name], run_sql_definition(name, source_dir))
        )
        reassigned_keys = [
            key
            for key in previous_df.index
            if list(previous_df.loc[key]) != list(current_df.loc[key])
        ]
        affected_fact_count = sum(
            previous_mart[fact][surrogate_key].isin(reassigned_keys).sum()
            for fact in FACTS
            if surrogate_key in previous_mart[fact]
        )
        expected.append(
            (
                name,
                len(previous_df),
                len(current_df),
                len(reassigned_keys),
                affected_fact_count,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(mart_key_drift(spark, source_dir)) == sorted(expected)
