import random
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coursemart.operators.counting import all_distinct_integers, count_distinct_integers
from coursemart.operators.figures import Figures
from coursemart.operators.keys import with_dense_key, with_lag
from coursemart.operators.relations import (
    skew_safe_sort,
    left_join_salting_nulls,
    get_latest_rows,
    find_orphan_keys,
    find_duplicate_keys,
    with_orphan_flag,
    with_rare_orphan_flag,
    join_totals,
)
from coursemart.operators.staging import materialize
from coursemart.session import run_concurrently, create_small_df
from coursemart.sources.files import Location
from tests.support import get_physical_plan, collect_sorted_tuples


def random_pairs(count, seed):
    rng = random.Random(seed)
    return [
        (rng.choice([None, "a", "B", "é"]), rng.choice([None, *range(-70, 70, 3)]))
        for _ in range(count)
    ]


def test_dense_keys_are_ordered_and_contiguous(spark, any_size):
    df = create_small_df(
        spark, random_pairs(500, seed=1), "label string, number int"
    ).repartition(5)
    keyed_df = with_dense_key(df, "key", ["label", "number"], start=10)
    assert collect_sorted_tuples(keyed_df) == [
        (key, *row) for key, row in enumerate(collect_sorted_tuples(df), start=10)
    ]


def test_dense_keys_handle_empty_input(spark, any_size):
    assert (
        with_dense_key(
            create_small_df(spark, [], "number int"), "key", ["number"]
        ).count()
        == 0
    )


def test_dense_keys_split_skewed_value_across_partitions(spark, as_if_large):
    df = spark.range(24_000, numPartitions=12).select(
        F.expr("if(id % 2 = 0, -1, id) AS number")
    )
    keyed_df = with_dense_key(df, "key", ["number"])
    assert tuple(
        keyed_df.selectExpr("min(key)", "max(key)", "count(DISTINCT key)").first()
    ) == (1, 24_000, 24_000)
    partition_counts_df = keyed_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 6_000


def test_dense_keys_are_correct_after_task_retries(spark, as_if_large):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() % 2
            ):
                raise OSError("made-up loss of an executor")

    df = spark.range(4000, numPartitions=4).selectExpr("id % 50 AS number")
    keyed_df = with_dense_key(
        df.mapInArrow(fail_first_attempt, df.schema), "key", ["number"]
    )
    assert collect_sorted_tuples(keyed_df) == [
        (key + 1, key // 80) for key in range(4000)
    ]


def test_lag_does_not_cross_groups(spark, any_size):
    values = [("a", 2, 20), ("a", 1, 10), (None, 1, 5), (None, 2, 6), ("b", 9, 1)]
    df = create_small_df(spark, values, "g string, t int, v int")
    assert collect_sorted_tuples(
        with_lag(df, "v", "before", ["g"], ["t"]), "g", "t", "before"
    ) == [
        (None, 1, None),
        (None, 2, 5),
        ("a", 1, None),
        ("a", 2, 10),
        ("b", 9, None),
    ]


def test_distinct_counts_match_python_sets(spark):
    pairs = [
        *random_pairs(400, seed=2),
        ("only null", None),
        ("far", 2**63 - 1),
        ("far", -(2**63)),
        ("far", 63),
    ]
    groups = defaultdict(set)
    for label, number in pairs:
        groups[label].update({number} - {None})
    df = create_small_df(spark, pairs, "label string, number bigint")
    counts_df = count_distinct_integers(
        df, ["label"], "number", "numbers", highest=(F.max("number"), F.max)
    )
    assert {row.label: (row.numbers, row.highest) for row in counts_df.collect()} == {
        label: (len(numbers), max(numbers, default=None))
        for label, numbers in groups.items()
    }


@pytest.mark.parametrize(
    ("numbers", "distinct"),
    [([], True), ([-1, 0, 63, 64], True), ([5, 69, 5], False), ([1, None], False)],
)
def test_all_distinct(spark, numbers, distinct):
    assert (
        all_distinct_integers(
            create_small_df(spark, [(n,) for n in numbers], "n bigint"), "n"
        )
        is distinct
    )


def test_duplicate_keys_include_nulls(spark):
    pairs = random_pairs(200, seed=3)
    duplicates_df = find_duplicate_keys(
        create_small_df(spark, pairs, "label string, number int"), ["label", "number"]
    )
    assert {row[:2]: row[2] for row in duplicates_df.collect()} == {
        key: n for key, n in Counter(pairs).items() if n > 1
    }


def test_null_keys_are_orphans_and_duplicate_parents_do_not_fan_out(spark, any_size):
    child_df = create_small_df(
        spark, [("a", 1), ("a", 2), ("a", 2), ("a", None)], "label string, number int"
    )
    parent_df = create_small_df(
        spark, [("a", 1), ("a", 1), ("a", None)], "label string, number int"
    )
    join_keys = ["label", "number"]
    assert collect_sorted_tuples(find_orphan_keys(child_df, join_keys, parent_df)) == [
        ("a", None, 1),
        ("a", 2, 2),
    ]
    for flagged_df in (
        add_flag(child_df, join_keys, parent_df, "orphan")
        for add_flag in (with_orphan_flag, with_rare_orphan_flag)
    ):
        assert collect_sorted_tuples(flagged_df) == [
            ("a", None, True),
            ("a", 1, False),
            ("a", 2, True),
            ("a", 2, True),
        ]


def test_join_totals_uses_skew_join_for_hot_key(spark, with_skew_scaled_down):
    df = materialize(
        spark.range(90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, nullif(id, 1)) AS k", "id"
        )
    )
    counts_df = df.groupBy("k").count()
    first_odd_df = (
        df.where("id % 2 = 1").groupBy("k").agg(F.min("id").alias("first_odd"))
    )
    joined_df = join_totals(df, ["k"], counts_df, first_odd_df)
    totals_by_id = {
        row["id"]: (row["count"], row["first_odd"])
        for row in joined_df.toArrow().to_pylist()
    }
    assert len(totals_by_id) == 90_000
    assert [totals_by_id[row_id] for row_id in (0, 1, 2, 5)] == [
        (30_000, 3),
        (None, None),
        (1, None),
        (1, 5),
    ]
    assert "skew=true" in get_physical_plan(joined_df)


def test_get_latest_rows_keeps_ties(spark, any_size):
    df = create_small_df(
        spark,
        [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", 0, "w")],
        "k string, t int, v string",
    )
    assert collect_sorted_tuples(get_latest_rows(df, ["k"], "t"), "v") == [
        ("w",),
        ("y",),
        ("z",),
    ]


def test_skew_safe_sort_splits_ties_across_partitions(spark, as_if_large):
    df = spark.range(24_000, numPartitions=12).select(
        F.expr("if(id % 2 = 0, 7, id) AS number")
    )
    sorted_pdf = (
        skew_safe_sort(df, "number")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted_pdf.number.is_monotonic_increasing
    assert sorted_pdf.task.value_counts().max() < 6_000


def test_aggregates_on_same_table_share_one_scan(spark):
    first_df = spark.range(10)
    second_df = spark.range(3)
    figures = Figures()
    metrics_df = figures.table(
        [
            {
                "name": "'first'",
                "value": f"{figures.of(first_df)} + {figures.of(first_df, 'max(id)')}",
            },
            {
                "name": "'both'",
                "value": f"{figures.of(first_df)} - {figures.of(second_df)}",
            },
        ]
    )
    assert get_physical_plan(metrics_df).count("Range (") == 2
    assert collect_sorted_tuples(metrics_df) == [("both", 7), ("first", 19)]


def test_small_file_with_many_rows_avoids_single_partition_and_broadcast(
    spark, as_if_large
):
    df = materialize(
        spark.range(400_000, numPartitions=1).selectExpr("id DIV 10000 AS number")
    )
    assert Location(spark, df.inputFiles()[0]).size() < 20_000
    partition_counts_df = (
        with_dense_key(df, "key", ["number"]).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 100_000
    assert "Broadcast" not in get_physical_plan(
        left_join_salting_nulls(spark.range(5).toDF("number"), df, ["number"])
    )


def test_left_join_salts_null_keys_across_partitions(spark, as_if_large):
    df = spark.range(8000).selectExpr("id", "if(id < 2, id, NULL) AS k")
    joined = left_join_salting_nulls(
        df,
        create_small_df(spark, [(1, "one"), (None, "none")], "k long, name string"),
        ["k"],
    )
    joined = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(joined) == 8000 and list(joined.name.dropna()) == ["one"]
    assert joined.task.value_counts().max() < 2000


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [2, 3]) == {
        2: 2,
        3: 3,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
