import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemart.analytics import jobs, predictions, shapes
from coursemart.mart.build import derive_mart
from coursemart.mart.models import STAR
from coursemart.operators.staging import materialize
from coursemart.schemas import ENROLLMENT_KEY
from coursemart.sources.exports import read_raw_tables
from tests.samples import NORTH_DEMOGRAPHICS, EDGE_CASE_TABLES, VALID_TABLES
from tests.support import run_sql_definition, create_raw_dfs, collect_sorted_tuples


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    """Return a star schema with enough students for meaningful holdout metrics."""
    tables = derive_mart(
        spark, read_raw_tables(spark, str(data_dir / "sf0.1")), STAR, by_day=False
    )
    return {name: materialize(df) for name, df in tables.items()}


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_risk_model_meets_baseline_auc_without_label_or_temporal_leakage(mart):
    result = predictions.predict_withdrawal_risk(mart)
    holdout_df = result.rows.where("held_out").toPandas()
    assert len(holdout_df) >= 500
    assert (
        roc_auc(holdout_df.risk, holdout_df.withdrew)
        >= roc_auc(-holdout_df.early_clicks, holdout_df.withdrew) - 0.02
    )
    assert holdout_df.risk.mean() == pytest.approx(holdout_df.withdrew.mean(), abs=0.05)
    assert result.quality["roc_auc"] == pytest.approx(
        roc_auc(holdout_df.risk, holdout_df.withdrew), abs=0.002
    )

    perturbations = [
        (
            "dim_student_enrollment",
            "final_result",
            "if(id_student % 5 = 0, 'Withdrawn', final_result)",
        ),
        (
            "fact_activity",
            "total_clicks",
            "if(activity_date >= 28, 1000, total_clicks)",
        ),
        ("fact_assessment", "score", "if(date_submitted >= 28, 0, score)"),
    ]
    perturbed_tables = {
        name: mart[name].withColumn(column, F.expr(expression))
        for name, column, expression in perturbations
    }
    perturbed_result = predictions.predict_withdrawal_risk({**mart, **perturbed_tables})
    assert collect_sorted_tuples(
        perturbed_result.rows, ENROLLMENT_KEY, "risk"
    ) == collect_sorted_tuples(result.rows, ENROLLMENT_KEY, "risk")


def test_score_model_meets_linear_baseline_without_label_leakage(mart):
    result = predictions.predict_mean_scores(mart)
    predictions_df = result.rows.toPandas()
    train_df = predictions_df[~predictions_df.held_out]
    holdout_df = predictions_df[predictions_df.held_out]
    baseline_scores = np.polyval(
        np.polyfit(train_df.active_days, train_df.avg_score_simple, 1),
        holdout_df.active_days,
    )
    rmse = np.sqrt(
        np.mean((holdout_df.expected_score - holdout_df.avg_score_simple) ** 2)
    )
    baseline_rmse = np.sqrt(
        np.mean((baseline_scores - holdout_df.avg_score_simple) ** 2)
    )
    assert len(holdout_df) >= 500
    assert rmse <= 1.02 * baseline_rmse
    assert result.quality["rmse"] == pytest.approx(rmse)

    is_held_out = F.col(ENROLLMENT_KEY).isin(holdout_df[ENROLLMENT_KEY].tolist())
    perturbed_df = mart["fact_assessment"].withColumn(
        "score", F.col("score") / F.when(is_held_out, 2).otherwise(1)
    )
    perturbed_result = predictions.predict_mean_scores(
        {**mart, "fact_assessment": perturbed_df}
    )
    assert collect_sorted_tuples(
        perturbed_result.rows, ENROLLMENT_KEY, "expected_score"
    ) == collect_sorted_tuples(result.rows, ENROLLMENT_KEY, "expected_score")


@pytest.mark.parametrize(
    "tables",
    [
        EDGE_CASE_TABLES,
        VALID_TABLES,
        {**VALID_TABLES, "student_info": [f"ART,2024B,100,{NORTH_DEMOGRAPHICS},Pass"]},
    ],
    ids=["odd attributes", "one training row", "no training row"],
)
def test_every_student_gets_a_prediction(spark, tables):
    small_mart = derive_mart(spark, create_raw_dfs(spark, tables), STAR)
    risks = predictions.predict_withdrawal_risk(small_mart).rows.toPandas().risk
    scores = predictions.predict_mean_scores(small_mart).rows.toPandas().expected_score
    assert len(risks) and risks.between(0, 1).all()
    assert len(scores) and np.isfinite(scores).all()


def test_score_model_learns_rare_module_effect_at_high_cardinality(spark):
    enrollments = [
        (module, 100 * module + student)
        for module in range(60)
        for student in range(1, 10 if module else 5)
    ]
    tables = {
        "assessments": [f"M{module},2024B,{module},TMA,20,100" for module in range(60)],
        "student_info": [
            f"M{module},2024B,{student},{NORTH_DEMOGRAPHICS},Pass"
            for module, student in enrollments
        ],
        "student_assessment": [
            f"{module},{student},1,0,{50 if module else 95}"
            for module, student in enrollments
        ],
    }
    predictions_df = predictions.predict_mean_scores(
        derive_mart(spark, create_raw_dfs(spark, tables), STAR)
    ).rows.toPandas()
    np.testing.assert_allclose(
        predictions_df.expected_score, predictions_df.avg_score_simple, atol=2
    )


def test_risk_model_scores_all_students_still_enrolled_after_four_weeks(
    spark, source_dir
):
    actual = (
        jobs.withdrawal_risk_model(spark, source_dir)
        .toPandas()
        .set_index(ENROLLMENT_KEY)
        .sort_index()
    )
    students = (
        run_sql_definition("dim_student_enrollment", source_dir)
        .set_index(ENROLLMENT_KEY)
        .sort_index()
    )
    students = students[
        students.id_student.notna() & ~(students.date_unregistration < 28)
    ]
    early_clicks = (
        run_sql_definition("fact_activity", source_dir)
        .query("activity_date < 28")
        .groupby(ENROLLMENT_KEY)
        .total_clicks.sum()
    )
    assert list(actual.index) == list(students.index)
    assert list(actual.withdrew) == list(students.final_result == "Withdrawn")
    assert list(actual.held_out) == list(students.id_student % 5 == 0)
    assert list(actual.early_clicks) == list(
        early_clicks.reindex(students.index, fill_value=0)
    )


def test_holdout_rmse_is_persisted(spark, source_dir, warehouse):
    jobs.score_from_engagement_model(spark, source_dir, str(warehouse.root))
    assert (
        dict(
            collect_sorted_tuples(
                warehouse.tables("analytics")["expected_scores_quality"]
            )
        )["rmse"]
        > 0
    )


def test_clusters_converge_with_inertia_at_most_mean_period_baseline(spark, source_dir):
    fact_df = run_sql_definition("fact_activity", source_dir).dropna(
        subset=[ENROLLMENT_KEY, "activity_date"]
    )
    fact_df = fact_df[fact_df.total_clicks > 0].assign(
        period=lambda df: (df.activity_date // 28).clip(0, 9)
    )
    clicks = fact_df.pivot_table(
        "total_clicks", ENROLLMENT_KEY, "period", "sum", fill_value=0
    )
    click_shares = clicks.div(clicks.sum(axis=1), axis=0)
    actual = (
        jobs.activity_shape_clusters(spark, source_dir)
        .toPandas()
        .set_index(ENROLLMENT_KEY)
        .sort_index()
    )
    assert list(actual.index) == list(click_shares.index)
    assert list(actual.total_clicks) == list(clicks.sum(axis=1))

    centroids = click_shares.groupby(actual.cluster.to_numpy()).mean()
    assert list(centroids.index) == [0, 1, 2]
    distances = np.linalg.norm(
        click_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster) >= 0.98

    baseline_centroids = click_shares.groupby(
        np.digitize(click_shares @ click_shares.columns.to_numpy(), [3, 5])
    ).transform("mean")
    assert (actual.distance**2).sum() <= (
        (click_shares - baseline_centroids) ** 2
    ).to_numpy().sum()


def test_clusters_do_not_depend_on_partitioning(mart):
    repartitioned_marts = [
        {**mart, "fact_activity": mart["fact_activity"].repartition(num_partitions)}
        for num_partitions in (2, 7)
    ]
    cluster_dfs = [shapes.shape_clusters(tables) for tables in repartitioned_marts]
    assert collect_sorted_tuples(
        cluster_dfs[0], ENROLLMENT_KEY, "cluster"
    ) == collect_sorted_tuples(cluster_dfs[1], ENROLLMENT_KEY, "cluster")


@pytest.mark.parametrize(
    "sessions",
    [[], ["ART,2024B,100,10,3,10", "ART,2024B,101,10,-5,7", "ART,2024B,101,10,100,-4"]],
    ids=["no shapes", "equal shapes"],
)
def test_clustering_handles_fewer_distinct_shapes_than_clusters(spark, sessions):
    small_mart = derive_mart(
        spark, create_raw_dfs(spark, {**VALID_TABLES, "student_vle": sessions}), STAR
    )
    assert collect_sorted_tuples(shapes.shape_clusters(small_mart)) == (
        [(1, 10, 0, 0.0), (3, 7, 0, 0.0)] if sessions else []
    )
