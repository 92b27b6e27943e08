"""Two linear models on the star schema: one predicts withdrawal risk, the other mean score from engagement.

Both hold out every fifth student for evaluation. The split is by student rather than by enrollment, which
prevents leakage from the same student's other courses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.analytics.assessment import IS_NOT_BANKED
from coursemart.analytics.engagement import engagement_performance
from coursemart.functions.numbers import try_cast_total, exact_sum, zero_if_null
from coursemart.functions.text import quoted
from coursemart.mart.models import enrollment_join_keys
from coursemart.operators.counting import count_distinct_integers
from coursemart.operators.keys import with_dense_key
from coursemart.operators.relations import join_totals
from coursemart.operators.staging import materialize
from coursemart.schemas import ACCEPTED_VALUES, DEMOGRAPHIC_COLUMNS, ENROLLMENT_KEY
from coursemart.session import create_small_df
from coursemart.sources.exports import Tables

OBSERVATION_WINDOW_DAYS = 28
# Round the weights to remove floating-point noise from summation order, so predictions are reproducible.
_WEIGHT_DIGITS = 7

_HOLDOUT_EXPR = "id_student % 5 = 0 AS held_out"
_BASELINE_COLUMNS = ("code_module", *DEMOGRAPHIC_COLUMNS, "date_registration")


def _impute_and_clamp(
    expr: str, lower_bound: int, upper_bound: int, typical: int
) -> str:
    return f"least(greatest(coalesce({expr}, {typical}), {lower_bound}), {upper_bound})"


def _ordinal_encode(column: str) -> str:
    """Build SQL for an ordered category's 1-based position, using the midpoint for null or unknown values."""
    categories = ACCEPTED_VALUES[column]
    position_expr = (
        f"array_position(array({', '.join(map(quoted, categories))}), {column})"
    )
    return f"coalesce(nullif({position_expr}, 0), {(len(categories) + 1) / 2})"


_BACKGROUND_FEATURES = (
    *map(
        _ordinal_encode,
        ["highest_education", "imd_band", "age_band", "gender", "disability"],
    ),
    _impute_and_clamp("num_of_prev_attempts", 0, 6, typical=0),
    _impute_and_clamp("studied_credits", 0, 360, typical=60),
    _impute_and_clamp("date_registration", -365, OBSERVATION_WINDOW_DAYS, typical=-60),
)


@dataclass(frozen=True)
class Predictions:
    """Per-enrollment predictions and the model's evaluation metrics on the holdout set."""

    rows: DataFrame
    quality: dict[str, float | None]


def predict_withdrawal_risk(mart: Tables) -> Predictions:
    """Predict withdrawal probability for students still enrolled after four weeks, using only data known by then."""
    enrollments = materialize(_build_early_features(mart))
    features = (
        "log1p(greatest(early_clicks, 0))",
        "log1p(greatest(recent_clicks, 0))",
        "sqrt(active_days)",
        _impute_and_clamp("last_active_day", -1, OBSERVATION_WINDOW_DAYS, typical=-1),
        "least(submissions, 3)",
        _impute_and_clamp("mean_score", 0, 100, typical=70),
    )
    enrollments = _fit_and_score(
        LogisticRegression(regParam=0.02, maxIter=50, tol=1e-5),
        enrollments,
        "withdrew",
        features,
    )
    # If all training rows have the same label, the log-odds are infinite and the risk is 0 or 1.
    predictions = enrollments.select(
        ENROLLMENT_KEY,
        "withdrew",
        "held_out",
        "early_clicks",
        (1 / (1 + F.exp(-F.col("linear")))).alias("risk"),
    )
    holdout_df = predictions.filter("held_out").selectExpr(
        "risk", "double(withdrew) AS label"
    )
    metrics_df = holdout_df.selectExpr(
        "count(*) AS held_out_rows",
        "avg(label) AS withdrawn_share",
        "avg(risk) AS mean_risk",
    )
    metrics = metrics_df.first().asDict()
    has_both_labels = metrics["withdrawn_share"] not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return Predictions(
        predictions,
        {
            **metrics,
            "roc_auc": evaluator.evaluate(holdout_df) if has_both_labels else None,
        },
    )


def predict_mean_scores(mart: Tables) -> Predictions:
    """Predict the mean score from activity and background features for each enrollment with scored submissions."""
    performance = engagement_performance(mart).filter("avg_score_simple IS NOT NULL")
    enrollments = materialize(
        performance.selectExpr(
            ENROLLMENT_KEY,
            "total_clicks",
            "active_days",
            "avg_score_simple",
            _HOLDOUT_EXPR,
        ).join(
            mart["dim_student_enrollment"].select(ENROLLMENT_KEY, *_BASELINE_COLUMNS),
            ENROLLMENT_KEY,
        )
    )
    features = ("active_days", "sqrt(active_days)", "log1p(greatest(total_clicks, 0))")
    enrollments = _fit_and_score(
        LinearRegression(regParam=0.1), enrollments, "avg_score_simple", features
    )
    predictions = enrollments.select(
        ENROLLMENT_KEY,
        "active_days",
        "avg_score_simple",
        "held_out",
        F.col("linear").alias("expected_score"),
    )
    metrics_df = predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "sqrt(avg(pow(expected_score - avg_score_simple, 2))) AS rmse",
        "stddev_pop(avg_score_simple) AS score_stddev",
    )
    return Predictions(predictions, metrics_df.first().asDict())


def _build_early_features(mart: Tables) -> DataFrame:
    """Aggregate activity and scores within the observation window for students still enrolled when it ends."""
    join_keys = enrollment_join_keys(mart["fact_activity"])
    activity_stats = count_distinct_integers(
        mart["fact_activity"].filter(F.col("activity_date") < OBSERVATION_WINDOW_DAYS),
        join_keys,
        "activity_date",
        "active_days",
        early_clicks=(exact_sum("total_clicks"), F.sum),
        recent_clicks=(
            exact_sum(
                f"if(activity_date >= {OBSERVATION_WINDOW_DAYS // 2}, total_clicks, 0)"
            ),
            F.sum,
        ),
        last_active_day=(F.max("activity_date"), F.max),
    )
    score_stats = (
        mart["fact_assessment"]
        .filter(f"date_submitted < {OBSERVATION_WINDOW_DAYS} AND {IS_NOT_BANKED}")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("submissions"),
            F.round(F.avg("score"), 6).alias("mean_score"),
        )
    )
    active_enrollments = (
        mart["dim_student_enrollment"]
        .filter(
            f"id_student IS NOT NULL AND (date_unregistration < {OBSERVATION_WINDOW_DAYS}) IS NOT TRUE"
        )
        .selectExpr("*", "final_result <=> 'Withdrawn' AS withdrew", _HOLDOUT_EXPR)
        .drop("final_result", "date_unregistration")
    )
    count_columns = ["early_clicks", "recent_clicks", "active_days", "submissions"]
    return join_totals(
        active_enrollments, join_keys, activity_stats, score_stats
    ).withColumns({name: try_cast_total(zero_if_null(name)) for name in count_columns})


def _fit_and_score(
    estimator: Estimator,
    df: DataFrame,
    label_column: str,
    model_features: tuple[str, ...],
) -> DataFrame:
    """Fit on the training split and add the linear predictor to all rows as `linear` (0 if the split is empty).

    Each module seen in training gets its own coefficient; unseen modules contribute 0.
    """
    df = df.withColumn("module", F.struct("code_module"))
    train_df = df.filter("NOT held_out")
    modules = materialize(
        with_dense_key(train_df.select("module").distinct(), "module_no", ["module"])
    )
    if modules.isEmpty():
        return df.withColumn("linear", F.lit(0.0))
    features = [
        f"double({feature})" for feature in (*model_features, *_BACKGROUND_FEATURES)
    ]
    one_hot = (
        OneHotEncoder(inputCol="module_no", outputCol="in_module", dropLast=False)
        .fit(modules)
        .transform(modules)
    )
    train_df = train_df.join(one_hot, "module").select(
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("numbers"),
        "in_module",
        F.col(label_column).cast("double").alias("label"),
    )
    model = estimator.fit(
        VectorAssembler(
            inputCols=["numbers", "in_module"], outputCol="features"
        ).transform(train_df)
    )

    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    module_effects = create_small_df(
        df.sparkSession,
        enumerate(weights[len(features) :]),
        "module_no long, effect double",
    )
    weighted_sum_expr = " + ".join(
        f"{weight}D * {feature}" for weight, feature in zip(weights, features)
    )
    linear_predictor = (
        F.expr(weighted_sum_expr)
        + zero_if_null("effect")
        + round(model.intercept, _WEIGHT_DIGITS)
    )
    return df.join(
        materialize(modules.join(module_effects, "module_no")), "module", "left"
    ).withColumn("linear", linear_predictor)
