import itertools
import re
from datetime import datetime

from pyspark.sql import functions as F

from coursemart.functions import text
from coursemart.functions.numbers import percentage, round_half_up
from coursemart.functions.times import as_utc, course_week_label, course_week_number
from coursemart.session import create_small_df


def evaluate_expression(spark, expression, values, sql_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {sql_type}")
    return dict(
        df.select(
            "value", F.expr(expression) if isinstance(expression, str) else expression
        ).collect()
    )


def test_as_int_accepts_only_digits_with_optional_sign_and_whitespace(spark):
    # Synthetic input: every string of up to three characters from an alphabet of parsing edge cases.
    alphabet = "07+- \t\x0b\x00\x1f\x7f.e? ٧"
    values = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    expected = {
        value: int(value) if re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII) else None
        for value in values
    }
    assert evaluate_expression(spark, text.as_int("value"), values) == expected


def test_out_of_range_integers_parse_to_null(spark):
    values = [str(2**31 - 1), str(2**31), str(-(2**63)), str(2**63), None]
    assert list(evaluate_expression(spark, text.as_int("value"), values).values()) == [
        2**31 - 1,
        None,
        None,
        None,
        None,
    ]
    assert list(
        evaluate_expression(spark, text.as_bigint("value"), values).values()
    ) == [2**31 - 1, 2**31, -(2**63), None, None]


def test_as_decimal_accepts_only_finite_well_formed_values(spark):
    valid_cases = {"71.5": 71.5, " -.5 ": -0.5, "5.": 5.0, "+1e2": 100.0}
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "inf", "71,5", "7d", "0x1p3", "1e999", ".", "", "?", None]
    )
    assert (
        evaluate_expression(
            spark, text.as_decimal("value"), [*valid_cases, *invalid_cases]
        )
        == valid_cases | invalid_cases
    )


def test_is_missing_matches_superset_of_is_marked_missing(spark):
    values = [None, "", " ? ", "?", "\t?", "0"]
    assert (
        list(evaluate_expression(spark, text.is_missing("value"), values).values())
        == [True] * 4 + [False] * 2
    )
    assert [
        value
        for value, is_marked in evaluate_expression(
            spark, text.is_marked_missing("value"), values
        ).items()
        if is_marked
    ] == ["?"]
    assert [
        value
        for value, is_malformed in evaluate_expression(
            spark, text.is_malformed_int("value"), values
        ).items()
        if is_malformed
    ] == ["\t?"]


def test_pack_columns_avoids_key_collisions(spark):
    keys = list(itertools.product([None, "", "a", "aa", ",", "þ", "ÿ"], repeat=2))
    df = create_small_df(spark, keys * 2, "first string, second string")
    assert df.selectExpr(
        text.pack_columns(["first", "second"])
    ).distinct().count() == len(keys)


def test_quoted_text_round_trips_through_sql(spark):
    special_text = "it's a \\ and a \\' and ${spark.master}"
    assert (
        spark.range(1).selectExpr(text.quoted(special_text)).first()[0] == special_text
    )


def test_day_offsets_map_to_course_weeks(spark):
    weeks = evaluate_expression(
        spark, course_week_number("value"), [-30, -1, 0, 6, 7, 13, None], "int"
    )
    assert list(weeks.values()) == [0, 0, 1, 1, 2, 2, None]
    labels = evaluate_expression(
        spark, course_week_label("value"), [0, 3, None], "bigint"
    )
    assert labels == {0: "Before course", 3: "Week 3", None: None}


def test_halves_round_away_from_zero(spark):
    rounded = evaluate_expression(
        spark,
        round_half_up("value", 2),
        [1.005, -1.005, 72.34499999999999, 1.0049],
        "double",
    )
    assert list(rounded.values()) == [1.01, -1.01, 72.35, 1.0]


def test_percentage_is_null_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, percentage(F.lit(1), F.col("value")), [0, 8], "bigint"
    ) == {0: None, 8: 12.5}


def test_as_utc_is_independent_of_session_time_zone(spark):
    assert evaluate_expression(
        spark, as_utc(F.timestamp_seconds("value")), [86_400], "bigint"
    ) == {86_400: datetime(1970, 1, 2)}
