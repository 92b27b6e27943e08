"""Raw layer checks: validate the source data against its data contract.

All columns are still strings in this layer, so keys are compared as strings. Sources encode missing values
with a sentinel, so a null is itself a defect.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from coursemart.functions.text import (
    MISSING_VALUE_MARKER,
    any_null,
    any_of,
    as_bigint,
    as_decimal,
    as_int,
    is_malformed_int,
    is_missing,
    is_not_between,
    is_not_positive,
    is_placeholder,
    is_invalid_category,
    pack_columns,
)
from coursemart.operators.relations import find_orphan_keys
from coursemart.operators.spreading import repartition_by_key
from coursemart.quality.checks import (
    Check,
    CheckMeasurement,
    CheckContext,
    CheckSuite,
    accepted,
    forbid,
    has_parent,
    measure,
    not_null,
    unique,
)
from coursemart.quality.scoring import WARN
from coursemart.schemas import (
    COURSE_COLUMNS,
    DAILY_KEY,
    ENROLLMENT_COLUMNS,
    SOURCE_COLUMNS,
    SUBMISSION_COLUMNS,
)

# Row-level violation predicates for sessions, shared by the batch checks, streaming checks and quarantine.
SESSION_RULES = {
    "incomplete": any_null(SOURCE_COLUMNS["student_vle"]),
    "bad_clicks": is_not_positive(as_bigint("sum_click")),
    "bad_date": is_malformed_int("date"),
}
RAW_CLICK_TOTAL = f"sum(CAST({as_bigint('sum_click')} AS DECIMAL(20)))"
MAX_SESSIONS_PER_DAILY_KEY = 2

_REQUIRED_CATEGORIES = (
    "gender",
    "region",
    "age_band",
    "highest_education",
    "disability",
    "final_result",
)
_REGISTRATION_DAYS = ("date_registration", "date_unregistration")


def _count_courses_with_invalid_weights(scope: CheckContext) -> CheckMeasurement:
    def weights_sum_to_100(assessment_types: str) -> str:
        return f"round(sum({as_decimal('weight')}) FILTER (WHERE assessment_type IN ({assessment_types})), 9) <=> 100"

    coursework_valid = weights_sum_to_100("'TMA', 'CMA'")
    exams_valid = weights_sum_to_100("'Exam'")
    courses_df = scope.rows.groupBy(*COURSE_COLUMNS).agg(
        F.expr(f"({coursework_valid} AND {exams_valid}) AS adds_up")
    )
    return CheckMeasurement(scope.figure("count_if(NOT adds_up)", of=courses_df))


def _count_orphan_students(scope: CheckContext) -> CheckMeasurement:
    return CheckMeasurement(
        scope.figure(
            of=find_orphan_keys(
                scope.rows, ["id_student"], scope.tables["student_info"]
            )
        )
    )


def _check_sessions_per_daily_key(scope: CheckContext) -> CheckMeasurement:
    daily_keys_df = repartition_by_key(
        scope.rows.selectExpr(f"{pack_columns(DAILY_KEY)} AS daily_key"), ["daily_key"]
    ).distinct()
    sessions_per_key = f"try_divide({scope.total}, {scope.figure(of=daily_keys_df)})"
    return CheckMeasurement(
        f"if({sessions_per_key} > {MAX_SESSIONS_PER_DAILY_KEY}, 1, 0)",
        metric_value=sessions_per_key,
    )


def _count_inconsistent_withdrawals(scope: CheckContext) -> CheckMeasurement:
    # Pre-aggregate both sides and multiply the counts to avoid a many-to-many join on duplicate keys.
    unregistration_missing = is_missing("date_unregistration")
    result_counts_df = scope.rows.groupBy(*ENROLLMENT_COLUMNS).agg(
        F.expr("count_if(final_result = 'Withdrawn') AS withdrawn"),
        F.expr("count_if(final_result != 'Withdrawn') AS finished"),
    )
    registration_counts_df = (
        scope.tables["student_registration"]
        .groupBy(*ENROLLMENT_COLUMNS)
        .agg(
            F.expr(f"count_if({unregistration_missing}) AS undated"),
            F.expr(f"count_if(NOT {unregistration_missing}) AS dated"),
        )
    )
    joined_df = result_counts_df.join(
        registration_counts_df, list(ENROLLMENT_COLUMNS), "left"
    )
    mismatch_count_sql = (
        "withdrawn * coalesce(undated, 1) + finished * coalesce(dated, 0)"
    )
    return CheckMeasurement(
        scope.figure(f"coalesce(sum({mismatch_count_sql}), 0)", of=joined_df)
    )


COURSES = CheckSuite(
    "raw",
    "courses",
    (
        unique("unique_module_presentation", COURSE_COLUMNS),
        not_null("not_null_all_columns", SOURCE_COLUMNS["courses"]),
        forbid(
            "range_length_positive",
            "RANGE",
            is_not_positive(as_int("module_presentation_length")),
            "Progress through a course is measured against its length, which must be a positive number of days.",
        ),
    ),
)

ASSESSMENTS = CheckSuite(
    "raw",
    "assessments",
    (
        unique("unique_id_assessment", ["id_assessment"]),
        not_null(
            "not_null_structural",
            ["id_assessment", *COURSE_COLUMNS, "assessment_type", "weight"],
        ),
        has_parent("fk_to_courses", COURSE_COLUMNS, "courses"),
        forbid(
            "domain_assessment_type",
            "DOMAIN",
            f"{is_invalid_category('assessment_type')} IS NOT FALSE",
            "Weights and failure rates are worked out by type, so every assessment needs a listed one.",
        ),
        forbid(
            "range_weight_0_100",
            "RANGE",
            is_not_between(as_decimal("weight"), 0, 100),
            "Weights are percentages.",
        ),
        forbid(
            "format_date_numeric",
            "FORMAT",
            is_malformed_int("date"),
            "A due day is a whole number of days.",
        ),
        forbid(
            "missing_date_only_on_exams",
            "CONSISTENCY",
            f"{is_missing('date')} AND assessment_type != 'Exam'",
            "Exams may be scheduled later, but coursework without a due day can never be found late.",
        ),
        Check(
            "weight_sums_per_presentation",
            "CONSISTENCY",
            _count_courses_with_invalid_weights,
            "Counts the courses whose coursework, or whose exams, don't weigh 100 in all.",
            WARN,
        ),
        measure(
            "measure_missing_due_date",
            f"count_if({is_missing('date')})",
            "Assessments without a due day.",
        ),
    ),
)

VLE = CheckSuite(
    "raw",
    "vle",
    (
        unique("unique_id_site", ["id_site"]),
        not_null("not_null_structural", ["id_site", *COURSE_COLUMNS, "activity_type"]),
        has_parent("fk_to_courses", COURSE_COLUMNS, "courses"),
        accepted("activity_type", severity=WARN),
        forbid(
            "format_week_range_numeric",
            "FORMAT",
            any_of(map(is_malformed_int, ["week_from", "week_to"])),
            "A week of use that is given must be a whole number.",
        ),
        forbid(
            "consistency_week_from_le_week_to",
            "CONSISTENCY",
            f"{as_int('week_from')} > {as_int('week_to')}",
            "The use of a resource can't end before it begins.",
        ),
        measure(
            "measure_no_week_range",
            f"count_if({is_missing('week_from')})",
            "Resources without a first week.",
        ),
    ),
)

STUDENT_INFO = CheckSuite(
    "raw",
    "student_info",
    (
        unique("unique_enrollment_grain", ENROLLMENT_COLUMNS),
        not_null(
            "not_null_structural", [*ENROLLMENT_COLUMNS, "gender", "final_result"]
        ),
        has_parent("fk_to_courses", COURSE_COLUMNS, "courses"),
        *map(
            accepted,
            ["gender", "final_result", "disability", "age_band", "highest_education"],
        ),
        accepted(
            "imd_band",
            "domain_imd_band_format",
            also=[MISSING_VALUE_MARKER],
            severity=WARN,
        ),
        forbid(
            "range_attempts_credits",
            "RANGE",
            f"({as_int('num_of_prev_attempts')} >= 0) IS NOT TRUE OR {is_not_positive(as_int('studied_credits'))}",
            "Earlier attempts count from 0, and an enrolled student takes at least one credit.",
        ),
        forbid(
            "sentinel_in_required_categoricals",
            "DOMAIN",
            any_of(map(is_placeholder, _REQUIRED_CATEGORIES)),
            "A placeholder in a required category is a missing value that a test for null can't see.",
        ),
        measure(
            "measure_missing_imd_band",
            f"count_if({is_missing('imd_band')})",
            "Enrollments without a band.",
        ),
        measure(
            "measure_distinct_students",
            "count(DISTINCT id_student)",
            "People behind the enrollments.",
        ),
    ),
)

STUDENT_REGISTRATION = CheckSuite(
    "raw",
    "student_registration",
    (
        unique("unique_enrollment_grain", ENROLLMENT_COLUMNS),
        not_null("not_null_keys", ENROLLMENT_COLUMNS),
        has_parent("fk_to_student_info", ENROLLMENT_COLUMNS, "student_info"),
        forbid(
            "format_dates_numeric",
            "FORMAT",
            any_of(map(is_malformed_int, _REGISTRATION_DAYS)),
            "A day of joining or leaving that is given must be a whole number.",
        ),
        forbid(
            "consistency_unreg_after_reg",
            "CONSISTENCY",
            f"{as_int('date_unregistration')} < {as_int('date_registration')}",
            "Nobody can leave a course before joining it.",
        ),
        forbid(
            "completeness_date_registration",
            "NOT_NULL",
            is_missing("date_registration"),
            "A few registration days are always unknown; more point to a broken export.",
            threshold=0.005,
        ),
        forbid(
            "completeness_both_dates_missing",
            "NOT_NULL",
            " AND ".join(map(is_missing, _REGISTRATION_DAYS)),
            "An enrollment with neither day can't be placed in time.",
            threshold=0.001,
        ),
        measure(
            "measure_never_unregistered",
            f"count_if({is_missing('date_unregistration')})",
            "Enrollments without a day of leaving.",
        ),
    ),
)

STUDENT_ASSESSMENT = CheckSuite(
    "raw",
    "student_assessment",
    (
        unique("unique_submission_grain", SUBMISSION_COLUMNS),
        not_null("not_null_structural", [*SUBMISSION_COLUMNS, "date_submitted"]),
        has_parent("fk_to_assessments", ["id_assessment"], "assessments"),
        Check(
            "fk_to_student",
            "REFERENTIAL",
            _count_orphan_students,
            "Counts the students who submit but never enrolled.",
        ),
        forbid(
            "domain_is_banked",
            "DOMAIN",
            "is_banked NOT IN ('0', '1')",
            "A score is carried over or it isn't.",
        ),
        forbid(
            "format_range_score",
            "FORMAT",
            f"NOT {is_missing('score')} AND {is_not_between(as_decimal('score'), 0, 100)}",
            "A score that is given must be a number from 0 to 100.",
        ),
        measure(
            "measure_missing_score",
            f"count_if({is_missing('score')})",
            "Submissions that have no mark.",
        ),
        measure(
            "measure_banked_scores",
            "count_if(is_banked = '1')",
            "Scores carried over from an earlier attempt.",
        ),
    ),
)

STUDENT_VLE = CheckSuite(
    "raw",
    "student_vle",
    (
        forbid(
            "aggregation_key_complete",
            "NOT_NULL",
            SESSION_RULES["incomplete"],
            "A session needs all its fields to be added to the right student, resource and day.",
        ),
        forbid(
            "range_sum_click_positive",
            "RANGE",
            SESSION_RULES["bad_clicks"],
            "A session has at least one click.",
        ),
        forbid(
            "format_date_numeric",
            "FORMAT",
            SESSION_RULES["bad_date"],
            "A session's day is a whole number.",
        ),
        has_parent("fk_to_vle", ["id_site"], "vle"),
        has_parent("fk_to_student_info", ENROLLMENT_COLUMNS, "student_info"),
        Check(
            "fanout_ratio_stable",
            "RANGE",
            _check_sessions_per_daily_key,
            "Many sessions per student, resource and day suggest that a file was delivered twice.",
            WARN,
        ),
        measure(
            "reconciliation_total_clicks",
            RAW_CLICK_TOTAL,
            "The clicks that every later layer must still hold.",
            check_type="RECONCILIATION",
        ),
    ),
)

CROSS_TABLE = CheckSuite(
    "raw",
    "cross_table",
    (
        Check(
            "withdrawal_flag_agrees_with_date",
            "CONSISTENCY",
            _count_inconsistent_withdrawals,
            "A student is recorded as withdrawn exactly if the registration has a day of leaving.",
            WARN,
        ),
        has_parent(
            "enrollment_keys_match_registration",
            ENROLLMENT_COLUMNS,
            "student_registration",
        ),
    ),
    subject=lambda raw_tables: raw_tables["student_info"],
)

ALL = (
    COURSES,
    ASSESSMENTS,
    VLE,
    STUDENT_INFO,
    STUDENT_REGISTRATION,
    STUDENT_ASSESSMENT,
    STUDENT_VLE,
    CROSS_TABLE,
)
