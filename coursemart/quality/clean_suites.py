"""Clean layer check suites, which verify that casting and aggregation preserved the data.

Missing values are represented as nulls in this layer, so flags and totals are compared with the underlying data.
Violations within a threshold were already reported for the raw layer and pass without a second warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursemart.operators.relations import find_orphan_keys, count_rows_per_key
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
    required,
    flag_matches,
    unique,
)
from coursemart.quality.raw_suites import RAW_CLICK_TOTAL
from coursemart.quality.scoring import WARN
from coursemart.schemas import (
    COURSE_COLUMNS,
    DAILY_KEY,
    DATASETS,
    ENROLLMENT_COLUMNS,
    SUBMISSION_COLUMNS,
)
from coursemart.sources.exports import Tables

CLEAN_CLICK_TOTAL = "sum(CAST(sum_click AS DECIMAL(20)))"
# Earliest and latest observed registration days, relative to the course start.
PLAUSIBLE_REGISTRATION_DAYS = (-322, 167)


def _clean_suite(dataset: str, *checks: Check, **options) -> CheckSuite:
    return CheckSuite("clean", dataset, checks, tolerant=True, **options)


def _range_warning(column: str, condition: str, details: str) -> Check:
    return forbid(
        f"range_{column}", "RANGE", condition, details, severity=WARN, threshold=0.01
    )


def _count_unenrolled_submissions(scope: CheckContext) -> CheckMeasurement:
    assessment_courses_df = scope.tables["assessments"].select(
        "id_assessment", *COURSE_COLUMNS
    )
    submissions_df = scope.rows.join(assessment_courses_df, "id_assessment")
    return CheckMeasurement(
        scope.rows_behind(
            find_orphan_keys(
                submissions_df, ENROLLMENT_COLUMNS, scope.tables["student_info"]
            )
        )
    )


def _reconciliation_measurement(
    pass_condition: str, raw_metric: str
) -> CheckMeasurement:
    return CheckMeasurement(
        f"if({pass_condition}, 0, 1)", metric_value=raw_metric, total_count="1"
    )


def _reconcile_row_count(dataset: str, operator: str = "=") -> Check:
    def build_measurement(scope: CheckContext) -> CheckMeasurement:
        raw_count = scope.figure(of=scope.layers["raw"][dataset])
        return _reconciliation_measurement(
            f"{scope.figure()} {operator} {raw_count}", raw_count
        )

    return Check(
        "reconcile_row_count_vs_raw",
        "RECONCILIATION",
        build_measurement,
        f"Expected: clean rows {operator} raw rows.",
    )


def _reconcile_click_total(scope: CheckContext) -> CheckMeasurement:
    raw_clicks = scope.figure(RAW_CLICK_TOTAL, of=scope.layers["raw"]["student_vle"])
    return _reconciliation_measurement(
        f"{scope.figure(CLEAN_CLICK_TOTAL)} = {raw_clicks}", raw_clicks
    )


def _count_result_registration_pairs(clean: Tables) -> DataFrame:
    """Count result-registration `pairs` per enrollment, pre-aggregating both sides to avoid join fan-out."""
    result_counts_df = count_rows_per_key(
        clean["student_info"], [*ENROLLMENT_COLUMNS, "final_result"]
    ).alias("results")
    registration_counts_df = count_rows_per_key(
        clean["student_registration"], [*ENROLLMENT_COLUMNS, "completed_course"]
    ).alias("stays")
    return result_counts_df.join(
        registration_counts_df, list(ENROLLMENT_COLUMNS)
    ).selectExpr(
        "(final_result = 'Withdrawn') = completed_course AS at_odds",
        "results.row_count * stays.row_count AS pairs",
    )


COURSES = _clean_suite(
    "courses",
    unique("unique_module_presentation", COURSE_COLUMNS),
    *map(required, [*COURSE_COLUMNS, "module_presentation_length"]),
    forbid(
        "range_module_presentation_length",
        "RANGE",
        "module_presentation_length <= 0",
        "A course lasts at least a day.",
    ),
)

ASSESSMENTS = _clean_suite(
    "assessments",
    unique("unique_id_assessment", ["id_assessment"]),
    *map(required, ["id_assessment", "assessment_type", "weight"]),
    accepted("assessment_type"),
    _range_warning(
        "weight", "weight NOT BETWEEN 0 AND 100", "Weights are percentages."
    ),
    flag_matches("has_missing_due_date", "due_day_offset IS NULL"),
    has_parent("referential_to_courses", COURSE_COLUMNS, "courses"),
    measure(
        "measure_missing_due_date",
        "count_if(has_missing_due_date)",
        "Assessments marked as having no due day.",
    ),
)

VLE = _clean_suite(
    "vle",
    unique("unique_id_site", ["id_site"]),
    *map(required, ["id_site", "activity_type"]),
    flag_matches("has_missing_week_boundaries", "week_from IS NULL OR week_to IS NULL"),
    has_parent("referential_to_courses", COURSE_COLUMNS, "courses"),
    measure(
        "measure_no_week_range",
        "count_if(has_missing_week_boundaries)",
        "Resources with unknown weeks of use.",
    ),
)

STUDENT_INFO = _clean_suite(
    "student_info",
    unique("unique_student_enrollment", ENROLLMENT_COLUMNS),
    *map(required, ["id_student", "final_result"]),
    accepted("final_result"),
    flag_matches("has_missing_imd_band", "imd_band IS NULL"),
    _range_warning(
        "num_of_prev_attempts",
        "num_of_prev_attempts < 0",
        "Earlier attempts count from 0.",
    ),
    _range_warning(
        "studied_credits",
        "studied_credits <= 0",
        "An enrolled student takes at least one credit.",
    ),
    has_parent("referential_to_courses", COURSE_COLUMNS, "courses"),
    measure(
        "measure_missing_imd_band",
        "count_if(has_missing_imd_band)",
        "Enrollments marked as having no band.",
    ),
    measure(
        "measure_distinct_students",
        "count(DISTINCT id_student)",
        "People behind the enrollments.",
    ),
)

STUDENT_REGISTRATION = _clean_suite(
    "student_registration",
    unique("unique_student_enrollment", ENROLLMENT_COLUMNS),
    required("id_student"),
    required("date_registration", threshold=0.005),
    flag_matches("completed_course", "date_unregistration IS NULL"),
    _range_warning(
        "date_registration",
        "date_registration NOT BETWEEN {} AND {}".format(*PLAUSIBLE_REGISTRATION_DAYS),
        "Students have not been seen to register this early or this late.",
    ),
    _range_warning(
        "date_unregistration",
        "date_unregistration < date_registration",
        "Nobody leaves before joining.",
    ),
    has_parent("referential_to_student_info", ENROLLMENT_COLUMNS, "student_info"),
    measure(
        "measure_completed_course",
        "count_if(completed_course)",
        "Enrollments that lasted to the end.",
    ),
)

STUDENT_ASSESSMENT = _clean_suite(
    "student_assessment",
    unique("unique_submission", SUBMISSION_COLUMNS),
    *map(required, SUBMISSION_COLUMNS),
    _range_warning("score", "score NOT BETWEEN 0 AND 100", "Scores run from 0 to 100."),
    has_parent("referential_to_assessments", ["id_assessment"], "assessments"),
    Check(
        "referential_to_student_info",
        "REFERENTIAL",
        _count_unenrolled_submissions,
        "Whoever submits must be enrolled in the course that sets the assessment.",
    ),
    measure(
        "measure_missing_score",
        "count_if(score IS NULL)",
        "Submissions that have no mark.",
    ),
    measure(
        "measure_banked_scores",
        "count_if(is_banked = 1)",
        "Scores carried over from an earlier attempt.",
    ),
)

STUDENT_VLE = _clean_suite(
    "student_vle",
    unique("unique_student_site_date", DAILY_KEY, lambda scope: scope.rows.count()),
    not_null("not_null_pk_components", DAILY_KEY),
    required("sum_click"),
    forbid(
        "range_sum_click",
        "RANGE",
        "sum_click < 0",
        "The clicks of a day can't be negative.",
    ),
    has_parent("referential_to_vle", ["id_site"], "vle"),
    has_parent("referential_to_student_info", ENROLLMENT_COLUMNS, "student_info"),
    measure(
        "measure_multiple_records",
        "count_if(had_multiple_records)",
        "Days that add up several sessions.",
    ),
)

RECONCILIATION = (
    *(
        _clean_suite(dataset, _reconcile_row_count(dataset))
        for dataset in DATASETS
        if dataset != "student_vle"
    ),
    _clean_suite(
        "student_vle",
        _reconcile_row_count("student_vle", "<"),
        Check(
            "reconciliation_total_clicks",
            "RECONCILIATION",
            _reconcile_click_total,
            "This table is meant to shrink, so only its click total can tell adding up from losing rows.",
        ),
    ),
    _clean_suite(
        "cross_table",
        Check(
            "withdrawal_flag_agrees_with_date",
            "CONSISTENCY",
            lambda scope: CheckMeasurement(
                scope.figure("coalesce(sum(pairs) FILTER (WHERE at_odds), 0)")
            ),
            "A student either withdrew or stayed to the end.",
            WARN,
        ),
        subject=_count_result_registration_pairs,
        total="coalesce(sum(pairs), 0)",
    ),
)

ALL_SUITES = (
    COURSES,
    ASSESSMENTS,
    VLE,
    STUDENT_INFO,
    STUDENT_REGISTRATION,
    STUDENT_ASSESSMENT,
    STUDENT_VLE,
    *RECONCILIATION,
)
