from coursemart.clean.tables import derive_clean
from tests.samples import NORTH_DEMOGRAPHICS
from tests.support import create_raw_dfs, collect_sorted_tuples


def build_clean_table(spark, name, **tables):
    return derive_clean(create_raw_dfs(spark, tables))[name]


def test_presentation_codes_split_into_year_and_season(spark):
    courses = build_clean_table(
        spark, "courses", courses=["A,2024J,200", "B,24,?", "C,NULL, 30 ", "D,20x4bx,0"]
    )
    assert collect_sorted_tuples(
        courses,
        "code_module",
        "module_presentation_length",
        "presentation_year",
        "presentation_season",
    ) == [
        ("A", 200, 2024, "J"),
        ("B", None, 24, ""),
        ("C", 30, None, None),
        ("D", 0, None, "b"),
    ]


def test_weight_sum_allows_tolerance_and_missing_due_date_flag_requires_sentinel(spark):
    lines = [
        "A,1,1,TMA,?,50",
        "A,1,2,TMA,5,50.01",
        "A,1,3,CMA,abc,90",
        "A,1,4,Exam, ?,?",
        "NULL,1,5,TMA,NULL,1",
    ]
    assessments = build_clean_table(spark, "assessments", assessments=lines)
    assert collect_sorted_tuples(
        assessments,
        "id_assessment",
        "due_day_offset",
        "has_missing_due_date",
        "has_invalid_weight_sum",
    ) == [
        (1, None, True, False),
        (2, 5, False, False),
        (3, None, False, True),
        (4, None, False, False),
        (5, None, False, False),
    ]


def test_unregistration_overrides_final_result(spark):
    results = ["Pass", "Withdrawn", "Withdrawn", "pass", "NULL", "not KNOWN"]
    unregistration_days = ["12", "?", "12", "?", "soon"]
    enrollments = build_clean_table(
        spark,
        "student_info",
        student_info=[
            f"A,1,{student},{NORTH_DEMOGRAPHICS},{result}"
            for student, result in enumerate(results)
        ],
        student_registration=[
            f"A,1,{student},-5,{day}" for student, day in enumerate(unregistration_days)
        ],
    )
    assert collect_sorted_tuples(
        enrollments, "id_student", "final_result", "had_withdrawal_corrected"
    ) == [
        (0, "Withdrawn", True),
        (1, "Withdrawn", True),
        (2, "Withdrawn", False),
        (3, "Pass", False),
        (4, "Withdrawn", False),
        (5, "Not Known", False),
    ]


def test_categories_are_standardised(spark):
    lines = [
        f"A,1,{student},m,x,x,{band},x,0,60,y,Pass"
        for student, band in enumerate(["10-20", "?", " ?", "NULL"])
    ]
    enrollments = build_clean_table(spark, "student_info", student_info=lines)
    assert collect_sorted_tuples(
        enrollments,
        "id_student",
        "gender",
        "disability",
        "imd_band",
        "has_missing_imd_band",
    ) == [
        (0, "M", "Y", "10-20%", False),
        (1, "M", "Y", None, True),
        (2, "M", "Y", " ?", False),
        (3, "M", "Y", None, False),
    ]


def test_submission_is_late_only_after_known_due_date(spark):
    submissions = build_clean_table(
        spark,
        "student_assessment",
        assessments=["A,1,1,TMA,10,100", "A,1,2,Exam,?,100"],
        student_assessment=[
            "1,1,11,0,50",
            "01,2,10,0,?",
            "2,3,99,0,50",
            "9,4,99,0,50",
            "1,5,?,0,50",
        ],
    )
    assert collect_sorted_tuples(
        submissions.filter("is_late_submission"), "id_student"
    ) == [(1,)]
    assert submissions.filter("NOT is_late_submission").count() == 4


def test_sessions_are_aggregated_by_key_after_casting(spark):
    lines = [
        "A,1,7,1,3,2",
        "A,1,007,1,03,2",
        "A,1,7,1,3,?",
        "A,1,7,1,4,?",
        "A,1,x,1,4,5",
        "A,1,NULL,1,4,-1",
    ]
    daily_clicks = build_clean_table(spark, "student_vle", student_vle=lines)
    assert collect_sorted_tuples(
        daily_clicks, "id_student", "date", "sum_click", "had_multiple_records"
    ) == [
        (None, 4, 4, True),
        (7, 3, 4, True),
        (7, 4, None, False),
    ]


def test_integer_overflow_returns_null(spark):
    daily_clicks = build_clean_table(
        spark, "student_vle", student_vle=[f"A,1,7,1,3,{2**63 - 1}"] * 2
    )
    assert collect_sorted_tuples(daily_clicks, "sum_click") == [(None,)]
    registrations = build_clean_table(
        spark,
        "student_registration",
        student_registration=["A,1,7,-2000000000,2000000000"],
    )
    assert collect_sorted_tuples(registrations, "enrollment_duration_days") == [(None,)]
