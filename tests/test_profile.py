from coursemart.raw.profile import count_categories, profile_columns, profile_keys
from tests.support import create_raw_dfs, collect_sorted_tuples

# Synthetic submissions with exact duplicates, corrections and every kind of missing value.
SUBMISSIONS = [
    "1,7,3,0,80",
    "1,7,3,0,80",
    "1,7,3,1,-2.5",
    "1,07,3,0, ? ",
    "2,NULL,3,0,NULL",
    "2,NULL,3,0,NULL",
]


def test_profile_columns_reports_string_and_numeric_stats(spark):
    raw = create_raw_dfs(spark, {"student_assessment": SUBMISSIONS})
    profile = {row[:2]: row[2:] for row in profile_columns(raw).collect()}
    assert len(profile) == 43
    assert profile["student_assessment", "score"] == (6, 2, 1, 3, 3, 1, -2.5, 80.0)
    assert profile["student_assessment", "id_student"] == (6, 2, 0, 2, 4, 0, 7.0, 7.0)
    assert profile["courses", "code_module"] == (0, 0, 0, 0, 0, 0, None, None)


def test_profile_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    profile = {
        row[0]: row[1:]
        for row in profile_keys(
            create_raw_dfs(spark, {"student_assessment": SUBMISSIONS})
        ).collect()
    }
    assert profile["student_assessment"] == (6, 3, 2, 1, 3, 2, 3)
    assert profile["courses"] == (0,) * 7


def test_categories_are_counted_and_checked_against_allowed_values(spark):
    raw = create_raw_dfs(
        spark,
        {
            "assessments": [
                "A,B,1,TMA,1,1",
                "A,B,2,TMA,1,1",
                "A,B,3,tma,1,1",
                "A,B,4,NULL,1,1",
            ]
        },
    )
    assert collect_sorted_tuples(count_categories(raw).drop("dataset")) == [
        ("assessment_type", None, 1, None),
        ("assessment_type", "TMA", 2, True),
        ("assessment_type", "tma", 1, False),
        ("code_module", "A", 4, None),
        ("code_presentation", "B", 4, None),
    ]
