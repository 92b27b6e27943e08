"""The data model: source columns, keys, accepted values and the data dictionary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COURSE_COLUMNS = ("code_module", "code_presentation")
ENROLLMENT_COLUMNS = ("id_student", *COURSE_COLUMNS)
SUBMISSION_COLUMNS = ("id_assessment", "id_student")
DAILY_KEY = (*ENROLLMENT_COLUMNS, "id_site", "date")
ENROLLMENT_KEY = "student_enrollment_key"
DEMOGRAPHIC_COLUMNS = (
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "num_of_prev_attempts",
    "studied_credits",
    "disability",
)

# The columns of each source dataset, in file order.
SOURCE_COLUMNS = {
    "courses": (*COURSE_COLUMNS, "module_presentation_length"),
    "assessments": (
        *COURSE_COLUMNS,
        "id_assessment",
        "assessment_type",
        "date",
        "weight",
    ),
    "vle": ("id_site", *COURSE_COLUMNS, "activity_type", "week_from", "week_to"),
    "student_info": (
        *COURSE_COLUMNS,
        "id_student",
        *DEMOGRAPHIC_COLUMNS,
        "final_result",
    ),
    "student_registration": (
        *COURSE_COLUMNS,
        "id_student",
        "date_registration",
        "date_unregistration",
    ),
    "student_assessment": (
        "id_assessment",
        "id_student",
        "date_submitted",
        "is_banked",
        "score",
    ),
    "student_vle": (*COURSE_COLUMNS, "id_student", "id_site", "date", "sum_click"),
}
DATASETS = tuple(SOURCE_COLUMNS)

# The natural key of each dataset. Uniqueness is not enforced, and the daily key has duplicates by design.
SOURCE_KEYS = {
    "courses": COURSE_COLUMNS,
    "assessments": ("id_assessment",),
    "vle": ("id_site",),
    "student_info": ENROLLMENT_COLUMNS,
    "student_registration": ENROLLMENT_COLUMNS,
    "student_assessment": SUBMISSION_COLUMNS,
    "student_vle": DAILY_KEY,
}

# The values that the source systems may write into each categorical column.
ACCEPTED_VALUES = {
    "assessment_type": ("TMA", "CMA", "Exam"),
    "activity_type": (
        "dataplus",
        "dualpane",
        "externalquiz",
        "folder",
        "forumng",
        "glossary",
        "homepage",
        "htmlactivity",
        "oucollaborate",
        "oucontent",
        "ouelluminate",
        "ouwiki",
        "page",
        "questionnaire",
        "quiz",
        "repeatactivity",
        "resource",
        "sharedsubpage",
        "subpage",
        "url",
    ),
    "gender": ("M", "F"),
    "disability": ("Y", "N"),
    "age_band": ("0-35", "35-55", "55<="),
    "final_result": ("Withdrawn", "Fail", "Pass", "Distinction"),
    "highest_education": (
        "No Formal quals",
        "Lower Than A Level",
        "A Level or Equivalent",
        "HE Qualification",
        "Post Graduate Qualification",
    ),
    "imd_band": tuple(f"{low}-{low + 10}%" for low in range(0, 100, 10)),
}

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
FLAG, UTC_TIME = BooleanType(), TimestampNTZType()

# Type and description of every stored column. A column name has the same meaning in every table.
DATA_DICTIONARY: dict[str, tuple[DataType, str]] = {
    "_rescued_data": (
        TEXT,
        "Fields beyond the declared columns, as JSON; null if there were none",
    ),
    "_source_file": (
        TEXT,
        "File that the row was loaded from, as a path below the landing folder",
    ),
    "_source_modified_at": (
        UTC_TIME,
        "Modification time of that file when it was loaded",
    ),
    "_ingested_at": (UTC_TIME, "Time of the load"),
    "code_module": (TEXT, "Module that the course teaches"),
    "code_presentation": (
        TEXT,
        "Year of the course, then B for a February or J for an October start",
    ),
    "module_presentation_length": (INT, "Length of the course in days"),
    "presentation_year": (INT, "Year part of code_presentation"),
    "presentation_season": (TEXT, "Letter that follows the year in code_presentation"),
    "id_assessment": (BIGINT, "Id of the assessment in the source system"),
    "assessment_type": (
        TEXT,
        "TMA (marked by a tutor), CMA (marked by computer) or Exam",
    ),
    "due_day_offset": (
        INT,
        "Course day on which the assessment is due; null if unknown",
    ),
    "weight": (DOUBLE, "Percentage that the assessment contributes to the result"),
    "has_missing_due_date": (FLAG, "The source marked the due day as missing"),
    "has_invalid_weight_sum": (
        FLAG,
        "The weights of this course and assessment type don't add up to 100",
    ),
    "id_site": (BIGINT, "Id of the learning resource in the source system"),
    "activity_type": (TEXT, "Kind of learning resource"),
    "week_from": (
        INT,
        "First week in which the resource is meant to be used; null if unknown",
    ),
    "week_to": (
        INT,
        "Last week in which the resource is meant to be used; null if unknown",
    ),
    "has_missing_week_boundaries": (
        FLAG,
        "The source marked the first or the last week as missing",
    ),
    "id_student": (
        BIGINT,
        "Id of the student in the source system; a student may take several courses",
    ),
    "gender": (TEXT, "M or F"),
    "region": (TEXT, "Where the student lives, as free text"),
    "highest_education": (TEXT, "Highest qualification on entry"),
    "imd_band": (TEXT, "Deprivation decile of the place of residence; null if unknown"),
    "age_band": (TEXT, "Age group"),
    "num_of_prev_attempts": (INT, "Earlier attempts at the module"),
    "studied_credits": (INT, "Credits of all modules that the student is taking"),
    "disability": (TEXT, "Y if a disability was declared, else N"),
    "final_result": (
        TEXT,
        "Withdrawn, Fail, Pass or Distinction; Withdrawn whenever the student unregistered",
    ),
    "has_missing_imd_band": (FLAG, "The source marked the deprivation band as missing"),
    "had_withdrawal_corrected": (
        FLAG,
        "The recorded result and the registration disagreed about a withdrawal",
    ),
    "date_registration": (INT, "Course day of the registration, mostly negative"),
    "date_unregistration": (
        INT,
        "Course day on which the student left; null if they stayed",
    ),
    "enrollment_duration_days": (
        INT,
        "Days from registering to leaving; null unless both are known",
    ),
    "completed_course": (
        FLAG,
        "The source marked the student as never having unregistered",
    ),
    "date_submitted": (INT, "Course day on which the work was handed in"),
    "is_banked": (
        INT,
        "1 if the score was carried over from an earlier attempt, else 0",
    ),
    "score": (DOUBLE, "Mark from 0 to 100; null if not marked"),
    "is_submitted": (
        FLAG,
        "Always true: a row stands for work that was handed in, marked or not",
    ),
    "is_late_submission": (FLAG, "Handed in after a known due day"),
    "date": (INT, "Course day of the activity; negative before the course starts"),
    "sum_click": (
        BIGINT,
        "Clicks of all sessions of the student on the resource that day",
    ),
    "had_multiple_records": (FLAG, "Several sessions were added up"),
    "course_key": (BIGINT, "Surrogate key of dim_course"),
    "student_enrollment_key": (BIGINT, "Surrogate key of dim_student_enrollment"),
    "assessment_key": (BIGINT, "Surrogate key of dim_assessment"),
    "site_key": (BIGINT, "Surrogate key of dim_site"),
    "fact_activity_key": (BIGINT, "Surrogate key of fact_activity"),
    "fact_assessment_key": (BIGINT, "Surrogate key of fact_assessment"),
    "activity_date": (
        INT,
        "Course day of the activity; negative before the course starts",
    ),
    "total_clicks": (BIGINT, "Clicks of the enrollment on the resource that day"),
    "run_id": (TEXT, "Id shared by all results of one check run"),
    "executed_at": (UTC_TIME, "Time at which the result was written"),
    "layer": (TEXT, "raw, clean or mart"),
    "dataset": (TEXT, "Table that the row is about"),
    "check_name": (TEXT, "Name of the check, unique within its layer and dataset"),
    "check_type": (TEXT, "Kind of check, such as UNIQUE or REFERENTIAL"),
    "status": (TEXT, "What happened: PASS, WARN, FAIL or INFO"),
    "severity": (
        TEXT,
        "What a violation means: FAIL stops the next layer, WARN doesn't, INFO only measures",
    ),
    "fail_count": (BIGINT, "Violations found"),
    "total_count": (BIGINT, "Rows checked"),
    "fail_pct": (DOUBLE, "Violations as a fraction of the rows checked"),
    "threshold_pct": (
        DOUBLE,
        "Fraction of violations up to which the severity doesn't apply",
    ),
    "metric_value": (DOUBLE, "A measurement; never a number of violations"),
    "owner": (TEXT, "Team that acts on a violation"),
    "details": (TEXT, "Why the check matters"),
    "ingest_batch_id": (TEXT, "Id shared by everything that one load wrote"),
    "audited_at": (UTC_TIME, "Time of the load audit"),
    "source_path": (TEXT, "Folder that the dataset is delivered to"),
    "source_data_lines": (
        BIGINT,
        "Physical lines of the delivered files, without their headers",
    ),
    "rows_loaded": (BIGINT, "Rows in the raw table"),
    "rows_rescued": (BIGINT, "Rows that came with surplus fields"),
    "row_delta": (
        BIGINT,
        "rows_loaded minus source_data_lines; anything but 0 fails the load",
    ),
    "files": (BIGINT, "Deliveries loaded so far"),
    "held_back": (
        TEXT,
        "First delivery that can't be read because of its name; it fails the load",
    ),
    "delivery": (
        TEXT,
        "Path of a delivered file, or folder of parts, below the landing folder",
    ),
    "modified_at": (UTC_TIME, "Modification time of this version of the delivery"),
    "size_bytes": (BIGINT, "Size of this version of the delivery"),
    "was_loaded": (
        FLAG,
        "The rows of this version were loaded; false if it was only counted",
    ),
    "load_no": (INT, "Number of the load that first saw this version of the delivery"),
}
LINEAGE_COLUMNS = (
    "_rescued_data",
    "_source_file",
    "_source_modified_at",
    "_ingested_at",
)


def _build_field(name: str) -> StructField:
    data_type, description = DATA_DICTIONARY[name]
    return StructField(name, data_type, metadata={"comment": description})


@dataclass(frozen=True)
class Table:
    """A stored table whose columns are all defined in the data dictionary."""

    name: str
    comment: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType([_build_field(column) for column in self.columns])

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df`, in order, and apply their declared types and comments."""
        return df.to(self.schema)


def text_schema(dataset: str) -> StructType:
    """Return a dataset's source schema with every column as a string, so that no value can fail to load."""
    return StructType([StructField(column, TEXT) for column in SOURCE_COLUMNS[dataset]])


def raw_schema(dataset: str) -> StructType:
    """Return a raw table's schema: the source columns as strings, followed by the lineage columns."""
    return StructType([*text_schema(dataset), *map(_build_field, LINEAGE_COLUMNS)])


CHECK_RESULTS = Table(
    "dq_check_results",
    "One row per quality check and run.",
    (
        "run_id",
        "executed_at",
        "layer",
        "dataset",
        "check_name",
        "check_type",
        "status",
        "severity",
        "fail_count",
        "total_count",
        "fail_pct",
        "threshold_pct",
        "metric_value",
        "owner",
        "details",
    ),
)

INGEST_AUDIT = Table(
    "ingest_audit",
    "One row per dataset and load, comparing delivered lines with loaded rows.",
    (
        "ingest_batch_id",
        "audited_at",
        "dataset",
        "source_path",
        "source_data_lines",
        "rows_loaded",
        "rows_rescued",
        "row_delta",
        "status",
        "files",
        "held_back",
    ),
)
