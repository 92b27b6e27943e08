"""SQL expressions that derive a check's status from its counts.

Severity is the impact of a violation and is set in the check definition. Status is the outcome of the check
in a single run. Only a FAIL status fails a quality gate.
"""

from __future__ import annotations

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
INFO = "INFO"

# Sort key that orders a `status` column from most to least severe, with unknown values last.
STATUS_SORT_ORDER = "CASE status WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 WHEN 'PASS' THEN 2 WHEN 'INFO' THEN 3 ELSE 4 END"

FAIL_RATE = "CASE WHEN total_count > 0 THEN fail_count / total_count END"

# Maximum percentage change in a table's row count between two runs that does not trigger a warning.
VOLUME_TOLERANCE_PERCENT = 10


def check_status(tolerant: bool) -> str:
    """Build SQL for a result row's status. Violations within the threshold yield WARN, or PASS if `tolerant`."""
    return f"""
        CASE
            WHEN severity = '{INFO}' THEN severity
            WHEN fail_count = 0 THEN '{PASS}'
            WHEN {FAIL_RATE} <= threshold_pct THEN '{PASS if tolerant else WARN}'
            ELSE severity
        END"""


def volume_change_sql(row_count: str, previous_count: str) -> str:
    """Build SQL that returns the absolute row count change if it exceeds the tolerance, otherwise 0."""
    return f"if({volume_status_sql(row_count, previous_count)} = '{WARN}', abs({row_count} - {previous_count}), 0)"


def volume_status_sql(row_count: str, previous_count: str) -> str:
    """Build SQL for the status of a row count change. It compares integers to avoid division by zero."""
    within_tolerance = f"100 * abs({row_count} - {previous_count}) <= {VOLUME_TOLERANCE_PERCENT} * {previous_count}"
    return f"CASE WHEN {previous_count} IS NULL THEN '{INFO}' WHEN {within_tolerance} THEN '{PASS}' ELSE '{WARN}' END"
