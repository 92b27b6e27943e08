"""Synthetic test data; no student, course or result here is real.

Each raw row is a comma-separated string, with NULL representing a null value.
"""

from datetime import datetime

NORTH_DEMOGRAPHICS = "F,North,HE Qualification,20-30%,0-35,0,60,N"

# A small course provider's dataset that passes every data quality check.
VALID_TABLES = {
    "courses": ["ART,2024B,200", "BIO,2024J,100"],
    "assessments": [
        "ART,2024B,1,TMA,20,40",
        "ART,2024B,2,TMA,60,60",
        "ART,2024B,3,Exam,?,100",
        "BIO,2024J,4,CMA,30,100",
        "BIO,2024J,5,Exam,90,100",
    ],
    "vle": [
        "10,ART,2024B,homepage,?,?",
        "11,ART,2024B,quiz,1,2",
        "12,BIO,2024J,url,?,?",
    ],
    "student_info": [
        f"ART,2024B,100,{NORTH_DEMOGRAPHICS},Pass",
        f"ART,2024B,101,{NORTH_DEMOGRAPHICS},Withdrawn",
        f"BIO,2024J,100,{NORTH_DEMOGRAPHICS},Fail",
    ],
    "student_registration": [
        "ART,2024B,100,-30,?",
        "ART,2024B,101,-10,15",
        "BIO,2024J,100,-5,?",
    ],
    "student_assessment": ["1,100,18,0,80", "2,100,65,0,55", "1,101,20,1,30"],
    "student_vle": [
        "ART,2024B,100,10,-1,2",
        "ART,2024B,100,10,0,3",
        "ART,2024B,100,10,0,4",
        "ART,2024B,100,11,7,5",
        "ART,2024B,101,10,6,1",
    ],
}
VALID_CLICK_TOTAL = 15


def extend_valid_tables(**extra_rows):
    """Return a copy of VALID_TABLES with extra rows appended to the named tables."""
    return {
        name: [*rows, *extra_rows.get(name, [])] for name, rows in VALID_TABLES.items()
    }


def result(run_id="r1", minute=0, **overrides):
    """Build a record for the data quality check results table."""
    return {
        "run_id": run_id,
        "executed_at": datetime(2030, 1, 1, 0, minute),
        "layer": "raw",
        "dataset": "courses",
        "check_name": "some_check",
        "check_type": "RANGE",
        "status": "PASS",
        "severity": "FAIL",
        "fail_count": 0,
        "total_count": 100,
        "threshold_pct": 0.0,
        "owner": "someone",
        **overrides,
    }


# Deliberately invalid data covering every defect type that the pipeline layers have a rule for.
EDGE_CASE_TABLES = {
    **extend_valid_tables(
        courses=[
            "ART,2024B,250",
            "ODD,24,?",
            "ODD,NULL, 30 ",
            "NULL,2024j,0",
            "ODD,20x4Jx,ten",
        ],
        assessments=[
            "ART,2024B,01,TMA,25,0.005",
            "BIO,2024J,6,TMA,soon,1e2",
            "BIO,2024J,7,tma, ?,NaN",
            "NULL,2024J,NULL,NULL,NULL,120",
            "GEO,2024J,8,CMA,?,-5",
        ],
        vle=[
            "10,ART,2024B,Homepage,3,1",
            "x,ART,2024B,NULL,,two",
            "13,GEO,2024B,page,?,4",
            "NULL,NULL,NULL,url,1,1",
        ],
        student_info=[
            f"ART,2024B,100,{NORTH_DEMOGRAPHICS},Pass",
            "ART,2024B,0101,m,Süd,?,10-20,55<=,-1,0,y,not KNOWN",
            "ART,2024B,102,NULL, ,NULL,?,NULL,x,NULL,NULL,NULL",
            f"ART,2024B,103,{NORTH_DEMOGRAPHICS},Pass",
            f"ART,2024B,104,{NORTH_DEMOGRAPHICS},Withdrawn",
            f"GEO,2024B,9000000000,{NORTH_DEMOGRAPHICS},distinction",
            f"ART,NULL,NULL,{NORTH_DEMOGRAPHICS},Withdrawn",
        ],
        student_registration=[
            "ART,2024B,100,-31,?",
            "ART,2024B,102,?,NULL",
            "ART,2024B,103,400,later",
            "ART,2024B,104,?,?",
            "ART,2024B,105,-2000000000,2000000000",
            "GEO,2024B,9000000000,5,-3",
            "ART,NULL,NULL,1, ?",
        ],
        student_assessment=[
            "1,100,18,0,80",
            "2,101,?,2,?",
            "4,101,31,NULL,105",
            "99,999,1,0,absent",
            "NULL,NULL,NULL,0,",
        ],
        student_vle=[
            "ART,2024B,100,10,00,+1",
            "ART,2024B, 100,010,0,-2",
            "ART,2024B,101,10,300,?",
            "ART,2024B,101,12,?,0",
            "ART,2024B,103,11,x,7.0",
            "art,2024B,100,10,1,9",
            "NULL,NULL,NULL,NULL,NULL,NULL",
            "NULL,NULL,NULL,NULL,NULL,3",
        ],
    ),
    "dq_check_results": [
        result("tied-a", 5, status="FAIL", fail_count=1, fail_pct=0.0000125),
        result("tied-a", 5, status="FAIL", fail_count=1, fail_pct=0.0000125),
        result("tied-a", 5, status="WARN", fail_count=None, total_count=0),
        result(
            "tied-a",
            1,
            check_name="reconciliation_total_clicks",
            check_type="RECONCILIATION",
            metric_value=5.0,
        ),
        result("tied-b", 2, dataset="vle", total_count=0),
        result(
            "tied-b",
            5,
            dataset="vle",
            total_count=0,
            status="skipped",
            details="unlisted status",
        ),
        result(
            "tied-b",
            3,
            layer="clean",
            status="INFO",
            severity="INFO",
            check_type="MEASURE",
            fail_count=None,
        ),
    ],
}
