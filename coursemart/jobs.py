"""Registry of jobs by name. A job takes a SparkSession and a source folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coursemart.analytics import jobs as analytics_jobs
from coursemart.clean import jobs as clean_jobs
from coursemart.mart import jobs as mart_jobs
from coursemart.plans.catalog import warehouse_catalog
from coursemart.plans.quarantine import quarantine_refresh
from coursemart.plans.refresh import gated_refresh
from coursemart.quality import check_jobs, report_jobs
from coursemart.raw import jobs as raw_jobs

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        raw_jobs,
        clean_jobs,
        mart_jobs,
        analytics_jobs,
        check_jobs,
        report_jobs,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
} | {
    job.__name__: job for job in (gated_refresh, quarantine_refresh, warehouse_catalog)
}
