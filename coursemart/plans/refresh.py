"""Refresh the warehouse layer by layer: raw, clean, mart, analytics.

Each layer is published with the version of the raw data it was built from, and its check run ID is derived
from that version. Rerunning a refresh on the same version skips completed work, so it can be interrupted
at any point and resumed without duplicating rows or check results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coursemart.analytics.build import ANALYTICS_TABLES, build_analytics
from coursemart.clean.build import build_clean
from coursemart.functions.text import as_bigint, quoted
from coursemart.mart.build import build_mart
from coursemart.mart.models import STAR
from coursemart.operators.figures import Figures
from coursemart.quality import log as results_log
from coursemart.quality.log import ResultsLog
from coursemart.quality.reports import gate_verdicts
from coursemart.quality.runs import SUITES, CheckRun, check_layer, get_logged_run
from coursemart.raw.audit import summarize_load_gates
from coursemart.raw.load import load_deliveries
from coursemart.schemas import DATASETS, INGEST_AUDIT
from coursemart.session import create_small_df
from coursemart.sources.exports import Tables, read_check_history, read_raw_tables
from coursemart.sources.warehouse import Warehouse

LAYER_TABLES = {
    "raw": DATASETS,
    "clean": DATASETS,
    "mart": STAR,
    "analytics": tuple(ANALYTICS_TABLES),
}
# Maps each layer to its build function and upstream layer.
_LAYER_BUILDERS = {
    "clean": (build_clean, "raw"),
    "mart": (partial(build_mart, stored=True), "clean"),
    "analytics": (build_analytics, "mart"),
}


class GateClosed(RuntimeError):
    """Raised when a quality gate blocks a refresh. `failures` lists the failed checks or datasets."""

    def __init__(self, gate: str, failures: list[str]):
        super().__init__(f"The {gate} gate is closed by: {', '.join(failures)}")
        self.gate, self.failures = gate, failures


@dataclass(frozen=True)
class StageResult:
    """An up-to-date layer and its check run, if it has checks."""

    layer: str
    tables: Tables
    checks: CheckRun | None

    @property
    def failures(self) -> list[str]:
        return self.checks.failures if self.checks else []

    @property
    def warnings(self) -> list[str]:
        return self.checks.warnings if self.checks else []


def refresh_stages(
    log: ResultsLog,
    raw: Tables,
    raw_version: str,
    *,
    enforce_gates: bool = False,
    rebuild: bool = False,
) -> Iterator[StageResult]:
    """Check `raw`, then build and check the downstream layers in the log's warehouse, yielding each as it completes.

    With `enforce_gates`, stop after the first layer with a failed check; downstream layers keep their existing tables.
    With `rebuild`, rerun work already completed for this version, which is required after a rule change.
    """
    warehouse, layers = log.warehouse, {"raw": raw}
    for layer in LAYER_TABLES:
        if layer in _LAYER_BUILDERS:
            build, upstream_layer = _LAYER_BUILDERS[layer]
            if rebuild or warehouse.state(layer).label != raw_version:
                build(warehouse, layers[upstream_layer], label=raw_version)
            else:
                warehouse.register(layer)
            layers[layer] = warehouse.tables(layer)
        check_run = None
        if layer in SUITES:
            run_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{raw_version}/{layer}"))
            logged_run = None if rebuild else get_logged_run(log, layer, run_id)
            check_run = logged_run or check_layer(log, layer, layers, run_id)
        stage = StageResult(layer, layers[layer], check_run)
        yield stage
        if enforce_gates and stage.failures:
            return


def full_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    enforce_gates: bool = False,
    rebuild: bool = False,
) -> DataFrame:
    """Load the deliveries in `landing_dir`, refresh every layer, and record the verdict of each quality gate.

    Returns one row per table with its row count, click total (if applicable) and failed check count. A failed gate is
    non-blocking unless `enforce_gates` is set, in which case downstream layers are not built and `GateClosed`
    is raised. Up-to-date layers are skipped unless `rebuild` is set.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    load = load_deliveries(warehouse, landing_dir)
    log = ResultsLog(warehouse)
    if enforce_gates and not load.gate_open():
        _record_gate_verdicts(log)
        raise GateClosed(
            "load",
            [row.dataset for row in load.audit.filter("status = 'FAIL'").collect()],
        )
    raw = warehouse.tables("raw")
    stages = list(
        refresh_stages(
            log, raw, load.raw_version, enforce_gates=enforce_gates, rebuild=rebuild
        )
    )
    _record_gate_verdicts(log)
    if enforce_gates and stages[-1].failures:
        raise GateClosed(stages[-1].layer, stages[-1].failures)
    return table_report(stages)


def _record_gate_verdicts(log: ResultsLog) -> None:
    load_verdicts = summarize_load_gates(
        log.warehouse.tables("raw")[INGEST_AUDIT.name]
    ).selectExpr(
        "ingest_batch_id AS run_id",
        "'load' AS layer",
        "audited_at AS decided_at",
        "failed",
        "warnings",
        "gate_open",
    )
    verdicts = gate_verdicts(log.rows()).unionByName(load_verdicts)
    log.warehouse.replace(
        results_log.LAYER,
        "gate_verdicts",
        verdicts,
        "The gate of every load and check run.",
    )


def gated_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the layers downstream of the raw tables in `source_dir`, stopping at the first layer that fails a check.

    Returns one row per stage with its outcome and first failed check.
    """
    log = ResultsLog(
        Warehouse.open(spark, warehouse_dir), read_check_history(spark, source_dir)
    )
    stages = refresh_stages(
        log, read_raw_tables(spark, source_dir), str(uuid.uuid4()), enforce_gates=True
    )
    return stage_report(spark, list(stages))


def stage_report(spark: SparkSession, stages: list[StageResult]) -> DataFrame:
    """Report whether each layer's stage passed, failed or was skipped."""
    outcomes = {
        stage.layer: (
            "failed" if stage.failures else "passed",
            len(stage.failures),
            len(stage.warnings),
            min(stage.failures, default=None),
        )
        for stage in stages
    }
    skipped = ("skipped", None, None, None)
    return create_small_df(
        spark,
        [
            (layer, stage_no, *outcomes.get(layer, skipped))
            for stage_no, layer in enumerate(LAYER_TABLES, start=1)
        ],
        "stage string, stage_no int, outcome string, failed_checks bigint, warnings bigint, first_failure string",
    )


def table_report(stages: list[StageResult]) -> DataFrame:
    """Report the row count, click total (if applicable) and failed check count for each table in `stages`."""
    metrics = Figures()

    def build_report_row(stage: StageResult, name: str) -> dict[str, str]:
        df = stage.tables[name]
        clicks_expr = next(
            (
                column
                for column in ("sum_click", "total_clicks")
                if column in df.columns
            ),
            None,
        )
        if clicks_expr and stage.layer == "raw":
            clicks_expr = as_bigint(clicks_expr)
        total_expr = (
            f"try_cast(coalesce(sum(CAST({clicks_expr} AS DECIMAL(20))), 0) AS BIGINT)"
        )
        failed_count = sum(check.startswith(f"{name}.") for check in stage.failures)
        return {
            "layer": quoted(stage.layer),
            "table_name": quoted(name),
            "row_count": metrics.of(df),
            "total_clicks": (
                metrics.of(df, total_expr) if clicks_expr else "bigint(NULL)"
            ),
            "failed_checks": f"bigint({failed_count if stage.checks else 'NULL'})",
        }

    return metrics.table(
        [
            build_report_row(stage, name)
            for stage in stages
            for name in LAYER_TABLES[stage.layer]
        ]
    )
