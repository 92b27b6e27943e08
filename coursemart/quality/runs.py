"""Run all checks for a layer, log the results and evaluate the layer's quality gate."""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.times import utc_now
from coursemart.operators.staging import materialize_in_memory
from coursemart.quality import clean_suites, mart_suites, raw_suites
from coursemart.quality.checks import Layers, CheckSuite, evaluate
from coursemart.quality.log import ResultsLog
from coursemart.quality.scoring import FAIL, WARN
from coursemart.quality.volume import baselines, with_volume_checks
from coursemart.session import run_concurrently

logger = logging.getLogger(__name__)

SUITES = {
    "raw": raw_suites.ALL,
    "clean": clean_suites.ALL_SUITES,
    "mart": mart_suites.ALL,
}


@dataclass(frozen=True)
class CheckRun:
    """The in-memory results of one check run on one layer, using the results log schema."""

    run_id: str
    layer: str
    results: DataFrame

    @cached_property
    def _verdicts(self) -> list[Row]:
        return self.results.select("dataset", "check_name", "status").collect()

    def _named(self, status: str) -> list[str]:
        return sorted(
            f"{row.dataset}.{row.check_name}"
            for row in self._verdicts
            if row.status == status
        )

    @property
    def failures(self) -> list[str]:
        """Names of the checks that fail the quality gate, as `dataset.check_name`."""
        return self._named(FAIL)

    @property
    def warnings(self) -> list[str]:
        """Names of the checks with non-blocking warnings that need review."""
        return self._named(WARN)

    @property
    def gate_open(self) -> bool:
        """Whether the quality gate passed, allowing the next layer to be built."""
        return not self.failures


def run_suites(
    spark: SparkSession, suites: Iterable[CheckSuite], layers: Layers
) -> DataFrame:
    """Evaluate suites eagerly and concurrently into one in-memory row per check. Suites on one table share a scan."""
    suites_by_df = defaultdict(list)
    summary_cache = {}
    for suite in suites:
        suites_by_df[suite.rows(layers)].append(suite)
    arrow_tables = run_concurrently(
        spark,
        lambda df: evaluate(suites_by_df[df], layers, summary_cache).toArrow(),
        suites_by_df,
    )
    return spark.createDataFrame(
        pa.concat_tables(arrow_tables.values(), promote_options="default")
    )


def _merge_suites_by_dataset(suites: Iterable[CheckSuite]) -> list[CheckSuite]:
    """Merge the suites for each dataset so that they share scans."""
    merged_suites: dict[str, CheckSuite] = {}
    for suite in suites:
        existing = merged_suites.get(suite.dataset)
        merged_suites[suite.dataset] = (
            replace(existing, checks=existing.checks + suite.checks)
            if existing
            else suite
        )
    return list(merged_suites.values())


def check_layer(
    results_log: ResultsLog, layer: str, layers: Layers, run_id: str | None = None
) -> CheckRun:
    """Run a layer's checks, compare its row counts with the previous run, and log the results.

    `layers` must contain the tables of this layer and all upstream layers. Passing the ID of an earlier run
    reruns it, overwriting its results instead of appending to them.
    """
    run_id = run_id or str(uuid.uuid4())
    suites = _merge_suites_by_dataset(SUITES[layer])
    volume_baselines = baselines(
        results_log.rows().filter(F.col("run_id") != run_id),
        layer,
        [suite.dataset for suite in suites],
    )
    suites = [
        with_volume_checks(suite, volume_baselines.get(suite.dataset))
        for suite in suites
    ]
    results_df = run_suites(results_log.warehouse.spark, suites, layers)
    run = CheckRun(
        run_id,
        layer,
        results_df.select(
            F.lit(run_id).alias("run_id"), utc_now().alias("executed_at"), "*"
        ),
    )
    results_log.record_run(layer, run_id, run.results)
    if run.gate_open:
        logger.info(
            "The %s gate is open in run %s, with %d warnings",
            layer,
            run_id,
            len(run.warnings),
        )
    else:
        logger.warning(
            "The %s gate is closed in run %s by: %s",
            layer,
            run_id,
            ", ".join(run.failures),
        )
    return run


def get_logged_run(results_log: ResultsLog, layer: str, run_id: str) -> CheckRun | None:
    """Return a run logged by `check_layer`, or None if not found. These runs are logged atomically."""
    results_df = materialize_in_memory(results_log.run(layer, run_id))
    return None if results_df.isEmpty() else CheckRun(run_id, layer, results_df)
