"""Exactly-once ingestion of deliveries into the raw tables.

The raw rows, ledger entries and audit of a load are published atomically in one release. An interrupted load
therefore changes nothing, and the next load picks up the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coursemart.functions.times import utc_now
from coursemart.operators.relations import union_all
from coursemart.raw.audit import audit_load, summarize_load_gates
from coursemart.raw.ledger import LEDGER, VERSION_COLUMNS, find_pending_versions
from coursemart.schemas import COURSE_COLUMNS, DATASETS, INGEST_AUDIT, raw_schema
from coursemart.session import run_concurrently, create_small_df
from coursemart.sources.landing import LandingZone, extract_delivery
from coursemart.sources.warehouse import Release, Warehouse

LAYER = "raw"

_TASKS_PER_COURSE = 16


@dataclass(frozen=True)
class LoadResult:
    """The result of a load, with its audit rows. `raw_version` is the batch ID of the last load that changed any row."""

    batch_id: str
    raw_version: str
    audit: DataFrame

    def gate_open(self) -> bool:
        """Return whether every dataset was audited and its row count matches its source line count."""
        return summarize_load_gates(self.audit).first().gate_open


def load_deliveries(
    warehouse: Warehouse,
    landing_dir: str,
    datasets: Sequence[str] = DATASETS,
    reload_replaced: bool = False,
) -> LoadResult:
    """Append new deliveries to their raw tables, creating any missing tables, and audit the result.

    The load is incremental: only new files and their rows are read. By default, a delivery replaced after loading is
    not reloaded. Its new version is only counted, so the audit fails if the counts differ. After verifying that the
    new version is correct, pass `reload_replaced` to delete the old rows and load the new ones.
    """
    spark = warehouse.spark
    landing = LandingZone(warehouse.spark, landing_dir)
    batch_id, now = str(uuid.uuid4()), utc_now()
    deliveries_df = landing.deliveries(datasets)
    ledger_df = warehouse.tables(LAYER).get(LEDGER.name)
    # Spark's readers take a list of paths, so the pending deliveries have to be collected to the driver.
    pending = find_pending_versions(
        deliveries_df.filter("NOT is_hidden"), ledger_df, reload_replaced
    ).collect()
    raw_version = (
        batch_id
        if any(row.was_loaded for row in pending)
        else warehouse.state(LAYER).label or batch_id
    )

    with warehouse.release(LAYER, label=raw_version) as release:

        def load_dataset(dataset: str) -> DataFrame:
            versions = [
                row for row in pending if row.dataset == dataset and row.was_loaded
            ]
            _delete_delivery_records(
                release, dataset, [row.delivery for row in versions if not row.is_new]
            )
            return _append_records(
                release, landing, dataset, [row.delivery for row in versions], now
            )

        _append_ledger_entries(
            release,
            landing,
            pending,
            run_concurrently(spark, load_dataset, datasets).values(),
            batch_id,
        )
        audit_df = audit_load(
            datasets, release.read(LEDGER.name), deliveries_df.filter("is_hidden")
        ).withColumns(
            {
                "ingest_batch_id": F.lit(batch_id),
                "audited_at": now,
                "source_path": F.concat(F.lit(f"{landing.root}/"), "dataset"),
            }
        )
        audit_df = release.append(
            INGEST_AUDIT.name, INGEST_AUDIT.conform(audit_df), INGEST_AUDIT.comment
        )
    return LoadResult(batch_id, raw_version, audit_df)


def _delete_delivery_records(
    release: Release, dataset: str, deliveries: list[str]
) -> None:
    """Delete the rows of the given deliveries by rewriting only the folders that contain them."""
    if deliveries:
        should_delete = extract_delivery("_source_file").isin(deliveries)
        affected_folders = release.folders_of(
            dataset, lambda df: df.filter(should_delete)
        )
        remaining_df = release.read(dataset, affected_folders).filter(~should_delete)
        release.append(
            dataset,
            remaining_df,
            release.tables[dataset].comment,
            instead_of=affected_folders,
        )


def _append_records(
    release: Release,
    landing: LandingZone,
    dataset: str,
    deliveries: list[str],
    now: Column,
) -> DataFrame:
    """Append the records of the given deliveries to their raw table and return the written rows."""
    if deliveries:
        records_df = landing.records(dataset, deliveries)
        clustered_df = (
            _cluster_by_course(records_df) if dataset == "student_vle" else records_df
        )
        raw_df = clustered_df.withColumn("_ingested_at", now).to(raw_schema(dataset))
    else:
        raw_df = create_small_df(landing.spark, [], raw_schema(dataset))
        if dataset in release.tables:
            return raw_df
    return release.append(dataset, raw_df, build_raw_table_comment(dataset))


def build_raw_table_comment(dataset: str) -> str:
    return f"The delivered records of {dataset} as text, with their lineage."


def _cluster_by_course(df: DataFrame) -> DataFrame:
    """Cluster rows by course to enable data skipping in scans that filter on a course.

    A load has only a few courses, so each is salted across several tasks. The rebalance splits oversized partitions.
    """
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(hash(id_student, id_site, date), {_TASKS_PER_COURSE})")
    )
    return (
        salted_df.hint("rebalance", *COURSE_COLUMNS, "_salt")
        .drop("_salt")
        .sortWithinPartitions(*COURSE_COLUMNS)
    )


def _append_ledger_entries(
    release: Release,
    landing: LandingZone,
    versions: list[Row],
    written_dfs: Iterable[DataFrame],
    batch_id: str,
) -> None:
    """Append a ledger entry per version, with its source line count and independent row counts from `written_dfs`."""
    if versions:
        version_rows = [[row[column] for column in VERSION_COLUMNS] for row in versions]
        versions_df = create_small_df(
            landing.spark, version_rows, LEDGER.schema[: len(VERSION_COLUMNS)]
        )
        per_file = union_all(
            df.select("_source_file", "_rescued_data") for df in written_dfs
        ).groupBy("_source_file")
        per_file = per_file.agg(
            F.count("*").alias("rows_loaded"),
            F.count("_rescued_data").alias("rows_rescued"),
        )
        row_counts_df = per_file.withColumn(
            "delivery", extract_delivery("_source_file")
        )
        count_columns = ("source_data_lines", "rows_loaded", "rows_rescued")
        counts = union_all(
            [landing.data_lines(row.delivery for row in versions), row_counts_df]
        ).groupBy("delivery")
        counts = versions_df.join(
            counts.agg(*[F.sum(name).alias(name) for name in count_columns]),
            "delivery",
            "left",
        )
        entries_df = counts.fillna(0, count_columns).withColumns(
            {"load_no": F.lit(release.number), "ingest_batch_id": F.lit(batch_id)}
        )
    elif LEDGER.name not in release.tables:
        entries_df = create_small_df(landing.spark, [], LEDGER.schema)
    else:
        return
    release.append(LEDGER.name, LEDGER.conform(entries_df), LEDGER.comment)
