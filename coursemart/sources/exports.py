"""Readers for raw tables and logs exported to a source folder, one `<name>.parquet` each."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from coursemart.schemas import CHECK_RESULTS, DATASETS, INGEST_AUDIT, raw_schema

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A thread-safe mapping of table names to DataFrames, each created on first access."""

    def __init__(self, names: Iterable[str], factory: Callable[[str], DataFrame]):
        self._locks = {name: threading.Lock() for name in names}
        self._make = factory
        self._made: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._made:
                self._made[name] = self._make(name)
            return self._made[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def table_path(source_dir: str, name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_raw_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Return the seven raw tables, each read on first access."""
    return LazyTables(
        DATASETS,
        lambda name: spark.read.schema(raw_schema(name)).parquet(
            table_path(source_dir, name)
        ),
    )


def read_check_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the results of previous data quality check runs."""
    return spark.read.schema(CHECK_RESULTS.schema).parquet(
        table_path(source_dir, CHECK_RESULTS.name)
    )


def read_audit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the audit records of previous loads."""
    return spark.read.schema(INGEST_AUDIT.schema).parquet(
        table_path(source_dir, INGEST_AUDIT.name)
    )
