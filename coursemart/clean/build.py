"""Write the clean layer and reconcile its row counts with the raw layer."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coursemart.clean.tables import CLEAN_TABLES, derive_clean
from coursemart.functions.text import quoted
from coursemart.operators.figures import Figures
from coursemart.schemas import DATASETS
from coursemart.session import run_concurrently
from coursemart.sources.exports import LazyTables, Tables
from coursemart.sources.warehouse import Warehouse


def build_clean(
    warehouse: Warehouse,
    raw: Tables,
    names: Sequence[str] = DATASETS,
    label: str | None = None,
) -> Tables:
    """Replace the named clean tables in a single release and return the written tables.

    Tables are written concurrently, but each waits for any table it depends on to be written first.
    """
    with warehouse.release("clean", label) as release:

        def write_table(name: str) -> DataFrame:
            table = CLEAN_TABLES[name]
            return release.replace(
                name,
                table.rows(raw, ChainMap(written_tables, derive_clean(raw))),
                table.comment,
            )

        written_tables = LazyTables(names, write_table)
        return run_concurrently(
            warehouse.spark, lambda name: written_tables[name], names
        )


def row_counts(raw: Tables, clean: Tables) -> DataFrame:
    """Count each table's raw rows, clean rows, and clean rows with its primary quality flag set."""
    metrics = Figures()

    def build_count_exprs(name: str) -> dict[str, str]:
        flag = CLEAN_TABLES[name].headline_flag
        return {
            "table_name": quoted(name),
            "raw_count": metrics.of(raw[name]),
            "clean_count": metrics.of(clean[name]),
            "quality_flag_count": (
                metrics.of(clean[name], f"count_if({flag})") if flag else "bigint(NULL)"
            ),
        }

    return metrics.table([build_count_exprs(name) for name in clean])
