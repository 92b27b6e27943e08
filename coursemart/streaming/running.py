"""Incremental aggregation of a stream into a warehouse table.

Rows can arrive months late and must still be counted, so no watermark could safely finalize a group. Aggregates are
therefore stored in the warehouse instead of in streaming state. Each micro-batch appends partial aggregates per key,
so its cost depends only on its size, and these are merged on read. Periodically a batch also compacts small folders.

The batch number is committed atomically with its rows, so a batch that Spark replays after a restart is detected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coursemart.operators.spreading import repartition_by_key
from coursemart.sources.warehouse import Warehouse

# Once a table has this many folders, the next batch compacts the small ones.
MAX_FOLDERS = 32
# Exact totals make rows wide, so scale the row count when repartitioning to cap each task at about a million rows.
_ROW_WEIGHT = 4


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files arriving in `folder` or its subfolders as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


@dataclass(frozen=True)
class RunningAggregateTable:
    """A table with one row per `key`, whose partial aggregates can be merged in any order.

    `reads` lists the required input columns. `totals` maps each stored column to the SQL aggregate function
    that merges it, and `derived` adds or replaces columns using SQL expressions over the merged columns.

    Set `many_keys` for high-cardinality tables, with nearly as many keys as input rows. Rows are then counted and
    repartitioned before aggregation, since otherwise a task would hold every key in the files that it reads.
    """

    name: str
    comment: str
    reads: tuple[str, ...]
    key: tuple[str, ...]
    totals: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    many_keys: bool = False

    @property
    def layer(self) -> str:
        """The layer name. Each table gets its own layer, because a layer supports only one writer at a time."""
        return f"live_{self.name}"

    @property
    def parts(self) -> str:
        """The partial aggregates table, which may have several rows per key. `name` is its merged catalog view."""
        return f"{self.name}_parts"

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the merged aggregates as of the last committed batch."""
        parts = warehouse.tables(self.layer)[self.parts]
        if self.many_keys:
            parts = repartition_by_key(parts, self.key, _ROW_WEIGHT * parts.count())
        return warehouse.spark.sql(self._query("{parts}"), parts=parts)

    def follow(
        self,
        warehouse: Warehouse,
        stream_df: DataFrame,
        transform_batch: Callable[[DataFrame], DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that merges into this table, resuming from its checkpoint.

        `transform_batch` maps a micro-batch to the key and aggregate columns. The query stops after processing all
        available data, unless `every` sets a trigger interval such as "1 minute".
        """
        return (
            stream_df.select(*self.reads)
            .writeStream.foreachBatch(
                lambda batch_df, batch_number: self.merge(
                    warehouse, transform_batch(batch_df), batch_number
                )
            )
            .option(
                "checkpointLocation", str(warehouse.root / self.layer / "_checkpoint")
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def merge(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_number: int
    ) -> None:
        """Merge `batch_df` into the aggregates for new and existing keys, unless the batch is already committed."""
        last_merged = int(warehouse.state(self.layer).label or -1)
        if batch_number == last_merged:
            return
        if batch_number != last_merged + 1:
            raise RuntimeError(
                f"{self.name} holds batch {last_merged} but was given batch {batch_number}; "
                "the table and its checkpoint don't belong together"
            )
        with warehouse.release(self.layer, label=str(batch_number)) as release:
            folders_to_compact = (
                release.small_folders(self.parts)
                if len(release.folders(self.parts)) >= MAX_FOLDERS
                else []
            )
            totals_df = self._add_up(
                batch_df,
                (
                    release.read(self.parts, folders_to_compact)
                    if folders_to_compact
                    else None
                ),
            )
            release.append(
                self.parts,
                totals_df,
                f"Partial totals. Once merged: {self.comment}",
                instead_of=folders_to_compact,
            )
            release.views[self.name] = self._query(f"{{namespace}}.{self.parts}")

    def _add_up(self, batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        """Aggregate a batch together with any partial aggregates being compacted (`existing_df`).

        With `many_keys`, keys are salted with their source partition ID. This spreads the rows of a hot key
        across tasks, while leaving only a few partial aggregates to merge on read.
        """
        df = batch_df.select(
            *self.key, *self.totals, F.spark_partition_id().alias("_origin")
        )
        group_cols = self.key
        if existing_df is not None:
            df = df.union(existing_df.withColumn("_origin", F.lit(0)))
        if self.many_keys:
            group_cols = (*self.key, "_origin")
            df = repartition_by_key(df, group_cols, _ROW_WEIGHT * df.count())
        return df.groupBy(*group_cols).agg(*map(F.expr, self._merges())).drop("_origin")

    def _merges(self) -> list[str]:
        return [
            f"{agg_func}({column}) AS {column}"
            for column, agg_func in self.totals.items()
        ]

    def _query(self, parts: str) -> str:
        column_exprs = {column: column for column in (*self.key, *self.totals)} | dict(
            self.derived
        )
        aggregate_sql = f"SELECT {', '.join([*self.key, *self._merges()])} FROM {parts} GROUP BY {', '.join(self.key)}"
        return f"SELECT {', '.join(f'{expr} AS {column}' for column, expr in column_exprs.items())} FROM ({aggregate_sql})"
