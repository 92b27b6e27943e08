"""Warehouse storage: Parquet folders, plus a pointer file per layer that lists the current folders.

Plain Parquet can't update several tables atomically, and an interrupted overwrite leaves a partial table.
Data is therefore always written to new folders, which become visible once the layer's next pointer file lists them:

    <root>/<layer>/<table>/<write id>/part-*.parquet
    <root>/<layer>/_releases/00000/007.json

Releases are atomic for readers. This module never deletes data; `Warehouse.unused_folders` lists the folders
a retention job can remove. Each layer supports one writer at a time. Every release also refreshes the layer's views
in the session catalog, so SQL queries see the latest release.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursemart.functions.text import quoted
from coursemart.session import run_concurrently
from coursemart.sources.exports import LazyTables, Tables
from coursemart.sources.files import Location, new_scratch_path

_POINTER_DIR = "_releases"
_POINTERS_PER_FOLDER = 1000
_PREFIX_FILE = "_catalog_prefix"


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a stored table. `folders` are its data folders, relative to the table's root folder."""

    folders: list[str]
    schema: dict
    comment: str


@dataclass
class LayerState:
    """The contents of a pointer file. `label` is a writer-supplied tag identifying what was published.

    `views` are queries over the layer's tables, with `{namespace}` as a placeholder for its catalog schema.
    """

    number: int = 0
    label: str | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)


def _read_stored_table(
    table_folder: Location, stored: StoredTable, folders: Collection[str]
) -> DataFrame:
    reader = table_folder.spark.read.schema(StructType.fromJson(stored.schema))
    return reader.parquet(*[str(table_folder / folder) for folder in folders])


class Release:
    """A set of changes to one layer's tables that is committed atomically."""

    def __init__(self, layer_folder: Location, previous_state: LayerState):
        self._layer_folder = layer_folder
        self.number = previous_state.number + 1
        self.tables = dict(previous_state.tables)
        self.views = dict(previous_state.views)

    def folders(self, name: str) -> list[str]:
        """Return a table's folders, including uncommitted changes, or an empty list if the table doesn't exist."""
        return self.tables[name].folders if name in self.tables else []

    def read(self, name: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table, including uncommitted changes, optionally restricted to `folders`."""
        return _read_stored_table(
            self._layer_folder / name,
            self.tables[name],
            self.folders(name) if folders is None else folders,
        )

    def folders_of(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the folders of a table that contain at least one row selected by `row_filter`."""
        files_df = (
            row_filter(self.read(name).select("*", "_metadata.file_path"))
            .select("file_path")
            .distinct()
        )
        return [
            folder
            for (folder,) in files_df.selectExpr("split_part(file_path, '/', -2)")
            .distinct()
            .collect()
        ]

    def small_folders(self, name: str) -> list[str]:
        """Return compaction candidates: the smallest folders, such that none is larger than the others combined.

        Each compaction at least doubles the size of a row's folder, which keeps write amplification low.
        """
        folder_sizes = sorted(
            ((self._layer_folder / name / folder).size(), folder)
            for folder in self.folders(name)
        )
        cumulative_sizes = accumulate(size for size, _ in folder_sizes)
        eligible_counts = [
            count
            for count, ((size, _), total) in enumerate(
                zip(folder_sizes, cumulative_sizes), 1
            )
            if 2 * size <= total
        ]
        return [folder for _, folder in folder_sizes[: max(eligible_counts, default=0)]]

    def replace(self, name: str, df: DataFrame, comment: str) -> DataFrame:
        """Overwrite a table with `df` and return the written rows, read back from storage."""
        return self.append(name, df, comment, instead_of=self.folders(name))

    def append(
        self, name: str, df: DataFrame, comment: str, instead_of: Collection[str] = ()
    ) -> DataFrame:
        """Append `df` to a new or existing table, superseding the `instead_of` folders, and return the written rows."""
        write_id = uuid.uuid4().hex[:16]
        df.write.parquet(str(self._layer_folder / name / write_id))
        retained_folders = [
            folder for folder in self.folders(name) if folder not in instead_of
        ]
        self.tables[name] = StoredTable(
            [*retained_folders, write_id], df.schema.jsonValue(), comment
        )
        return self.read(name, [write_id])


class Warehouse:
    """The layers stored under one root folder. In SQL, tables are named `<catalog_prefix>_<layer>.<table>`.

    The prefix is derived from the path unless one is given. It is persisted with the first release, so that all
    later jobs update the same catalog entries.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root).qualified()
        stored = (
            (self.root / _PREFIX_FILE).read_text()
            if (self.root / _PREFIX_FILE).exists()
            else None
        )
        if stored and catalog_prefix not in (None, stored):
            raise ValueError(f"{self.root} is in the catalog as {stored}")
        default_prefix = (
            f"coursemart_{uuid.uuid5(uuid.NAMESPACE_URL, str(self.root)).hex[:8]}"
        )
        self.catalog_prefix = stored or catalog_prefix or default_prefix

    @classmethod
    def open(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at `root`, or a new one in scratch space if no root is given."""
        return cls(spark, root or str(new_scratch_path(spark, "warehouse")))

    def state(self, layer: str) -> LayerState:
        """Load a layer's state from its latest pointer file. Only the most recent pointer folder is listed."""
        pointer_dir = self.root / layer / _POINTER_DIR
        for folder in reversed(pointer_dir.names()):
            if latest_file := (pointer_dir / folder).last_name("*.json"):
                content = json.loads((pointer_dir / folder / latest_file).read_text())
                tables = {
                    name: StoredTable(**stored)
                    for name, stored in content["tables"].items()
                }
                return LayerState(**content | {"tables": tables})
        return LayerState()

    def tables(self, layer: str) -> Tables:
        """Return a snapshot of a layer's tables that is unaffected by later releases."""
        stored = self.state(layer).tables
        return LazyTables(
            stored,
            lambda name: _read_stored_table(
                self.root / layer / name, stored[name], stored[name].folders
            ),
        )

    @contextmanager
    def release(self, layer: str, label: str | None = None) -> Iterator[Release]:
        """Atomically commit all writes made in the block. Nothing is committed if the block raises."""
        previous_state = self.state(layer)
        release = Release(self.root / layer, previous_state)
        yield release
        new_state = LayerState(release.number, label, release.tables, release.views)
        if not (self.root / _PREFIX_FILE).exists():
            with suppress(FileExistsError):
                (self.root / _PREFIX_FILE).create_text(self.catalog_prefix)
        pointer_file = "{:05d}/{:03d}.json".format(
            *divmod(new_state.number, _POINTERS_PER_FOLDER)
        )
        (self.root / layer / _POINTER_DIR / pointer_file).create_text(
            json.dumps(asdict(new_state))
        )
        self.register(layer)

    def replace(self, layer: str, name: str, df: DataFrame, comment: str) -> DataFrame:
        """Overwrite a table with `df` in its own release and return the written rows, read back from storage."""
        with self.release(layer) as release:
            return release.replace(name, df, comment)

    def namespace(self, layer: str) -> str:
        """Return the name of a layer's catalog schema."""
        return f"{self.catalog_prefix}_{layer}"

    def register(self, layer: str) -> None:
        """Create the layer's catalog schema if needed, and register each table against its current folders.

        Tables are registered as views with the same columns and comments, since a view can be replaced atomically.
        All views are refreshed, because an earlier release may have come from a session with a different catalog.
        """
        namespace = self.namespace(layer)
        folder = self.root / layer
        state = self.state(layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} COMMENT {quoted(f'The {layer} layer of {self.root}')} "
            f"LOCATION {quoted(str(folder))}"
        )

        def register_table_view(name: str) -> None:
            folders = ",".join(state.tables[name].folders)
            path_glob = (
                folder / name / (f"{{{folders}}}" if "," in folders else folders)
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{name} COMMENT {quoted(state.tables[name].comment)} "
                f"AS SELECT * FROM parquet.`{path_glob}`"
            )

        run_concurrently(self.spark, register_table_view, state.tables)
        for name, query in state.views.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query.format(namespace=namespace)}"
            )

    def unused_folders(self, layer: str) -> list[str]:
        """List folders that were superseded or never committed. Only call this while the layer has no active writer."""
        folder = self.root / layer
        stored = self.state(layer).tables
        return [
            str(folder / name / write_id)
            for name in folder.names("[^_]*")
            for write_id in (folder / name).names()
            if name not in stored or write_id not in stored[name].folders
        ]
