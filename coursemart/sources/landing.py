"""The landing zone, where the source systems deliver CSV files.

A delivery is identified by its path relative to the landing folder, and takes one of these forms:

    student_vle/2025-08-04.csv             a file in its dataset's folder
    student_vle/2025-08-11/part-0.csv ...  a folder of part files, as written by a large parallel export
    studentVle.csv or student_vle.csv      a single file named after its dataset

The first line of every file is treated as its header, regardless of content. Fields are mapped by position.

Spark ignores files whose names start with `_` or `.`, which by convention are still being written. A delivery with
such a name, or with such a part file, is not loaded and fails the audit until it is renamed.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemart.functions.times import as_utc
from coursemart.schemas import DATASETS, SOURCE_COLUMNS
from coursemart.session import create_small_df
from coursemart.sources.files import Location

# Marker and checksum files written alongside the data, and hidden paths that Spark ignores.
_MARKER_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)\Z")
_HIDDEN_PATH_PATTERN = re.compile(r"/[_.]|\._COPYING_\Z")
# One CSV field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'


def _get_entry_names(dataset: str) -> tuple[str, ...]:
    camel_case = re.sub(r"_(.)", lambda match: match[1].upper(), dataset)
    return dataset, f"{dataset}.csv", f"{camel_case}.csv"


_DATASET_BY_ENTRY = {
    entry: dataset for dataset in DATASETS for entry in _get_entry_names(dataset)
}


def _percent_decode(text: Column) -> Column:
    """Decode the %XX escapes in a URI, leaving plus signs unchanged."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def extract_delivery(file_path: Column | str) -> Column:
    """Return the delivery that a file belongs to, given its path relative to the landing folder."""
    return F.substring_index(file_path, "/", 2)


class LandingZone:
    """Lists, counts and reads the deliveries in a landing folder."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark = spark
        self.root = Location(spark, landing_dir).qualified()

    def deliveries(self, datasets: Collection[str] = DATASETS) -> DataFrame:
        """List all deliveries, even empty ones, with modification time, size and `is_hidden`. No file is opened."""
        files = [
            (
                _DATASET_BY_ENTRY[entry],
                path,
                mtime_ms,
                size,
                bool(_HIDDEN_PATH_PATTERN.search(path)),
            )
            for entry in self.root.entries()
            if _DATASET_BY_ENTRY.get(entry) in datasets
            for path, mtime_ms, size in (self.root / entry).files()
            if not _MARKER_FILE_PATTERN.search(path)
        ]
        return (
            create_small_df(
                self.spark,
                files,
                "dataset string, name string, millis long, size long, hidden boolean",
            )
            .groupBy("dataset", extract_delivery("name").alias("delivery"))
            .agg(
                as_utc(F.timestamp_millis(F.max("millis"))).alias("modified_at"),
                F.sum("size").alias("size_bytes"),
                F.bool_or("hidden").alias("is_hidden"),
            )
        )

    def data_lines(self, deliveries: Iterable[str]) -> DataFrame:
        """Count the physical lines in each delivery, excluding headers, without using a CSV parser."""
        lines_df = self.spark.read.text(
            self._paths(deliveries), recursiveFileLookup=True
        )
        line_counts_df = lines_df.groupBy("_metadata.file_path").count()
        return line_counts_df.groupBy(
            extract_delivery(self._below_root("file_path")).alias("delivery")
        ).agg(F.expr("sum(`count` - 1) AS source_data_lines"))

    def records(self, dataset: str, deliveries: Iterable[str]) -> DataFrame:
        """Read the records of the given deliveries as unmodified strings, with source file metadata.

        Every line after the header is a record, unless it is empty or only spaces. Empty fields become null, and short
        lines are padded with nulls. Any extra fields, however many, are kept in `_rescued_data`.
        """
        lines_df = self.spark.read.text(
            self._paths(deliveries), recursiveFileLookup=True
        ).select(
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("place"),
            F.col("_metadata.file_block_start").alias("split"),
            self._below_root("_metadata.file_path").alias("_source_file"),
            as_utc("_metadata.file_modification_time").alias("_source_modified_at"),
        )
        # Partition the window by input split, so that a large file is not shuffled into a single task.
        is_first_in_split = (
            F.row_number().over(
                Window.partitionBy("_source_file", "split").orderBy("place")
            )
            == 1
        )
        lines_df = lines_df.withColumn(
            "is_header", is_first_in_split & (F.col("split") == 0)
        )
        parsed_df = lines_df.filter("NOT is_header AND trim(line) != ''").withColumn(
            "fields", _split_csv_line("line")
        )
        columns = SOURCE_COLUMNS[dataset]
        return parsed_df.select(
            *[
                F.expr(f"nullif(get(fields, {index}), '')").alias(column)
                for index, column in enumerate(columns)
            ],
            _extra_fields_to_json("fields", len(columns)).alias("_rescued_data"),
            "_source_file",
            "_source_modified_at",
        )

    def _below_root(self, uri_column: str) -> Column:
        """Convert a file URI to a path relative to the landing folder, which stays stable if that folder is moved."""
        prefix_length = len(self.root.uri().encode()) + 1
        return _percent_decode(
            F.expr(f"string(substring(binary({uri_column}), {prefix_length + 1}))")
        )

    def _paths(self, deliveries: Iterable[str]) -> list[str]:
        # Escape glob metacharacters, because Spark treats paths as glob patterns.
        return [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self.root / delivery))
            for delivery in deliveries
        ]


def _split_csv_line(column: str) -> Column:
    """Split a CSV line into fields. Spark's CSV parser would fail on very wide lines and skip tab-only lines."""
    unquote_sql = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    split_quoted_sql = f"transform(regexp_extract_all({column} || ',', r'{_CSV_FIELD_PATTERN}'), field -> {unquote_sql})"
    return F.when(F.col(column).contains('"'), F.expr(split_quoted_sql)).otherwise(
        F.split(column, ",")
    )


def _extra_fields_to_json(fields: str, num_columns: int) -> Column:
    """Return the fields after the first `num_columns` as a JSON object keyed by position, or null if there are none."""
    extra_fields_sql = f"slice({fields}, {num_columns + 1}, array_size({fields}))"
    entries_sql = f"transform({extra_fields_sql}, (field, n) -> struct('_c' || (n + {num_columns}), field))"
    return F.expr(
        f"CASE WHEN array_size({fields}) > {num_columns} THEN to_json(map_from_entries({entries_sql})) END"
    )
