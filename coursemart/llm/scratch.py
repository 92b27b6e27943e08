"""Staging of intermediate tables in a directory shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coursemart.operators.staging import materialize
from coursemart.sources.files import temporary_folder

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame and reads it back. The staged files are deleted on exit."""
    with temporary_folder(spark, purpose) as staging_dir:
        yield lambda df: materialize(df, staging_dir / uuid.uuid4().hex)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space used by the shuffle files of finished jobs.

    Spark deletes shuffle files only after garbage collection, and holds a reference to its last query until another
    has run.
    """
    spark.range(0, 1, numPartitions=1).collect()
    spark._jvm.System.gc()
