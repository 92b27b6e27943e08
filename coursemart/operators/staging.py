"""DataFrame materialization that tolerates executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursemart.sources.files import Location, new_scratch_path


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Run the shuffles of `df` eagerly, so that every later action reads the same partitions from the same files.

    Otherwise each action would be replanned and sample different range boundaries. Nothing is persisted or cached:
    Spark recomputes a lost executor's partitions with the same boundaries. The data stays in the JVM.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def materialize(df: DataFrame, output_dir: Location | None = None) -> DataFrame:
    """Write `df` to shared scratch space, or to a new `output_dir`, and read it back.

    This truncates the lineage and gives Spark accurate size statistics for choosing later join strategies.
    Scratch directories created here are deleted when the application exits.
    """
    spark = df.sparkSession
    target = output_dir or new_scratch_path(spark, "staged")
    df.write.parquet(str(target))
    if output_dir is None:
        file_system, path = target.hadoop()
        file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(str(target))


def materialize_in_memory(df: DataFrame) -> DataFrame:
    """Collect `df` to the driver and return it as an in-memory DataFrame.

    Use only for results whose size does not depend on the data, such as one row per check or per dataset.
    """
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
