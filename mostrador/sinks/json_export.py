"""JSON lines export that keeps null fields, one folder per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_export(spark: SparkSession, df: DataFrame, path: str,
                partition_by: str = "id_empresa") -> DataFrame:
    """Write ``df`` as JSON lines partitioned by ``partition_by``; nulls are written, not dropped.

    Nested structs and arrays become JSON objects and arrays and big integers stay numbers.
    Returns the rows written per partition value, counted by reading the files back with the
    input schema (so the count also proves the files parse).
    """
    # Partitioning takes its column out of the objects, so a copy of it names the folders.
    folder = f"{partition_by}_folder"
    (df.withColumn(folder, F.col(partition_by)).write.mode("overwrite")
     .option("ignoreNullFields", "false").partitionBy(folder).json(path))
    return read_back(spark, df.schema, path).groupBy(partition_by).agg(F.count("*").alias("n_rows"))


def read_back(spark: SparkSession, df_schema, path: str) -> DataFrame:
    # Without partition discovery, the folder names add no column.
    return spark.read.schema(df_schema).option("recursiveFileLookup", "true").json(path)
