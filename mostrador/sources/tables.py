"""Reading tenant and control tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files, optionally partitioned
by ``id_empresa=<n>``). Reads always pass the declared schema, so nothing is inferred and a column
missing from the files reads as null. Restricting to a set of companies is a plain ``isin`` filter:
Catalyst pushes it to the Parquet scan (row-group statistics) and, on a company-partitioned layout,
prunes whole folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mostrador.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def tenant_scan(spark: SparkSession, root: str, name: str,
                companies: Iterable[int] | None = None) -> DataFrame:
    """Rows of a tenant table for the chosen companies, typed as declared.

    ``companies=None`` reads every company. An unknown id contributes no rows and raises nothing.
    """
    df = read_table(spark, root, name)
    if companies is not None:
        ids = sorted({int(c) for c in companies})
        df = df.where(F.col("id_empresa").isin(ids) if ids else F.lit(False))
    return df


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).inv_producto``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_if_present(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """The table at ``path``, or no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 256) -> DataFrame:
    """A table as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder (new files become new
    micro-batches). A table stored as one file is streamed from its parent folder with a file-name
    filter, because a file stream source must watch a folder. A backlog is worked off in micro-batches
    of ``max_files_per_trigger`` files.
    """
    import os

    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    is_local_file = "://" not in path and os.path.isfile(path)
    if is_local_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
