"""Stored reports run by name with named parameters (``:name`` markers) over registered tables.

Reports are ``.sql`` files in the ``reports`` folder beside this module. Parameters are bound by
Spark (``spark.sql(text, args=...)``), never pasted into the text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mostrador.sources.tables import read_table

REPORTS = Path(__file__).with_name("reports")


def report_names() -> list[str]:
    return sorted(p.stem for p in REPORTS.glob("*.sql"))


def report_text(name: str) -> str:
    path = REPORTS / f"{name}.sql"
    if not path.is_file():
        raise KeyError(f"unknown report {name!r}; known: {report_names()}")
    return path.read_text()


def register_tables(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register tables (declared schemas) as temporary views under their own names."""
    for n in names:
        read_table(spark, root, n).createOrReplaceTempView(n)


def named_query(spark: SparkSession, name: str, **params) -> DataFrame:
    """Run stored report ``name`` with ``params`` bound to its ``:name`` markers."""
    return spark.sql(report_text(name), args=params)
