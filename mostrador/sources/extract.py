"""Parallel extract of a tenant table from per-company relational sources.

The databases themselves say which companies there are, and each company's database says which keys and how
many rows its table holds. The rows are then read in ``num_partitions`` key ranges a company (one JDBC query
per range, run in parallel by the executors), cast to the declared schema and united into one
company-partitioned table. Each range is read once. Values that cannot be typed are never dropped silently: such rows are split off into a
quarantine table that lists them, and the job can be told to fail instead. After writing, row
counts per company are checked against the source counts. Credentials are passed as connection
properties at run time and never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.schemas import TABLES
from mostrador.session import staged

CO = "id_empresa"


def range_predicates(key: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """SQL predicates splitting ``key`` into ``num_partitions`` contiguous ranges (open ends)."""
    if num_partitions < 1 or upper < lower:
        raise ValueError("need num_partitions >= 1 and upper >= lower")
    step = max(1, -(-(upper - lower + 1) // num_partitions))
    cuts = list(range(lower + step, upper + 1, step))[: num_partitions - 1]
    preds, prev = [], None
    for c in cuts:
        preds.append(f"{key} < {c}" if prev is None else f"{key} >= {prev} AND {key} < {c}")
        prev = c
    preds.append(f"{key} >= {prev} OR {key} IS NULL" if prev is not None else "1 = 1")
    return preds


Load = Callable[..., DataFrame]


def jdbc_load(spark: SparkSession, url_for: Callable[[int | None], str], properties: dict[str, str]) -> Load:
    """Loads a table or a query in brackets from a company's database, one partition per predicate.

    ``url_for(None)`` is the central database, which registers the companies.
    """
    def load(company: int | None, source: str, predicates: list[str] | None = None) -> DataFrame:
        more = {"predicates": predicates} if predicates else {}
        return spark.read.jdbc(url_for(company), source, properties=properties, **more)
    return load


class TenantSource:
    """One table in the databases of all companies, reached through ``load(company, source, predicates)``."""

    def __init__(self, load: Load, table: str, key: str, registry: str = "empresas"):
        self.load, self.table, self.key, self.registry = load, table, key, registry

    def companies(self) -> list[int]:
        """Ids of the companies that the central database registers."""
        found = self.load(None, f"(SELECT DISTINCT {CO} FROM {self.registry}) companies").collect()
        return sorted(int(r[0]) for r in found if r[0] is not None)

    def extents(self, companies: Iterable[int]) -> dict[int, tuple[int, int, int]]:
        """Least key, greatest key and rows of each company: one row from every database, in one Spark job."""
        query = f"(SELECT MIN({self.key}) lo, MAX({self.key}) hi, COUNT(*) n FROM {self.table}) extent"
        ends = [self.load(co, query).selectExpr(f"{co}L AS company", "CAST(lo AS long)", "CAST(hi AS long)", "CAST(n AS long)")
                for co in companies]
        return {r[0]: (r[1] or 0, r[2] or 0, r[3]) for r in reduce(DataFrame.union, ends).collect()} if ends else {}

    def read(self, company: int, predicates: list[str]) -> DataFrame:
        return self.load(company, self.table, predicates)


def extract_source(spark: SparkSession, source: TenantSource, output: str, num_partitions: int = 8,
                   fail_on_bad_rows: bool = False) -> DataFrame:
    """Extract the source's table for every company that it registers; return the counts per company.

    Raises when the rows written and quarantined differ from what a database counted beforehand. Companies
    whose table is empty take part with no rows.
    """
    extents = source.extents(source.companies())
    filled = [co for co, (_, _, rows) in extents.items() if rows]
    counts = extract_tenant_table(spark, source.table, filled, source.read, source.key, lambda co: extents[co][:2], output,
                                  num_partitions, fail_on_bad_rows)
    check_counts(counts, spark.createDataFrame([(co, extents[co][2]) for co in filled], f"{CO} long, source long"))
    return counts


def flagged_rows(raw: DataFrame, name: str, company: int | None) -> DataFrame:
    """Rows typed as declared; ``_failed`` marks those with a value that could not be typed.

    ``company`` sets ``id_empresa`` for a per-company source; ``None`` keeps the source's column.
    """
    schema: T.StructType = TABLES[name]
    cols, bad = [], []
    for f in schema.fields:
        if f.name == CO and company is not None:
            cols.append(F.lit(company).cast("long").alias(CO))
            continue
        if f.name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        cast = src.try_cast(f.dataType) if not isinstance(f.dataType, T.StringType) \
            else src.cast("string")
        cols.append(cast.alias(f.name))
        bad.append(src.isNotNull() & cast.isNull())
    failed = F.lit(False)
    for b in bad:
        failed = failed | b
    return raw.select(*cols, failed.alias("_failed"),
                      F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in raw.columns]))
                      .alias("_source_row"))


def split_failed(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows)."""
    good = flagged.where(~F.col("_failed")).drop("_failed", "_source_row")
    quarantine = flagged.where(F.col("_failed")).select(CO, F.col("_source_row").alias("row"))
    return good, quarantine


def typed(raw: DataFrame, name: str, company: int | None) -> tuple[DataFrame, DataFrame]:
    """(rows typed as declared, rows with a value that could not be typed)."""
    return split_failed(flagged_rows(raw, name, company))


def extract_tenant_table(spark: SparkSession, name: str, companies: Iterable[int],
                         read: Callable[[int, list[str]], DataFrame], key: str,
                         bounds: Callable[[int], tuple[int, int]], output: str,
                         num_partitions: int = 8, fail_on_bad_rows: bool = False) -> DataFrame:
    """Extract ``name`` for every company into ``output`` (Parquet, partitioned by company).

    Returns the per-company counts (source, written, quarantined); raises when they disagree.
    """
    parts = [flagged_rows(read(co, range_predicates(key, *bounds(co), num_partitions)), name, co) for co in companies]
    if not parts:
        raise ValueError("no companies to extract")
    # Written once before it is split, so no database is read twice.
    data, quarantine = split_failed(staged(reduce(DataFrame.unionByName, parts), f"extract-{name}"))
    return write_extract(spark, name, data, quarantine, output, fail_on_bad_rows)


def write_extract(spark: SparkSession, name: str, data: DataFrame, quarantine: DataFrame,
                  output: str, fail_on_bad_rows: bool = False) -> DataFrame:
    """Write typed rows (partitioned by company) and quarantined rows; return per-company counts."""
    data.write.mode("overwrite").partitionBy(CO).parquet(f"{output}/data")
    quarantine.write.mode("overwrite").parquet(f"{output}/quarantine")
    written = spark.read.schema(TABLES[name]).parquet(f"{output}/data")
    q_back = spark.read.parquet(f"{output}/quarantine")
    counts = (written.groupBy(CO).agg(F.count("*").alias("written"))
              .join(q_back.groupBy(CO).agg(F.count("*").alias("quarantined")), CO, "full")
              .fillna(0, ["written", "quarantined"]))
    has_bad = counts.where(F.col("quarantined") > 0).limit(1).count()
    if fail_on_bad_rows and has_bad:
        raise ValueError(f"rows that cannot be typed were found; see {output}/quarantine")
    return counts


def check_counts(counts: DataFrame, source_counts: DataFrame) -> None:
    """Raise when written + quarantined rows differ from the source count of any company."""
    diff = (source_counts.join(counts, CO, "full").fillna(0)
            .where(F.col("source") != F.col("written") + F.col("quarantined")))
    if diff.limit(1).count():
        raise ValueError("per-company row counts differ from the source")
