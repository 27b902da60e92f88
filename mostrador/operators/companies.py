"""Company hierarchy operators over the control database's companies table.

``companies`` columns: ``id_empresa, id_empresa_padre, id_sucursal`` (the branch of the parent a
child company is registered for), ``nombre_empresa, nit_empresa, alias, ciudad, departamento,
pais, es_activo, es_multi_empresa``. Hierarchies are followed one level with self-joins; "first"
member always means the lowest company id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CO = "id_empresa"
PROFILE = ["nombre_empresa", "nit_empresa", "alias", "ciudad", "departamento", "pais"]


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def active_companies(companies: DataFrame) -> DataFrame:
    return companies.where(F.col("es_activo") == 1).select(CO, "nombre_empresa")


def _children(companies: DataFrame, active_only: bool = True) -> DataFrame:
    c = companies.where(F.col("id_empresa_padre").isNotNull())
    if active_only:
        c = c.where(F.col("es_activo") == 1)
    return c


def company_profile(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Profile shown for each company and branch: a multi-company root's first child registered for
    the branch replaces it when that child has a non-blank name and tax id."""
    keys = branches.select(CO, "id_sucursal").distinct()
    root = companies.select(CO, "es_multi_empresa", *PROFILE)
    kid = (_children(companies, active_only=False)
           .groupBy(F.col("id_empresa_padre").alias(CO), "id_sucursal")
           .agg(F.min_by(F.struct(F.col(CO).alias("id_hija"), *PROFILE), CO).alias("k")))
    j = keys.join(root, CO).join(kid, [CO, "id_sucursal"], "left")
    use = (F.col("es_multi_empresa") == 1) & ~_blank("k.nombre_empresa") & ~_blank("k.nit_empresa")
    return j.select(CO, "id_sucursal",
                    F.when(use, F.col("k.id_hija")).otherwise(F.col(CO)).alias("id_empresa_perfil"),
                    *[F.when(use, F.col(f"k.{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE])


def branch_company(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Owning company of each branch: for an active multi-company root, its first active member
    (itself or a child) registered for the branch; otherwise the company itself. Descriptive fields
    come from the requested company. An inactive or unknown company gives no row."""
    keys = branches.select(CO, "id_sucursal").distinct()
    root = companies.where(F.col("es_activo") == 1).select(CO, "es_multi_empresa", *PROFILE)
    selfs = companies.where(F.col("es_activo") == 1).select(CO, "id_sucursal",
                                                             F.col(CO).alias("member"))
    kids = _children(companies).select(F.col("id_empresa_padre").alias(CO), "id_sucursal",
                                       F.col(CO).alias("member"))
    owner = (selfs.unionByName(kids).where(F.col("id_sucursal").isNotNull())
             .groupBy(CO, "id_sucursal").agg(F.min("member").alias("member")))
    j = keys.join(root, CO).join(owner, [CO, "id_sucursal"], "left")
    resolved = F.when(F.col("es_multi_empresa") == 1, F.coalesce(F.col("member"), F.col(CO))) \
        .otherwise(F.col(CO))
    return j.select(CO, "id_sucursal", resolved.alias("id_empresa_hija"), *PROFILE)


def branch_currency(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """``branch_company`` plus branch name, decimals, rounding and currency symbol read from the
    resolved company's own branch table."""
    bc = branch_company(companies, branches)
    own = branches.select(F.col(CO).alias("id_empresa_hija"), "id_sucursal", "nombre_sucursal",
                          "digitos_decimales", "reondeoTotales", "simbolo_moneda")
    return bc.join(own, ["id_empresa_hija", "id_sucursal"], "left").select(
        CO, "id_sucursal", "id_empresa_hija", "nombre_empresa", "nit_empresa", "nombre_sucursal",
        "digitos_decimales", "reondeoTotales", "simbolo_moneda")


def company_family(companies: DataFrame) -> DataFrame:
    """One row per tax id among each company (active or not) and its active children."""
    selfs = companies.select(F.col(CO).alias("id_raiz"), F.col(CO).alias("member"),
                             "nit_empresa", "nombre_empresa")
    kids = _children(companies).select(F.col("id_empresa_padre").alias("id_raiz"),
                                       F.col(CO).alias("member"), "nit_empresa", "nombre_empresa")
    return (selfs.unionByName(kids).where(F.col("nit_empresa").isNotNull())
            .groupBy("id_raiz", "nit_empresa")
            .agg(F.min_by(F.struct("member", "nombre_empresa"), "member").alias("m"))
            .select(F.col("id_raiz").alias(CO), "nit_empresa",
                    F.col("m.member").alias("id_empresa_nit"),
                    F.col("m.nombre_empresa").alias("nombre_empresa")))
