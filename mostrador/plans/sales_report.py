"""Sales report: one row per valid sales line with customer, supplier, product and net amounts.

Answers for every company and branch at once. The range guard runs on the driver before any Spark
work. Header filters (type, void flag, date range) are pushed to the header scan; the header-line
join is the only large shuffle, and the dimension joins are left to the planner, which broadcasts
a dimension only while its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.sales import check_report_range, net_amounts, valid_sale_in_range

REPORT_COLUMNS = [
    "id_empresa", "id_sucursal", "id_transacion", "id_detalle_transacion", "fecha_registro",
    "n_transacion", "nFactura", "numeracion", "medio_pago", "id_producto", "descripcion",
    "presentacion", "equivalencia", "precio_venta", "json", "cantidad", "total_neto", "costo",
    "costo_actual", "id_cliente", "nombre_cliente", "identificacion", "alias", "direccion",
    "ciudad", "departamento", "pais", "id_tipo_cliente", "id_proveedor", "provedor",
    "nombre_categoria", "nombre_marca",
]


def sales_report(headers: DataFrame, lines: DataFrame, products: DataFrame,
                 branch_rows: DataFrame, parties: DataFrame, categories: DataFrame,
                 brands: DataFrame, d1: dt.date | str, d2: dt.date | str) -> DataFrame:
    """Valid sales lines of ``d1``..``d2`` (both inclusive) with their dimensions and net amounts.

    Raises ``ValueError`` for a range spanning more than six calendar months.
    """
    a, b = check_report_range(d1, d2)
    h = headers.where(valid_sale_in_range(a, b)).select(
        "id_empresa", "id_transacion", "id_sucursal", "id_cliente", "n_transacion", "nFactura",
        "numeracion", "medio_pago")
    l = lines.select("id_empresa", "id_detalle_transacion", "id_transacion", "id_producto",
                     "id_producto_sucursal", "fecha_registro", "descripcion", "presentacion",
                     "equivalencia", "precio_venta", "json", F.col("cantidad").alias("q"),
                     F.col("cantidad_develta").alias("r"), F.col("total").alias("t"),
                     F.col("costo").alias("c"))
    p = products.select("id_empresa", "id_producto", "id_categoria", "id_marca")
    ps = branch_rows.select("id_empresa", F.col("id").alias("id_producto_sucursal"),
                            F.col("costo").alias("costo_sucursal"), "id_proveedor")
    sup = parties.select("id_empresa", F.col("id_cliente").alias("id_proveedor"),
                         F.col("nombre_cliente").alias("provedor"))
    cus = parties.select("id_empresa", "id_cliente", "nombre_cliente", "identificacion", "alias",
                         "direccion", "ciudad", "departamento", "pais", "id_tipo_cliente")
    cat = categories.select("id_empresa", "id_categoria", "nombre_categoria")
    br = brands.select("id_empresa", "id_marca", "nombre_marca")
    j = (l.join(h, ["id_empresa", "id_transacion"])
         .join(p, ["id_empresa", "id_producto"])
         .join(ps, ["id_empresa", "id_producto_sucursal"])
         .join(sup, ["id_empresa", "id_proveedor"])
         .join(cus, ["id_empresa", "id_cliente"])
         .join(cat, ["id_empresa", "id_categoria"])
         .join(br, ["id_empresa", "id_marca"]))
    amounts = net_amounts(F.col("q"), F.col("r"), F.col("t"), F.col("c"), F.col("costo_sucursal"))
    j = (j.withColumn("cantidad", amounts["cantidad_neta"])
         .withColumn("total_neto", amounts["total_neto"])
         .withColumn("costo", amounts["costo_neto"])
         .withColumn("costo_actual", amounts["costo_actual"])
         .withColumn("equivalencia", F.col("equivalencia").cast("double"))
         .withColumn("precio_venta", F.col("precio_venta").cast("double")))
    return j.select(*REPORT_COLUMNS)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as Parquet partitioned by company and branch.

    Rebalancing gathers a branch's rows in few tasks, and so in few files, and splits large branches.
    """
    report.hint("rebalance", "id_empresa", "id_sucursal").write.mode("overwrite").partitionBy("id_empresa", "id_sucursal").parquet(path)
