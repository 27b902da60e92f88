"""Order proposals from stock limits and the quantity that open orders will still bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.backoffice import INTERNAL_ORDER, PURCHASE_ORDER

CO = "id_empresa"
STOCK = [CO, "id_sucursal", "id_producto"]


def on_order(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantity not yet delivered per branch and product over active, non-void order documents.

    Returned quantity stands for delivered quantity, whatever its sign. A line without quantity is left out.
    """
    orders = headers.where(F.col("tipoDocumento").isin(PURCHASE_ORDER, INTERNAL_ORDER) & (F.col("es_nula") == 0)
                           & (F.col("es_activo") == 1)).select(CO, "id_transacion", "id_sucursal")
    still_open = F.col("cantidad") - F.abs(F.coalesce("cantidad_develta", F.lit(0)))
    return (lines.where("cantidad IS NOT NULL").select(CO, "id_transacion", "id_producto", still_open.alias("open"))
            .join(orders, [CO, "id_transacion"]).groupBy(*STOCK).agg(F.sum("open").alias("on_order")))


def replenishment_plan(branch_rows: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One proposal per active branch row that is at or below its minimum, filled up to its maximum.

    Stock counts together with what is on order; missing stock counts as 0 and negative stock as it is. Rows
    without a minimum or maximum, or already at the maximum, get no proposal. Sums are exact decimals.
    """
    number = lambda c: F.col(c).cast("double").alias(c)
    stock = branch_rows.where((F.col("es_activo") == 1) & F.col("stock_minino").isNotNull() & F.col("stock_maximo").isNotNull())
    return (stock.join(on_order(headers, lines), STOCK, "left")
            .withColumn("on_order", F.coalesce("on_order", F.lit(0)))
            .withColumn("available", F.coalesce("existencias", F.lit(0)) + F.col("on_order"))
            .where("available <= stock_minino AND available < stock_maximo")
            .withColumn("order_quantity", F.col("stock_maximo") - F.col("available"))
            .withColumn("order_cost", F.col("order_quantity").cast("double") * F.col("precio_compra").cast("double"))
            .select(CO, "id", "id_sucursal", "id_producto", "id_proveedor", number("on_order"), number("available"),
                    number("order_quantity"), "order_cost"))
