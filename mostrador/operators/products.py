"""Products compared with each other: entered twice in one company, or sold by several."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.graph import components

CO = "id_empresa"


def plain_text(column: str) -> Column:
    """Lower-case text without white space around it and with one space for each run within."""
    return F.trim(F.lower(F.regexp_replace(column, r"\s+", " ")))


def duplicate_products(products: DataFrame) -> DataFrame:
    """Products of a company that share a name, a sku or a barcode, directly or through others.

    Returns each with the lowest product of its group and the group's size. Every product of a value is linked to
    the lowest one with that value, so a value that very many share costs one link for each.
    """
    node = F.struct(CO, "id_producto")
    names = [F.struct(F.lit(c).alias("kind"), plain_text(c).alias("value")) for c in ("nombre", "sku", "codigo_barras")]
    named = (products.select(CO, node.alias("a"), F.explode(F.array(*names)).alias("name"))
             .select(CO, "a", "name.*").where("value != ''"))
    lowest = named.groupBy(CO, "kind", "value").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = components(named.join(lowest, [CO, "kind", "value"]).select("a", "b"))
    groups = found.groupBy("component").agg(F.count("*").alias("productos"))
    return found.join(groups, "component").select(f"node.{CO}", "node.id_producto", F.col("component.id_producto").alias("id_grupo"), "productos")


def price_benchmark(products: DataFrame, branch_rows: DataFrame) -> DataFrame:
    """Each company's mean price of an article beside the median price of the other companies.

    An article is a product name. Prices count in active branch rows. The median without a company's own price
    lies among the two or three middle prices of all companies, so only these are gathered.
    """
    names = products.select(CO, "id_producto", plain_text("nombre").alias("articulo")).where("articulo != ''")
    prices = (branch_rows.where((F.col("es_activo") == 1) & F.col("precio_venta").isNotNull())
              .select(CO, "id_producto", "precio_venta").join(names, [CO, "id_producto"]).groupBy(CO, "articulo")
              .agg((F.sum("precio_venta").cast("double") / F.count("*")).alias("price")))
    placed = prices.withColumn("i", F.row_number().over(Window.partitionBy("articulo").orderBy("price", CO)))
    sizes = prices.groupBy("articulo").agg(F.count("*").alias("m")).where("m > 1")
    # Twice the distance from the middle of all prices: below 0 for the lower half.
    side = 2 * F.col("i") - F.col("m") - 1
    placed = placed.join(sizes, "articulo").withColumn("side", side)
    middle = placed.where(F.abs("side") <= 2).groupBy("articulo").agg(F.sort_array(F.collect_list("price")).alias("mid"))
    mid = lambda k: F.element_at("mid", k)
    others = (F.when(F.col("m") % 2 == 0, F.when(F.col("side") < 0, mid(2)).otherwise(mid(1)))
              .when(F.col("side") < 0, (mid(2) + mid(3)) / 2).when(F.col("side") > 0, (mid(1) + mid(2)) / 2)
              .otherwise((mid(1) + mid(3)) / 2))
    return (placed.join(middle, "articulo").withColumn("market_price", others)
            .select(CO, "articulo", "price", (F.col("m") - 1).alias("others"), "market_price",
                    F.try_divide("price", "market_price").alias("ratio")))
