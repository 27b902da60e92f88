"""Sales figures of every company: monthly totals with all subtotals, and the tax that sales contain."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.sales import is_sale
from mostrador.session import staged

CO = "id_empresa"
BY = ["id_sucursal", "id_categoria", "mes"]
LEVELS = [list(c) for n in range(len(BY) + 1) for c in combinations(BY, n)]
SUMS = ["tickets", "customers", "units", "revenue", "cost"]
ANONYMOUS = 1


def month(column: str) -> Column:
    return F.trunc(column, "month")


def sold_lines(headers: DataFrame, lines: DataFrame, *more: str) -> DataFrame:
    """Lines of valid sales with branch, customer and month of their header, and ``n``, the quantity net of returns."""
    h = headers.where(is_sale()).select(CO, "id_transacion", "id_sucursal", "id_cliente", month("fecha_registro").alias("mes"))
    n = F.col("cantidad").cast("double") - F.abs(F.col("cantidad_develta").cast("double"))
    return lines.select(CO, "id_transacion", "cantidad", *more, n.alias("n")).join(h, [CO, "id_transacion"])


def prorated(amount: str) -> Column:
    """The part of a line's amount that its net quantity stands for."""
    return F.try_divide(F.col(amount).cast("double"), F.col("cantidad").cast("double")) * F.col("n")


def _by_level(rows: DataFrame, levels: list[list[str]], **sums: Column) -> DataFrame:
    """Sums at each level, with a flag for every attribute that the level groups by; further sums are 0."""
    flags = [(F.grouping(c) == 0).alias(f"by_{c}") for c in BY]
    blank = [F.lit(0).alias(c) for c in SUMS if c not in sums]
    return (rows.groupingSets([[CO, *level] for level in levels], CO, *BY)
            .agg(*flags, *(c.alias(name) for name, c in sums.items())).select("*", *blank)
            .select(CO, *(f"by_{c}" for c in BY), *BY, *SUMS))


def sales_summary(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Figures of each company by branch, category and month, at all eight levels of detail.

    Tickets and known customers count once in each row. The joined lines are summed to one row per ticket and
    category first. From there amounts and tickets add up to every level; only customers, who come back in other
    months and branches, are counted anew at each.
    """
    category = products.select(CO, "id_producto", "id_categoria")
    tickets = staged(sold_lines(headers, lines, "id_producto", "total", "costo").join(category, [CO, "id_producto"], "left")
                     .groupBy(CO, *BY, "id_transacion", "id_cliente")
                     .agg(F.sum("n").alias("units"), F.sum(prorated("total")).alias("revenue"), F.sum(prorated("costo")).alias("cost")),
                     "ticket-categories")
    with_category, without = ([level for level in LEVELS if ("id_categoria" in level) == side] for side in (True, False))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    amounts = {c: total(c) for c in ("units", "revenue", "cost")}
    whole = tickets.groupBy(CO, "id_sucursal", "mes", "id_transacion").agg(F.lit(None).cast("long").alias("id_categoria"))
    known = tickets.where(F.col("id_cliente") != ANONYMOUS).select(CO, *BY, "id_cliente").distinct()
    parts = [_by_level(tickets, with_category, tickets=F.count("*"), **amounts), _by_level(tickets, without, **amounts),
             _by_level(whole, without, tickets=F.count("*")), _by_level(known, LEVELS, customers=F.count_distinct("id_cliente"))]
    row = reduce(DataFrame.unionByName, parts).groupBy(CO, *(f"by_{c}" for c in BY), *BY).agg(*(F.sum(c).alias(c) for c in SUMS))
    return row.select(CO, F.col("by_id_sucursal").alias("by_branch"), F.col("by_id_categoria").alias("by_category"),
                      F.col("by_mes").alias("by_month"), *BY, *SUMS)


PER_UNIT = 2


def tax_return(headers: DataFrame, lines: DataFrame, branch_rows: DataFrame, taxes: DataFrame, branches: DataFrame) -> DataFrame:
    """Tax contained in each company's sales, net of returns, per month and tax.

    A tax is a percentage that the amount includes or a value per unit. Branches that sell without tax contain
    none. Both kinds grow in proportion to amount and quantity, so lines are summed per branch row before its tax
    is looked up. Lines without an amount count in ``lines`` only.
    """
    amount = prorated("total")
    sold = (sold_lines(headers, lines, "id_producto_sucursal", "total").withColumn("amount", amount)
            .groupBy(CO, "mes", "id_sucursal", "id_producto_sucursal")
            .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"), F.sum(F.when(F.col("amount").isNotNull(), F.col("n"))).alias("n")))
    row = branch_rows.select(CO, F.col("id").alias("id_producto_sucursal"), F.col("id_impuesto").alias("tax_id"))
    tax = taxes.select(CO, F.col("id_impuesto").alias("tax_id"), "id_impuesto", "tipo_impuesto", F.col("valor_impuesto").cast("double").alias("v"))
    untaxed = (F.col("vender_con_impuestos") == 0) & F.col("vender_impuestos_agregado").isin(0, 1)
    branch = branches.select(CO, "id_sucursal", untaxed.alias("untaxed"))
    part = F.when(F.col("tipo_impuesto") == PER_UNIT, F.col("v") * F.col("n")).otherwise(
        F.col("amount") - F.col("amount") / (1 + F.col("v") / 100))
    part = F.when((F.col("v") > 0) & ~F.coalesce("untaxed", F.lit(False)), part)
    return (sold.join(row, [CO, "id_producto_sucursal"], "left").join(tax, [CO, "tax_id"], "left")
            .join(branch, [CO, "id_sucursal"], "left").groupBy(CO, "mes", "id_impuesto")
            .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sales"),
                 F.coalesce(F.sum(part), F.lit(0.0)).alias("tax")))
