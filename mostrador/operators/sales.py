"""Sales-side operators: valid headers, line joins, net-of-returns amounts and daily demand.

Every join and grouping carries ``id_empresa``: ids are local to a company. Headers and lines are
the two large tables; they are joined on ``(id_empresa, id_transacion)`` with a shuffle join after
both sides are filtered and pruned to the needed columns, so the Parquet scans read only those
columns and push the type, void and date predicates down. Daily amounts are summed as exact
decimals, so the result does not depend on partitioning or summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.clock import local_literal
from mostrador.functions.rounding import round_half_away

SALE_TYPES = (1, 9)
MAX_REPORT_MONTHS = 6


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def month_span(d1: dt.date, d2: dt.date) -> int:
    """Calendar months between two dates, counting year and month only."""
    return (d2.year - d1.year) * 12 + d2.month - d1.month


def check_report_range(d1: dt.date | str, d2: dt.date | str,
                       max_months: int = MAX_REPORT_MONTHS) -> tuple[dt.date, dt.date]:
    """Reject an inverted range or one spanning more than ``max_months`` calendar months."""
    a, b = _date(d1), _date(d2)
    if a > b:
        raise ValueError(f"date range starts after it ends: {a} > {b}")
    if month_span(a, b) > max_months:
        raise ValueError(f"date range {a}..{b} spans more than {max_months} months")
    return a, b


def is_sale(header_type: Column | str = "tipoDocumento", void: Column | str = "es_nula") -> Column:
    """Type 1 or 9 and not void; a null void flag is not 0, so it fails."""
    t = F.col(header_type) if isinstance(header_type, str) else header_type
    v = F.col(void) if isinstance(void, str) else void
    return t.isin(*SALE_TYPES) & (v == 0)


def valid_sale_in_range(d1: dt.date | str, d2: dt.date | str) -> Column:
    """Sale header registered from ``d1`` 00:00 to before ``d2`` + 1 day 00:00."""
    a, b = _date(d1), _date(d2)
    start = dt.datetime.combine(a, dt.time())
    end = dt.datetime.combine(b + dt.timedelta(days=1), dt.time())
    return (is_sale() & (F.col("fecha_registro") >= local_literal(start))
            & (F.col("fecha_registro") < local_literal(end)))


def valid_sales(headers: DataFrame, d1: dt.date | str, d2: dt.date | str) -> DataFrame:
    """Sale headers registered from ``d1`` 00:00 to before ``d2`` + 1 day 00:00."""
    return (headers.where(valid_sale_in_range(d1, d2))
            .select("id_empresa", "id_transacion", "id_sucursal", "id_cliente", "id_empleado",
                    "tipoDocumento", "fecha_registro", "total_neto"))


def sales_line_join(headers: DataFrame, lines: DataFrame, products: DataFrame,
                    branch_rows: DataFrame, parties: DataFrame, categories: DataFrame,
                    brands: DataFrame) -> DataFrame:
    """Lines inner-joined to header, product, branch row, supplier, customer, category and brand."""
    h = headers.select("id_empresa", "id_transacion", "id_sucursal", "tipoDocumento", "es_nula",
                       "id_cliente")
    l = lines.select("id_empresa", "id_detalle_transacion", "id_transacion", "id_producto",
                     "id_producto_sucursal", "fecha_registro", "cantidad", "cantidad_develta",
                     "total", "costo")
    p = products.select("id_empresa", "id_producto", "id_categoria", "id_marca")
    b = branch_rows.select("id_empresa", F.col("id").alias("id_producto_sucursal"),
                           F.col("costo").alias("costo_sucursal"), "id_proveedor")
    sup = parties.select("id_empresa", F.col("id_cliente").alias("id_proveedor"),
                         F.col("nombre_cliente").alias("provedor"))
    cus = parties.select("id_empresa", "id_cliente", "nombre_cliente")
    cat = categories.select("id_empresa", "id_categoria", "nombre_categoria")
    br = brands.select("id_empresa", "id_marca", "nombre_marca")
    j = (l.join(h, ["id_empresa", "id_transacion"])
         .join(p, ["id_empresa", "id_producto"])
         .join(b, ["id_empresa", "id_producto_sucursal"])
         .join(sup, ["id_empresa", "id_proveedor"])
         .join(cus, ["id_empresa", "id_cliente"])
         .join(cat, ["id_empresa", "id_categoria"])
         .join(br, ["id_empresa", "id_marca"]))
    return j.select("id_empresa", "id_detalle_transacion", "id_transacion", "id_sucursal",
                    "tipoDocumento", "es_nula", "fecha_registro", "id_producto", "cantidad",
                    "cantidad_develta", "total", "costo", "costo_sucursal", "id_proveedor",
                    "provedor", "id_cliente", "nombre_cliente", "nombre_categoria",
                    "nombre_marca")


def net_amounts(q: Column, r: Column, total: Column, cost: Column, branch_cost: Column,
                ) -> dict[str, Column]:
    """Net quantity (returns counted positive whatever their sign) and amounts prorated to it."""
    qd, rd = q.cast("double"), r.cast("double")
    n = qd - F.abs(rd)
    per_unit_total = F.try_divide(total.cast("double"), qd)
    per_unit_cost = F.try_divide(cost.cast("double"), qd)
    return {
        "cantidad_neta": n,
        "total_neto": per_unit_total * n,
        "costo_neto": per_unit_cost * n,
        "costo_actual": F.when(n.isNull(), F.lit(None).cast("double"))
                         .otherwise(F.coalesce(branch_cost.cast("double") * n, F.lit(0.0))),
    }


def net_of_returns(lines: DataFrame, branch_rows: DataFrame) -> DataFrame:
    """Every line with net quantity, prorated revenue and cost, and cost at the branch's cost."""
    b = branch_rows.select("id_empresa", F.col("id").alias("id_producto_sucursal"),
                           F.col("costo").alias("costo_sucursal"))
    j = lines.select("id_empresa", "id_detalle_transacion", "id_producto_sucursal", "cantidad",
                     "cantidad_develta", "total", "costo").join(
        b, ["id_empresa", "id_producto_sucursal"], "left")
    a = net_amounts(F.col("cantidad"), F.col("cantidad_develta"), F.col("total"),
                    F.col("costo"), F.col("costo_sucursal"))
    return j.select("id_empresa", "id_detalle_transacion",
                    *[c.alias(name) for name, c in a.items()])


def month_span_check(headers: DataFrame) -> DataFrame:
    """Per company and branch, the range of its header dates and whether it exceeds six months."""
    g = headers.groupBy("id_empresa", "id_sucursal").agg(
        F.to_date(F.min("fecha_registro")).alias("d1"),
        F.to_date(F.max("fecha_registro")).alias("d2"))
    months = ((F.year("d2") - F.year("d1")) * 12 + F.month("d2") - F.month("d1")).cast("int")
    return g.select("id_empresa", "id_sucursal", "d1", "d2", months.alias("months"),
                    (months > MAX_REPORT_MONTHS).alias("too_long"))


def counting_lines(headers: DataFrame, lines: DataFrame,
                   since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Lines whose header is a non-void sale; branch from the header, day from the line.

    ``since``/``until`` bound the line day (inclusive, exclusive) and reach the Parquet scan.
    """
    h = headers.where(is_sale()).select("id_empresa", "id_transacion", "id_sucursal")
    l = lines
    if since is not None:
        l = l.where(F.col("fecha_registro") >= local_literal(since))
    if until is not None:
        l = l.where(F.col("fecha_registro") < local_literal(until))
    l = l.select("id_empresa", "id_transacion", "id_producto", "fecha_registro", "cantidad",
                 "cantidad_develta", "total", "descuento_valor", "es_promocion")
    return (l.join(h, ["id_empresa", "id_transacion"])
            .withColumn("sale_date", F.to_date("fecha_registro")))


def first_sale_date(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Earliest counting line time per company, branch and product, over all history."""
    return (counting_lines(headers, lines)
            .groupBy("id_empresa", "id_sucursal", "id_producto")
            .agg(F.min("fecha_registro").alias("first_sale")))


def daily_sums(counted: DataFrame) -> DataFrame:
    """Exact per-day sums of counting lines; divisions and rounding are applied by the callers.

    Terms are decimals (``total / cantidad * n`` keeps six decimals), so sums are exact and
    independent of partitioning. A zero quantity makes that line's price and discount terms null.
    """
    n = F.col("cantidad") - F.col("cantidad_develta")
    price_term = F.try_divide(F.col("total"), F.col("cantidad")) * n
    disc_term = F.try_divide(F.col("descuento_valor"), F.col("cantidad")) * n
    return counted.groupBy("id_empresa", "id_sucursal", "id_producto", "sale_date").agg(
        F.sum(n).alias("units_raw"),
        F.sum(price_term).alias("revenue_raw"),
        F.sum(disc_term).alias("discount_raw"),
        F.sum("es_promocion").cast("long").alias("num_promotions"),
        F.count_if(F.col("descuento_valor") > 0).cast("long").alias("num_discounts"))


def finish_daily(sums: DataFrame) -> DataFrame:
    """Rounded units, revenue and unit-weighted averages from exact sums (zero divisor: null)."""
    u = F.col("units_raw")
    return sums.select(
        "id_empresa", "id_sucursal", "id_producto", "sale_date",
        round_half_away(u).alias("units"),
        round_half_away("revenue_raw").alias("revenue"),
        round_half_away(F.try_divide(F.col("revenue_raw"), u)).alias("avg_price"),
        round_half_away(F.try_divide(F.col("discount_raw"), u)).alias("avg_discount"),
        "num_promotions", "num_discounts")


def daily_sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per company, branch, product and day with counting lines: units, revenue, averages, counts."""
    return finish_daily(daily_sums(counting_lines(headers, lines)))


def to_features(daily: DataFrame) -> DataFrame:
    """Forecast shape: ``ds``/``y`` names, nulls as 0 and promotion/discount day flags."""
    z = F.lit(0.0)
    return daily.select(
        "id_empresa", "id_sucursal", "id_producto", F.col("sale_date").alias("ds"),
        F.coalesce("units", z).alias("y"),
        F.coalesce("revenue", z).alias("total_price"),
        F.coalesce("avg_price", z).alias("avg_price"),
        F.coalesce("avg_discount", z).alias("avg_discount"),
        F.coalesce("num_promotions", F.lit(0).cast("long")).alias("num_promotions"),
        F.coalesce("num_discounts", F.lit(0).cast("long")).alias("num_discounts"),
    ).withColumn("promotions_flag", (F.col("num_promotions") > 0).cast("int")) \
     .withColumn("discounts_flag", (F.col("num_discounts") > 0).cast("int"))


def demand_features(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Forecast-ready rows for every day with sales, all history."""
    return to_features(daily_sales(headers, lines))
