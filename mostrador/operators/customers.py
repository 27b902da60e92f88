"""Which known customers will buy again, learned from how earlier customers came back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.clock import local_literal
from mostrador.operators.sales import is_sale

CUSTOMER = ["id_empresa", "id_cliente"]
ANONYMOUS = 1
# Customers that the overall share counts as in each group, so that small groups stay near it.
STEADY = 10


def known_purchases(headers: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Purchases of each known customer before ``start``, and whether one follows within ``days`` days."""
    end = local_literal(dt.datetime.combine(start + dt.timedelta(days), dt.time()))
    before = F.col("fecha_registro") < local_literal(dt.datetime.combine(start, dt.time()))
    return (headers.where(is_sale() & (F.col("id_cliente") != ANONYMOUS) & (F.col("fecha_registro") < end))
            .groupBy(*CUSTOMER).agg(F.count_if(before).alias("purchases"), F.bool_or(~before).alias("returned")).where("purchases > 0"))


def customer_return(headers: DataFrame, start: dt.date, days: int = 60) -> DataFrame:
    """Chance that each known customer buys within ``days`` days from ``start``, beside what happened.

    Customers with about as many purchases form a group, in steps of half a doubling. The chance is the share of
    the group that came back in the same number of days just before ``start``, drawn towards the share of all
    customers where the group is small. Nothing from ``start`` on is used for it. Without earlier customers it
    is 0.5.
    """
    group = F.floor(2 * F.log2("purchases")).alias("_group")
    past = known_purchases(headers, start - dt.timedelta(days), days).select("*", group)
    came = F.col("returned").cast("double")
    overall = past.agg(F.avg(came)).first()[0]
    overall = 0.5 if overall is None else overall
    learned = past.groupBy("_group").agg(((F.sum(came) + STEADY * overall) / (F.count("*") + STEADY)).alias("chance"))
    return (known_purchases(headers, start, days).select("*", group).join(learned, "_group", "left")
            .select(*CUSTOMER, "purchases", "returned", F.coalesce("chance", F.lit(overall)).alias("probability")))
