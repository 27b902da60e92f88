"""Products bought together, counted over whole sales tickets.

Two tickets in common are needed, so products on a single ticket leave before any pairs are built. A
ticket's products are then dealt into blocks of bounded size, and each pair of blocks forms its pairs in a
group of its own: a ticket with very many products is spread over many tasks, and none is cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.sales import is_sale

CO = "id_empresa"
TICKET = [CO, "id_transacion"]
PRODUCT = [CO, "id_producto"]
BLOCK = 256


def baskets(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product once per sales ticket; a ticket without lines has none."""
    sales = headers.where(is_sale()).select(*TICKET)
    return lines.select(*TICKET, "id_producto").join(sales, TICKET, "left_semi").distinct()


def ticket_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair ``product_a < product_b`` of each ticket, once per ticket.

    ``items`` holds a product once per ticket. With B blocks on a ticket, each product joins the B groups
    that its block forms with every block, so a group holds about two blocks of products at most.
    """
    sizes = items.groupBy(*TICKET).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id_producto"), F.col("blocks")).cast("int")
    in_block = lambda side: F.collect_list(F.when(F.col("own") == F.col(side), F.col("id_producto")))
    grouped = (items.join(sizes, TICKET).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
               .groupBy(*TICKET, "low", "high").agg(in_block("low").alias("a"), in_block("high").alias("b")))
    # Within one block each pair would show twice, so only the greater partner is taken there.
    partners = F.when(F.col("low") == F.col("high"), F.filter("b", lambda p: p > F.col("one"))).otherwise(F.col("b"))
    return (grouped.select(CO, F.explode("a").alias("one"), "b", "low", "high").select(CO, "one", F.explode(partners).alias("two"))
            .select(CO, F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b")))


def bought_together(headers: DataFrame, lines: DataFrame, min_tickets: int = 2) -> DataFrame:
    """Pairs of products on at least ``min_tickets`` common tickets of a company, with their lift.

    ``lift`` is how many times more common tickets a pair has than it would by chance, given how many
    tickets hold each of the two. All branches and dates of a company count together. A company or a pair
    below ``min_tickets`` gives no rows.
    """
    items = baskets(headers, lines)
    tickets = items.groupBy(*TICKET).agg(F.lit(1)).groupBy(CO).agg(F.count("*").alias("n"))
    counts = items.groupBy(*PRODUCT).agg(F.count("*").alias("held")).where(F.col("held") >= min_tickets)
    pairs = (ticket_pairs(items.join(counts.select(*PRODUCT), PRODUCT, "left_semi"))
             .groupBy(CO, "product_a", "product_b").agg(F.count("*").alias("tickets"))
             .where(F.col("tickets") >= min_tickets))
    held = lambda side: counts.select(CO, F.col("id_producto").alias(f"product_{side}"), F.col("held").alias(f"tickets_{side}"))
    lift = F.col("tickets") * F.col("n") / (F.col("tickets_a").cast("double") * F.col("tickets_b"))
    return (pairs.join(held("a"), [CO, "product_a"]).join(held("b"), [CO, "product_b"]).join(tickets, CO)
            .select(CO, "product_a", "product_b", "tickets", "tickets_a", "tickets_b", lift.alias("lift")))
