"""How full each parking branch was: entries, exits and the daily peak of vehicles inside.

An entrance leaves a plate inside and an exit leaves it outside, whatever came before. So an event starts or
ends a stay exactly when the plate's event before it was of the other kind, and no state has to be carried
from event to event. Both the search for the event before and the count of vehicles inside run per day, with
what earlier days left over carried in as one row a day: neither a plate seen in every other event nor a busy
branch is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.clock import to_local
from mostrador.functions.text import normalize_plate
from mostrador.operators.parking import ENTRANCE

BRANCH = ["id_empresa", "id_sucursal"]
DAY = [*BRANCH, "dia"]


def gate_passages(events: DataFrame) -> DataFrame:
    """Gate events with local time, day and whether they are entrances.

    Repeated rows stay: a copy follows its original directly, and a second event of the same kind changes
    nothing.
    """
    at = to_local("ts")
    return events.where(F.col("kind") == "gate").select(
        "event_id", *BRANCH, normalize_plate("plate").alias("plate"), at.alias("at"), F.to_date(at).alias("dia"),
        F.coalesce(F.col("doorway") == ENTRANCE, F.lit(False)).alias("entrance"))


def stay_changes(passages: DataFrame) -> DataFrame:
    """The passages that start (``change`` 1) or end (-1) a stay."""
    order = ["at", "event_id"]
    day = Window.partitionBy(*BRANCH, "plate", "dia").orderBy(*order)
    edge = F.col("before").isNull() | F.lead("entrance").over(day).isNull()
    marked = passages.withColumn("before", F.lag("entrance").over(day)).withColumn("edge", edge)
    # The first passage of a day follows the last one of an earlier day; these few are compared across days.
    across = Window.partitionBy(*BRANCH, "plate", F.when(~F.col("edge"), F.col("dia"))).orderBy(*order)
    inside = F.coalesce("before", F.lag("entrance").over(across), F.lit(False))
    return (marked.withColumn("inside", inside).where(F.col("entrance") != F.col("inside"))
            .select(*DAY, "at", F.when(F.col("entrance"), 1).otherwise(-1).alias("change")))


def parking_occupancy(events: DataFrame) -> DataFrame:
    """Vehicles entering, leaving and most inside at once, per branch and local day.

    Days run without gaps from a branch's first stay to its last gate event; branches without stays have
    no rows. A stay covers its start but not its end, so one that ends as it starts never adds to the peak.
    Stays that never end stay inside.
    """
    passages = gate_passages(events)
    changes = stay_changes(passages)
    moments = changes.groupBy(*DAY, "at").agg(F.sum("change").alias("net"), F.count_if(F.col("change") == 1).alias("entries"),
                                              F.count_if(F.col("change") == -1).alias("exits"))
    so_far = Window.partitionBy(*DAY).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # What earlier days left inside counts for the peak unless it already changed at midnight.
    midnight = F.min("at") == F.col("dia").cast("timestamp_ntz")
    days = (moments.withColumn("level", F.sum("net").over(so_far)).groupBy(*DAY)
            .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"), F.sum("net").alias("net"),
                 F.greatest(F.max("level"), F.when(~midnight, 0)).alias("top")))
    span = (days.groupBy(*BRANCH).agg(F.min("dia").alias("first"))
            .join(passages.groupBy(*BRANCH).agg(F.max("dia").alias("last")), BRANCH))
    calendar = span.select(*BRANCH, F.explode(F.sequence("first", "last")).alias("dia"))
    earlier = Window.partitionBy(*BRANCH).orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    return (calendar.join(days, DAY, "left")
            .withColumn("carried", F.coalesce(F.sum("net").over(earlier), zero))
            .select(*DAY, F.coalesce("entries", zero).alias("entries"), F.coalesce("exits", zero).alias("exits"),
                    (F.col("carried") + F.coalesce("top", zero)).alias("peak")))
