"""Payment-link intents: lookups, soft deletes, registration and settlement into receipts.

Intent state is derived, not mutated: a settled intent is one that has a receipt keyed by
``(id_empresa, codigo)``, so settling is an anti-join against existing receipts and replaying a
batch of gateway replies cannot create a second receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.codes import DEFAULT_SALT, payment_code
from mostrador.session import staged

CO = "id_empresa"
INTENT_COLUMNS = ["id", "id_empresa", "id_sucursal", "id_transaccion", "codigo", "valor", "url",
                  "x_gtm", "es_activo"]
RECEIPT_COLUMNS = ["id_empresa", "codigo", "id_sucursal", "id_transacion_erp", "transaction_id",
                   "id", "bank_id", "payment_medium_id", "cost_center_id", "employee_id",
                   "amount", "x_gtm", "gateway"]
# Account ids used when a branch has no gateway setting for the payment's gateway.
DEFAULT_ACCOUNT_ID = 1


def active_payment_intents(intents: DataFrame) -> DataFrame:
    return intents.where(F.col("es_activo") == 1).select(*INTENT_COLUMNS)


def lookup_by_transaction(active: DataFrame, keys: DataFrame) -> DataFrame:
    """Active intents of the requested ``(id_empresa, id_transaccion)`` pairs."""
    return active.join(keys.select(CO, "id_transaccion").distinct(), [CO, "id_transaccion"],
                       "left_semi")


def lookup_by_code(active: DataFrame, codes: DataFrame) -> DataFrame:
    return active.join(codes.select("codigo").distinct(), ["codigo"], "left_semi")


def deactivate_payment_intents(intents: DataFrame, ids: DataFrame
                               ) -> tuple[DataFrame, DataFrame]:
    """New snapshot with the requested ids inactive, and the affected-row count."""
    req = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    j = intents.join(req, ["id"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    snap = j.select(*[F.when(hit, F.lit(0)).otherwise(F.col(c)).alias(c) if c == "es_activo"
                      else F.col(c) for c in intents.columns])
    affected = j.agg(F.count_if(hit).alias("affected"))
    return snap, affected


def register_payment_intents(intents: DataFrame, requests: DataFrame, max_existing_id: int,
                             salt: str = DEFAULT_SALT) -> tuple[DataFrame, DataFrame]:
    """Reuse a transaction's active intent or insert one; returns (result rows, new snapshot).

    ``requests``: ``id_empresa, id_sucursal, id_transaccion, valor, url``; repeats of a company
    and transaction collapse to one (lowest branch). New intents get ids after
    ``max_existing_id`` in (company, transaction) order, numbered with per-range counts and
    offsets instead of one global window, and a code derived from the request (same request,
    same code).
    """
    req = (requests.groupBy(CO, "id_transaccion")
           .agg(F.min_by(F.struct("id_sucursal", "valor", "url"), "id_sucursal").alias("r"))
           .select(CO, "id_transaccion", "r.*"))
    active = (intents.where(F.col("es_activo") == 1).groupBy(CO, "id_transaccion")
              .agg(F.min_by(F.struct("id", "codigo"), "id").alias("a")))
    j = req.join(active, [CO, "id_transaccion"], "left")
    reused = j.where(F.col("a").isNotNull()).select(
        CO, "id_transaccion", F.col("a.id").alias("id"), F.col("a.codigo").alias("codigo"),
        F.lit(True).alias("reused"))
    new = j.where(F.col("a").isNull()).drop("a")
    new = _number(new, max_existing_id)
    new = new.withColumn("codigo", payment_code(CO, "id_transaccion", "id_sucursal", salt))
    inserted = new.select("id", CO, "id_sucursal", "id_transaccion", "codigo",
                          F.col("valor").cast("decimal(18,4)").alias("valor"), "url",
                          F.lit(None).cast("string").alias("x_gtm"), F.lit(1).alias("es_activo"))
    result = reused.unionByName(new.select(CO, "id_transaccion", "id", "codigo",
                                           F.lit(False).alias("reused")))
    return result, intents.select(*INTENT_COLUMNS).unionByName(inserted)


def _number(df: DataFrame, start_after: int, range_size: int = 1 << 16) -> DataFrame:
    """Consecutive ids after ``start_after`` in (company, transaction) order."""
    df = df.withColumn("_rng", F.floor(F.col("id_transaccion") / range_size))
    counts = df.groupBy(CO, "_rng").agg(F.count("*").alias("_n"))
    # Only the companies, one row each, are numbered in a single task.
    every = Window.orderBy(CO).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy(CO).agg(F.sum("_n").alias("_all")).select(
        CO, F.coalesce(F.sum("_all").over(every), F.lit(0)).alias("_start"))
    w = Window.partitionBy(CO).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).join(starts, CO).withColumn(
        "_off", F.col("_start") + F.col("_before"))
    w_in = Window.partitionBy(CO, "_rng").orderBy("id_transaccion")
    return (df.withColumn("_pos", F.row_number().over(w_in))
            .join(offsets.select(CO, "_rng", "_off"), [CO, "_rng"])
            .withColumn("id", (F.lit(start_after) + F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_rng", "_pos", "_off"))


def current_replies(status: DataFrame) -> DataFrame:
    """Latest gateway reply per company and code; on a tie in time an approved reply wins."""
    approved = (F.col("status") == "success") & (F.col("status_payment") == "APPROVED")
    reply = F.struct("status", "status_payment", "gateway", "transaction_id", "id", "amount", "ts")
    return (status.groupBy(CO, "codigo")
            .agg(F.max_by(reply, F.struct("ts", approved.cast("int"), "id")).alias("reply"))
            .select(CO, "codigo", "reply.*"))


def is_approved() -> F.Column:
    return (F.col("status") == "success") & (F.col("status_payment") == "APPROVED")


def gateway_accounts(settled: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Bank, payment method, cost centre and employee of each settled payment.

    ``settings``: ``id_empresa, id_sucursal, payment_gateways`` (array of structs with
    ``code, bank_id, payment_method_id, cost_center_id, employee_id``). The first entry whose code
    is the payment's gateway wins; with none, every id is 1.
    """
    d = F.lit(DEFAULT_ACCOUNT_ID).cast("long")
    if settings is None:
        return settled.select("*", d.alias("bank_id"), d.alias("payment_medium_id"),
                              d.alias("cost_center_id"), d.alias("employee_id"))
    s = (settings.select(CO, "id_sucursal", F.posexplode("payment_gateways").alias("pos", "g"))
         .groupBy(CO, "id_sucursal", F.col("g.code").alias("gateway"))
         .agg(F.min_by("g", "pos").alias("g")))
    j = settled.join(s, [CO, "id_sucursal", "gateway"], "left")
    return j.select(*settled.columns,
                    F.coalesce(F.col("g.bank_id").cast("long"), d).alias("bank_id"),
                    F.coalesce(F.col("g.payment_method_id").cast("long"), d)
                    .alias("payment_medium_id"),
                    F.coalesce(F.col("g.cost_center_id").cast("long"), d).alias("cost_center_id"),
                    F.coalesce(F.col("g.employee_id").cast("long"), d).alias("employee_id"))


def receipts_from(intents_active: DataFrame, replies: DataFrame,
                  settings: DataFrame | None = None) -> DataFrame:
    """Receipt rows for active intents whose reply (one per code) is approved."""
    i = intents_active.select(CO, "codigo", "id_sucursal",
                              F.col("id_transaccion").alias("id_transacion_erp"), "x_gtm")
    r = replies.where(is_approved()).select(CO, "codigo", "transaction_id", "id",
                                            F.col("amount").cast("double").alias("amount"),
                                            "gateway")
    return gateway_accounts(i.join(r, [CO, "codigo"]), settings).select(*RECEIPT_COLUMNS)


def reconcile_payments(intents: DataFrame, status: DataFrame, receipts: DataFrame | None = None,
                       settings: DataFrame | None = None
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Settle approved payments of active intents.

    Returns (new receipts, new intent snapshot, settled count per company). A code that already
    has a receipt gets none again but is still deactivated.
    """
    active = intents.where(F.col("es_activo") == 1)
    # All three results build on these rows, so the joins behind them run once.
    settled = staged(receipts_from(active, current_replies(status), settings), "settled-payments")
    new = (settled.join(receipts.select(CO, "codigo"), [CO, "codigo"], "left_anti")
           if receipts is not None else settled)
    done = settled.select(CO, "codigo").distinct().withColumn("_settled", F.lit(True))
    snap = intents.join(done, [CO, "codigo"], "left").select(
        *[F.when(F.col("_settled"), F.lit(0)).otherwise(F.col(c)).alias(c) if c == "es_activo"
          else F.col(c) for c in intents.columns])
    counts = settled.groupBy(CO).agg(F.count("*").alias("settled"))
    return new, snap, counts


def intent_state(intents: DataFrame, receipts: DataFrame) -> DataFrame:
    """Intent snapshot with every intent that has a receipt inactive."""
    done = receipts.select(CO, "codigo").distinct().withColumn("_settled", F.lit(True))
    return intents.join(done, [CO, "codigo"], "left").select(
        *[F.when(F.col("_settled") & (F.col("es_activo") == 1), F.lit(0)).otherwise(F.col(c))
          .alias(c) if c == "es_activo" else F.col(c) for c in intents.columns])


def payment_confirmations(confirmations: DataFrame, ids: DataFrame) -> DataFrame:
    """All columns of the confirmation rows whose ``id`` is requested."""
    return confirmations.join(ids.select("id").distinct(), ["id"], "left_semi")
