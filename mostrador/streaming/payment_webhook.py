"""Payment webhook stream: settle payment-link intents as gateway replies arrive.

Each reply names ``(id_empresa, codigo)`` and carries the gateway's answer at that moment; its body is
never trusted beyond that answer. Every micro-batch joins its approved replies to the active intents and
appends, per code, the earliest as a candidate receipt. The receipt of a code is its earliest candidate
by reply time, then arrival, so it doesn't depend on how replies fall into batches. Pending or declined
replies leave no trace, so a later approval still settles.

Candidates are written to ``receipts/batch=<id>`` with overwrite: a batch replayed after a failure
rewrites exactly its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.operators.payments import RECEIPT_COLUMNS, gateway_accounts, intent_state, is_approved
from mostrador.sources.tables import read_if_present

CO = "id_empresa"

RECEIPT_SCHEMA = T.StructType([
    T.StructField("id_empresa", T.LongType()), T.StructField("codigo", T.StringType()),
    T.StructField("id_sucursal", T.LongType()), T.StructField("id_transacion_erp", T.LongType()),
    T.StructField("transaction_id", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("bank_id", T.LongType()), T.StructField("payment_medium_id", T.LongType()),
    T.StructField("cost_center_id", T.LongType()), T.StructField("employee_id", T.LongType()),
    T.StructField("amount", T.DoubleType()), T.StructField("x_gtm", T.StringType()),
    T.StructField("gateway", T.StringType()),
])
CANDIDATE_SCHEMA = T.StructType([*RECEIPT_SCHEMA.fields, T.StructField("ts", T.TimestampNTZType()),
                                 T.StructField("batch", T.LongType())])


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """One receipt per code from the candidates written so far."""
    found = read_if_present(spark, CANDIDATE_SCHEMA, path)
    rest = [c for c in RECEIPT_COLUMNS if c not in (CO, "codigo")]
    return (found.groupBy(CO, "codigo")
            .agg(F.min_by(F.struct(*rest), F.struct("ts", "batch")).alias("r"))
            .select(CO, "codigo", "r.*"))


def settle_batch(spark: SparkSession, replies: DataFrame, intents: DataFrame, receipts_path: str,
                 batch_id: int, settings: DataFrame | None = None) -> None:
    """Write the candidate receipts of one micro-batch."""
    seq = F.monotonically_increasing_id()
    first = (replies.withColumn("_seq", seq).where(is_approved())
             .groupBy(CO, "codigo")
             .agg(F.min_by(F.struct("transaction_id", "id", "amount", "gateway", "ts"),
                           F.struct("ts", "_seq")).alias("r"))
             .select(CO, "codigo", "r.*"))
    active = intents.where(F.col("es_activo") == 1).select(
        CO, "codigo", "id_sucursal", F.col("id_transaccion").alias("id_transacion_erp"), "x_gtm")
    new = (active.join(first, [CO, "codigo"])
           .withColumn("amount", F.col("amount").cast("double")))
    out = gateway_accounts(new, settings).select(*RECEIPT_COLUMNS, "ts")
    out.write.mode("overwrite").parquet(f"{receipts_path}/batch={batch_id}")


def run_payment_stream(spark: SparkSession, replies: DataFrame, intents: DataFrame,
                       output: str, checkpoint: str, settings: DataFrame | None = None
                       ) -> None:
    """Process the available replies (restartable from ``checkpoint``), then write the intent
    snapshot with settled intents inactive to ``<output>/intents``."""
    receipts_path = f"{output}/receipts"

    def each(df: DataFrame, batch_id: int) -> None:
        settle_batch(spark, df, intents, receipts_path, batch_id, settings)

    q = (replies.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    receipts = read_receipts(spark, receipts_path)
    intent_state(intents, receipts).write.mode("overwrite").parquet(f"{output}/intents")
