"""Parking gate as a stateful stream: entry and exit decisions per plate, with session state.

Events are read as a file stream with the declared schema. Branch rules that do not depend on
session state (grace minutes at the event time, exempt plates) are attached with stream-static
joins on the JVM side. Repeated event ids are dropped, however late they come, by a keyed state that
holds one small entry per id. The events are then grouped by ``(id_empresa, plate)`` and applied in
order by a stateful processor: the only per-event Python, needed because each decision depends on the
plate's sessions as left by the previous event.

State per company and plate (no expiry, sessions never time out), kept in RocksDB on disk rather than in
executor memory:

* a map of open sessions by branch, of which an event reads and writes only its own branch's entry;
* the latest finished session in any branch, and the latest applied event time, so an older event is answered
  ``late`` and changes nothing.

Every micro-batch writes the decision log and the session changes into folders named by the batch
id with overwrite, so a batch replayed after a failure replaces its own output: together with the
checkpoint this gives one copy of every decision across restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from mostrador.functions.text import normalize_plate
from mostrador.operators.parking import ENTRANCE, exempt_lists, grace_minutes_at

CO = "id_empresa"

DECISION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("id_empresa", T.LongType()),
    T.StructField("id_sucursal", T.LongType()), T.StructField("plate", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("decision", T.StringType()),
    T.StructField("open_barrier", T.BooleanType()), T.StructField("external_id", T.StringType()),
    # Session touched by the event (for the session table); null when none changed.
    T.StructField("session_id", T.LongType()), T.StructField("session_branch", T.LongType()),
    T.StructField("entry_ts", T.TimestampNTZType()), T.StructField("exit_ts", T.TimestampNTZType()),
    T.StructField("invoice", T.LongType()),
])
Decision = Row(*DECISION_SCHEMA.fieldNames())
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DECISION_COLUMNS = ["event_id", "id_empresa", "id_sucursal", "plate", "decision", "open_barrier",
                    "external_id"]


class GateSessions(StatefulProcessor):
    """Decides the gate events of one company and plate and keeps its parking sessions."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open_sessions = handle.getMapState("open_sessions", "branch long", "id long, entry timestamp_ntz, invoice long")
        self.latest = handle.getValueState("latest", "applied timestamp_ntz, id long, invoice long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        company, plate = key
        # Latest applied time, then id and invoice of the session that finished last.
        applied, last_id, last_invoice = self.latest.get() or (None, None, None)
        # Sessions of the branches in this batch: (id, entry, invoice), or None when none is open.
        sessions, stored = {}, {}
        for r in sorted(rows, key=lambda r: r.event_id):
            branch = r.id_sucursal
            event = (r.event_id, company, branch, plate, r.ts)
            if applied is not None and r.ts < applied:
                yield _decision(event, "late")
                continue
            applied = r.ts
            if branch not in sessions:
                found = self.open_sessions.getValue((branch,)) if self.open_sessions.containsKey((branch,)) else None
                sessions[branch] = stored[branch] = None if found is None else tuple(found)
            session = sessions[branch]
            if r.kind == "gate" and r.doorway == ENTRANCE:
                session = sessions[branch] = session or (r.event_id, r.ts, None)
                yield _decision(event, "entry", True, f"F-{session[0]}", session)
            elif r.kind == "gate" and session is None:
                last = f"F-{last_id or ''}" if last_invoice is None else f"I-{last_invoice}"
                yield _decision(event, "exit", last_id is not None, last)
            elif r.kind == "gate":
                free = r.exempt or (r.minutes or 0) > 0 and session[1] >= r.ts - dt.timedelta(minutes=r.minutes)
                if session[2] is not None:
                    yield _decision(event, "exit", False, f"I-{session[2]}")
                elif free:
                    last_id, last_invoice, sessions[branch] = session[0], None, None
                    yield _decision(event, "exit", True, f"F-{session[0]}", session, r.ts)
                else:
                    yield _decision(event, "exit", False, f"F-{session[0]}")
            elif r.kind == "invoice" and session is not None and r.id_transacion is not None:
                session = sessions[branch] = (*session[:2], r.id_transacion)
                yield _decision(event, "invoice", session=session)
            elif r.kind == "paid" and session is not None:
                last_id, last_invoice, sessions[branch] = session[0], session[2], None
                yield _decision(event, "paid", session=session, exit_ts=r.ts)
            else:
                yield _decision(event, r.kind if r.kind in ("invoice", "paid") else "ignored")
        for branch, session in sessions.items():
            if session is None and stored[branch] is not None:
                self.open_sessions.removeKey((branch,))
            elif session != stored[branch]:
                self.open_sessions.updateValue((branch,), session)
        self.latest.update((applied, last_id, last_invoice))

    def close(self) -> None:
        pass


def _decision(event: tuple, decision: str, opens: bool | None = None, external_id: str | None = None,
              session: tuple | None = None, exit_ts: dt.datetime | None = None) -> Row:
    """One row of the decision log; ``session`` is given when the event changed it."""
    number, entry, invoice = session or (None, None, None)
    return Decision(*event, decision, opens, external_id, number, session and event[2], entry, exit_ts, invoice)


def gate_decisions(events: DataFrame, branches: DataFrame) -> DataFrame:
    """Decision stream (or batch) from gate events; works on streaming and static inputs."""
    e = events.dropDuplicates(["event_id"]).withColumn("plate", normalize_plate("plate"))
    e = grace_minutes_at(e, branches)
    ex = exempt_lists(branches).withColumn("exempt", F.lit(True))
    e = (e.join(ex, [CO, "id_sucursal", "plate"], "left")
         .withColumn("exempt", F.coalesce("exempt", F.lit(False)))
         .select("event_id", "ts", CO, "id_sucursal", "plate", "doorway", "kind",
                 "id_transacion", "minutes", "exempt"))
    return e.groupBy(CO, "plate").transformWithState(GateSessions(), DECISION_SCHEMA, "append", "None")


def run_gate_stream(spark: SparkSession, events: DataFrame, branches: DataFrame, output: str,
                    checkpoint: str) -> None:
    """Run the stream until the available input is processed (restartable from ``checkpoint``).

    Writes ``<output>/decisions`` (the decision log) and ``<output>/sessions`` (one row per session
    change), then ``<output>/session_table``, the latest state of every session.
    """
    decisions = gate_decisions(events, branches)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        (df.select(*DECISION_COLUMNS, "ts").write.mode("overwrite")
         .parquet(f"{output}/decisions/batch={batch_id}"))
        (df.where(F.col("session_id").isNotNull())
         .select(CO, "plate", "session_id", "session_branch", "entry_ts", "exit_ts", "invoice",
                 "event_id")
         .write.mode("overwrite").parquet(f"{output}/sessions/batch={batch_id}"))
        df.unpersist()

    # A query keeps the settings that it starts with, so the session gets its own back at once.
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, ROCKSDB)
    try:
        q = (decisions.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)
    q.awaitTermination()
    session_table(spark, output).write.mode("overwrite").parquet(f"{output}/session_table")


def read_decisions(spark: SparkSession, output: str) -> DataFrame:
    schema = T.StructType([f for f in DECISION_SCHEMA.fields if f.name in DECISION_COLUMNS]
                          + [T.StructField("ts", T.TimestampNTZType())])
    return spark.read.schema(schema).parquet(f"{output}/decisions").select(*DECISION_COLUMNS)


def session_table(spark: SparkSession, output: str) -> DataFrame:
    """Current sessions: the latest change of each session (open when ``exit_ts`` is null)."""
    log = spark.read.parquet(f"{output}/sessions")
    return (log.groupBy(CO, "session_id")
            .agg(F.max_by(F.struct("plate", "session_branch", "entry_ts", "exit_ts", "invoice"),
                          F.struct("batch", "event_id")).alias("s"))
            .select(CO, "session_id", "s.*"))
