"""Streams: a restart from the checkpoint with more input gives the same results as one run,
and receipts match a brute-force settlement of the same replies."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from mostrador.operators import payments as P
from mostrador.schemas import BOTON_PAGO_INTENCION, GATE_EVENTS, PAYMENT_STATUS
from mostrador.sources.tables import read_table
from mostrador.streaming import parking_gate as G
from mostrador.streaming import payment_webhook as W


def _split(spark, root, name, folder, cut_col, cut):
    df = read_table(spark, root, name)
    df.where(F.col(cut_col) < cut).coalesce(1).write.parquet(f"{folder}/part1")
    df.where(F.col(cut_col) >= cut).coalesce(1).write.parquet(f"{folder}/part2")


def test_gate_stream_restart_matches_single_run(spark, data_root):
    work = tempfile.mkdtemp(prefix="gate-")
    _split(spark, data_root, "gate_events", work, "event_id", 1500)
    branches = read_table(spark, data_root, "adm_sucursal")
    src = f"{work}/src"
    os.makedirs(src)
    # First run sees only the first file, the restart sees both.
    os.rename(f"{work}/part1", f"{src}/part1")
    stream = spark.readStream.schema(GATE_EVENTS).option("recursiveFileLookup", "true")
    G.run_gate_stream(spark, stream.parquet(src), branches, f"{work}/out", f"{work}/ckpt")
    os.rename(f"{work}/part2", f"{src}/part2")
    G.run_gate_stream(spark, stream.parquet(src), branches, f"{work}/out", f"{work}/ckpt")
    restarted = G.read_decisions(spark, f"{work}/out")
    G.run_gate_stream(spark, stream.parquet(src), branches, f"{work}/one", f"{work}/ckpt1")
    single = G.read_decisions(spark, f"{work}/one")
    distinct = read_table(spark, data_root, "gate_events").select("event_id").distinct().count()
    assert restarted.count() == distinct == single.count()
    assert restarted.exceptAll(single).count() == 0
    exits = restarted.where("decision = 'exit'")
    assert exits.where("open_barrier IS NULL").count() == 0
    assert restarted.where("decision IN ('invoice', 'paid')").where(
        "open_barrier IS NOT NULL").count() == 0


def test_payment_stream_matches_brute_force(spark, data_root):
    work = tempfile.mkdtemp(prefix="pay-")
    status = read_table(spark, data_root, "payment_status")
    intents = read_table(spark, data_root, "boton_pago_intencion")
    stream = spark.readStream.schema(PAYMENT_STATUS).option("pathGlobFilter", "payment_status.parquet")
    W.run_payment_stream(spark, stream.parquet(data_root), intents, f"{work}/out", f"{work}/ckpt")
    got = W.read_receipts(spark, f"{work}/out/receipts").select(*P.RECEIPT_COLUMNS)
    # Brute force: every active intent with an approved reply settles once.
    approved = status.where(P.is_approved()).select("id_empresa", "codigo").distinct()
    expected = intents.where("es_activo = 1").join(approved, ["id_empresa", "codigo"])
    assert got.count() == expected.count()
    assert got.select("id_empresa", "codigo").distinct().count() == got.count()
    # A restart with the same checkpoint adds nothing.
    W.run_payment_stream(spark, stream.parquet(data_root), intents, f"{work}/out", f"{work}/ckpt")
    assert W.read_receipts(spark, f"{work}/out/receipts").count() == got.count()
    snap = spark.read.parquet(f"{work}/out/intents")
    settled = snap.join(got.select("id_empresa", "codigo"), ["id_empresa", "codigo"])
    assert settled.where("es_activo = 1").count() == 0


def _arrivals(spark, schema, folder, *batches):
    """Run after run, one more file of made-up rows arrives."""
    for i, rows in enumerate(batches):
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.parquet(
            f"{folder}/part{i}")
        yield spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def test_redelivered_event_counts_once_and_later_payment_closes_the_session(spark, tmp_path):
    day = dt.datetime(2025, 1, 1, 12)
    enter = dict(event_id=5, ts=day, id_empresa=1, id_sucursal=1, plate="AAA111", kind="gate", doorway="entrance")
    other = {**enter, "event_id": 6, "ts": day + dt.timedelta(days=19), "id_sucursal": 2}
    paid = {**enter, "event_id": 3, "ts": day + dt.timedelta(days=20), "kind": "paid", "doorway": None}
    branches = spark.createDataFrame([(1, 1, None), (1, 2, None)], "id_empresa long, id_sucursal long, conf_modulos string")
    out = f"{tmp_path}/out"
    for events in _arrivals(spark, GATE_EVENTS, f"{tmp_path}/in", [enter, other], [enter, paid]):
        G.run_gate_stream(spark, events, branches, out, f"{tmp_path}/checkpoint")
    assert sorted((r["event_id"], r["decision"]) for r in G.read_decisions(spark, out).collect()) == [
        (3, "paid"), (5, "entry"), (6, "entry")]
    ends = {r["session_id"]: r["exit_ts"] for r in spark.read.parquet(f"{out}/session_table").collect()}
    assert ends == {5: paid["ts"], 6: None}


def test_earliest_approved_reply_wins_though_it_arrives_later(spark, tmp_path):
    late = dict(id_empresa=1, codigo="c", status="success", status_payment="APPROVED", gateway="g", transaction_id="late",
                ts=dt.datetime(2025, 1, 2))
    early = {**late, "transaction_id": "early", "ts": dt.datetime(2025, 1, 1)}
    declined = {**early, "status_payment": "DECLINED", "transaction_id": "no", "ts": dt.datetime(2024, 12, 31)}
    intents = spark.createDataFrame([(1, 1, 1, 10, "c", None, None, None, 1)], BOTON_PAGO_INTENCION)
    out = f"{tmp_path}/out"
    for replies in _arrivals(spark, PAYMENT_STATUS, f"{tmp_path}/in", [late], [declined, early]):
        W.run_payment_stream(spark, replies, intents, out, f"{tmp_path}/checkpoint")
    assert [r["transaction_id"] for r in W.read_receipts(spark, f"{out}/receipts").collect()] == ["early"]
