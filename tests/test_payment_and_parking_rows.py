"""Payment links, parking and bulk corrections on small rows made up for these tests."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from mostrador.operators import parking as P
from mostrador.operators import payments as Pay
from mostrador.schemas import TABLES

NINE = dt.datetime(2025, 1, 6, 14, 0)  # Monday, 09:00 in UTC-5


def table(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def intents(spark):
    return table(spark, "boton_pago_intencion",
                 dict(id=3, id_empresa=1, id_sucursal=1, id_transaccion=10, codigo="c", es_activo=1),
                 dict(id=2, id_empresa=1, id_sucursal=1, id_transaccion=10, codigo="b", es_activo=1),
                 dict(id=1, id_empresa=1, id_sucursal=1, id_transaccion=11, codigo="a", es_activo=0))


def test_deactivation_counts_known_ids_once(spark, intents):
    ids = spark.createDataFrame([(3,), (3,), (1,), (99,)], "id long")
    snapshot, affected = Pay.deactivate_payment_intents(intents, ids)
    assert {r["id"]: r["es_activo"] for r in snapshot.collect()} == {3: 0, 2: 1, 1: 0}
    assert affected.first()[0] == 2


def test_registration_reuses_the_first_active_intent(spark, intents):
    requests = spark.createDataFrame(
        [(1, 1, 10, D(5), "u"), (1, 2, 11, D(5), "u"), (1, 1, 11, D(5), "u"), (2, 1, 10, D(5), "u"), (2, 1, 70000, D(5), "u")],
        "id_empresa long, id_sucursal long, id_transaccion long, valor decimal(18,4), url string")
    result, snapshot = Pay.register_payment_intents(intents, requests, 3)
    rows = {(r["id_empresa"], r["id_transaccion"]): r for r in result.collect()}
    assert {k: (r["id"], r["reused"]) for k, r in rows.items()} == {
        (1, 10): (2, True), (1, 11): (4, False), (2, 10): (5, False), (2, 70000): (6, False)}
    assert rows[1, 10]["codigo"] == "b" and rows[1, 11]["codigo"].startswith("1-11-1-")
    again, _ = Pay.register_payment_intents(snapshot, requests, 6)
    assert {(r["id"], r["reused"]) for r in again.collect()} == {(2, True), (4, True), (5, True), (6, True)}


def test_first_matching_gateway_setting_gives_the_accounts(spark):
    settled = spark.createDataFrame([(1, 1, "g"), (1, 2, "g"), (1, 1, "other")], "id_empresa long, id_sucursal long, gateway string")
    settings = spark.createDataFrame([(1, 1, [("x", 9, 9, 9, 9), ("g", 2, 3, None, 5), ("g", 7, 7, 7, 7)])], (
        "id_empresa long, id_sucursal long, payment_gateways array<struct<code: string, bank_id: int, "
        "payment_method_id: int, cost_center_id: int, employee_id: int>>"))
    assert {tuple(r) for r in Pay.gateway_accounts(settled, settings).collect()} == {
        (1, 1, "g", 2, 3, 1, 5), (1, 2, "g", 1, 1, 1, 1), (1, 1, "other", 1, 1, 1, 1)}


def test_confirmations_of_requested_ids(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "id string, n int")
    ids = spark.createDataFrame([("b",), ("b",), ("z",)], "id string")
    assert sorted(r["n"] for r in Pay.payment_confirmations(rows, ids).collect()) == [2, 3]


def gate(event, **other):
    return {"event_id": event, "ts": NINE, "id_empresa": 1, "id_sucursal": 1, "id_empleado": 3, "plate": " abc123 ",
            "kind": "gate", "doorway": "entrance", **other}


def test_entries_and_codes_of_distinct_entrances(spark):
    at = dt.datetime(2025, 1, 6, 2, 3, 4, 5000)  # 5 January, 21:03:04.005 in UTC-5
    events = table(spark, "gate_events", gate(1, ts=at), gate(1, ts=at), gate(2, doorway="Entrance"), gate(3, kind="paid"))
    entry, = P.parking_entries(events).collect()
    assert (entry["plate"], entry["tipoDocumento"], entry["id_cliente"], entry["total_neto"]) == ("ABC123", 10, -1, 0.0)
    code, = P.document_codes(events).collect()
    assert code["qr"] == entry["qr"] and code["qr"].startswith("1-10-3-") and len(code["qr"].split("-")[3]) == 8
    assert code["stamp"].startswith("13125152134" + "5") and 1 <= int(code["stamp"][12:]) <= 9998


@pytest.fixture(scope="module")
def sessions(spark):
    early = NINE - dt.timedelta(minutes=10)
    return spark.createDataFrame([
        (1, 1, 1, "OPEN1", None, early, None, 1), (1, 2, 1, "BILLED", 77, early, None, 1),
        (1, 3, 1, "LONG1", None, early - dt.timedelta(minutes=6), None, 1),
        (1, 4, 2, "GONE1", None, early, early, 1), (1, 5, 1, "GONE1", 88, early, early, 1),
        (1, 6, 1, "FREE1", None, early - dt.timedelta(days=1), None, 1)], (
        "id_empresa long, id_sesion long, id_sucursal long, placa string, id_transacion long, "
        "fecha_ingreso timestamp_ntz, fecha_salida timestamp_ntz, es_activo int"))


def test_latest_exit_over_all_branches(sessions):
    assert [(r["placa"], r["id_sesion"], r["id_sucursal"]) for r in P.latest_exit(sessions).collect()] == [("GONE1", 5, 1)]


def test_exit_decisions_follow_session_rules(spark, sessions):
    conf = json.dumps({"placas_excepciones": [{"p": "FREE1"}], "reglas_gratis": [
        {"dia": "L", "aplica": True, "hora_inicio_gratis": 7, "hora_fin_gratis": 16, "min_gratis": 15}]})
    branches = table(spark, "adm_sucursal", dict(id_empresa=1, id_sucursal=1, conf_modulos=conf))
    plates = ["OPEN1", "BILLED", "LONG1", "GONE1", "FREE1", "NEVER1"]
    exits = spark.createDataFrame([(i, NINE, 1, 1, p) for i, p in enumerate(plates)],
                                  "event_id long, ts timestamp_ntz, id_empresa long, id_sucursal long, plate string")
    got = {r["plate"]: (r["open_barrier"], r["external_id"], r["closed_session"])
           for r in P.exit_decisions(exits, sessions, branches).collect()}
    assert got == {"OPEN1": (True, "F-1", 1), "BILLED": (False, "I-77", None), "LONG1": (False, "F-3", None),
                   "GONE1": (True, "I-88", None), "FREE1": (True, "F-6", 6), "NEVER1": (False, "F-", None)}
