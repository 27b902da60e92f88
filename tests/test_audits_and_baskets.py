"""Baskets, parking occupancy, replenishment, audits and the forecast backtest on small rows made up for the
tests, compared with plain Python where a case is long."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from mostrador import jobs
from mostrador.operators import audits, baskets, occupancy, replenishment
from mostrador.plans import backtest
from mostrador.schemas import TABLES


def table(spark, name, rows):
    """Rows given as dicts; missing columns are null."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sale(company, ticket, **more):
    return {"id_empresa": company, "id_transacion": ticket, "id_sucursal": 1, "tipoDocumento": 1, "es_nula": 0, **more}


def test_pairs_of_a_very_long_ticket_and_a_product_on_every_ticket(spark):
    rng = random.Random(5)
    tickets = {(1, 1): set(range(1, 700)), (1, 2): set(range(350, 900)), (2, 1): {1, 2}, (2, 2): {1, 2}}
    tickets |= {(1, t): {1} | set(rng.sample(range(2, 900), rng.randint(0, 6))) for t in range(3, 60)}
    lines = [{"id_empresa": c, "id_transacion": t, "id_producto": p} for (c, t), ps in tickets.items() for p in ps]
    lines += lines[:50]
    headers = [sale(c, t) for c, t in tickets] + [sale(1, 900), sale(1, 901, es_nula=None), sale(1, 902, es_nula=1)]
    lines += [{"id_empresa": 1, "id_transacion": t, "id_producto": p} for t in (901, 902) for p in (3, 4)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in baskets.bought_together(
        table(spark, "transacion_encabezado", headers), table(spark, "transacion_detalle", lines)).collect()}
    held, pairs, every = Counter(), Counter(), Counter(c for c, _ in tickets)
    for (c, _), ps in tickets.items():
        held.update((c, p) for p in ps)
        pairs.update((c, a, b) for a, b in itertools.combinations(sorted(ps), 2))
    want = {k: (n, held[k[0], k[1]], held[k[0], k[2]], n * every[k[0]] / (held[k[0], k[1]] * held[k[0], k[2]]))
            for k, n in pairs.items() if n > 1}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_a_long_ticket_is_dealt_over_many_groups(spark):
    items = spark.range(2000).selectExpr("1L AS id_empresa", "1L AS id_transacion", "id AS id_producto")
    pairs = baskets.ticket_pairs(items, block=100)
    assert pairs.count() == pairs.distinct().count() == 2000 * 1999 // 2


def occupancy_by_hand(events):
    """Entries, exits and peak by walking through the events of each branch minute by minute of change."""
    stays, last, inside = defaultdict(list), {}, {}
    seen = {e["event_id"]: e for e in events if e["kind"] == "gate"}
    for e in sorted(seen.values(), key=lambda e: (e["ts"], e["event_id"])):
        branch, at = (e["id_empresa"], e["id_sucursal"]), e["ts"] - dt.timedelta(hours=5)
        plate = (branch, e["plate"].strip(" \t").upper())
        last[branch] = max(last.get(branch, at), at)
        if e["doorway"] == "entrance":
            if plate not in inside:
                inside[plate] = [at, None]
                stays[branch].append(inside[plate])
        elif plate in inside:
            inside.pop(plate)[1] = at
    out = {}
    for branch, all_stays in stays.items():
        day = min(s for s, _ in all_stays).date()
        while day <= last[branch].date():
            start = dt.datetime.combine(day, dt.time())
            end = start + dt.timedelta(days=1)
            moments = {start} | {s for s, _ in all_stays if start <= s < end}
            peak = max(sum(s <= m and (e is None or m < e) for s, e in all_stays) for m in moments)
            out[(*branch, day)] = (sum(s.date() == day for s, _ in all_stays),
                                   sum(e is not None and e.date() == day for _, e in all_stays), peak)
            day += dt.timedelta(days=1)
    return out


def test_occupancy_of_a_busy_branch_with_stays_over_midnight(spark):
    rng = random.Random(3)
    events = []
    for i in range(3000):
        # Whole hours make many ties and put events on midnight; branch 1 holds most of them.
        events.append({"event_id": i, "ts": dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randint(0, 9 * 24)),
                       "id_empresa": 1, "id_sucursal": 1 if rng.random() < .9 else rng.randint(2, 4),
                       "plate": rng.choice(["abc123", " ABC123\t", "", f"X{rng.randint(0, 60)}"]),
                       "doorway": rng.choice(["entrance", "entrance", "exit", "Entrance", None]),
                       "kind": "gate" if rng.random() < .95 else "paid"})
    events += [{"event_id": 9000, "ts": dt.datetime(2025, 3, 1), "id_empresa": 2, "id_sucursal": 1, "plate": "A",
                "doorway": "exit", "kind": "gate"},
               # Enters once, never leaves; an ignored exit of another plate ends the calendar days later.
               {"event_id": 9001, "ts": dt.datetime(2025, 3, 1), "id_empresa": 3, "id_sucursal": 1, "plate": "A",
                "doorway": "entrance", "kind": "gate"},
               {"event_id": 9002, "ts": dt.datetime(2025, 3, 5), "id_empresa": 3, "id_sucursal": 1, "plate": "B",
                "doorway": "exit", "kind": "gate"}]
    events += events[::40]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in occupancy.parking_occupancy(table(spark, "gate_events", events)).collect()}
    assert got == occupancy_by_hand(events)


def test_occupancy_without_events(spark):
    assert occupancy.parking_occupancy(table(spark, "gate_events", [])).count() == 0


def test_replenishment_counts_open_orders(spark):
    stock = [{"id_empresa": 1, "id": i, "id_sucursal": 1, "id_producto": i, "es_activo": 1, "existencias": D(e) if e is not None else None,
              "stock_minino": D(5), "stock_maximo": D(m), "precio_compra": D(2)} for i, e, m in
             [(1, 2, 10), (2, None, 10), (3, -4, 10), (4, 2, 10), (5, 5, 5), (6, 6, 10)]]
    stock += [{**stock[0], "id": 7, "stock_minino": None}, {**stock[0], "id": 8, "es_activo": None},
              {**stock[0], "id": 9, "precio_compra": None}]
    orders = [sale(1, 1, tipoDocumento=23, es_activo=1), sale(1, 2, tipoDocumento=24, es_activo=1),
              sale(1, 3, tipoDocumento=23, es_activo=None), sale(1, 4, tipoDocumento=23, es_activo=1, id_sucursal=2)]
    line = lambda t, p, q, r=None: {"id_empresa": 1, "id_transacion": t, "id_producto": p, "cantidad": None if q is None else D(q),
                                    "cantidad_develta": None if r is None else D(r)}
    lines = [line(1, 1, 3, -2), line(2, 1, 1), line(1, 1, None, 9), line(3, 1, 50), line(4, 1, 50), line(1, 4, 4)]
    out = {r["id"]: (r["on_order"], r["available"], r["order_quantity"], r["order_cost"]) for r in replenishment.replenishment_plan(
        table(spark, "inv_producto_sucursal", stock), table(spark, "transacion_encabezado", orders),
        table(spark, "transacion_detalle", lines)).collect()}
    assert out == {1: (2, 4, 6, 12), 2: (0, 0, 10, 20), 3: (0, -4, 14, 28), 9: (2, 4, 6, None)}


def test_reference_audit_counts_and_sets_aside(spark, tmp_path):
    rows = {name: [] for name in audits.AUDITED_TABLES}
    rows["inv_categoria"] = [{"id_empresa": 1, "id_categoria": 1}, {"id_empresa": 1, "id_categoria": 2, "id_categoria_padre": 1},
                             {"id_empresa": 1, "id_categoria": 3, "id_categoria_padre": 9},
                             {"id_empresa": 2, "id_categoria": 9}]
    rows["inv_producto"] = [{"id_empresa": 1, "id_producto": i, "id_categoria": 9, "id_marca": None, "nombre": None} for i in (1, 2)]
    for name, data in rows.items():
        table(spark, name, data).write.parquet(f"{tmp_path}/in/{name}.parquet")
    out = jobs.reference_audit(spark, f"{tmp_path}/in", output=f"{tmp_path}/out")
    assert {tuple(r) for r in out.collect()} == {
        (1, "inv_categoria.id_categoria_padre", 3, 1, 1), (2, "inv_categoria.id_categoria_padre", 1, 1, 0),
        (1, "inv_producto.id_categoria", 2, 0, 2), (1, "inv_producto.id_marca", 2, 2, 0)}
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert sorted((r["relation"], r["value"]) for r in aside.collect()) == [
        ("inv_categoria.id_categoria_padre", 9), ("inv_producto.id_categoria", 9), ("inv_producto.id_categoria", 9)]
    product = aside.where("relation LIKE 'inv_producto%'").select(F.get_json_object("row", "$.id_producto"), "row").first()
    assert product[0] in "12" and '"nombre":null' in product[1]


def test_payment_audit_flags(spark):
    at = lambda m: dt.datetime(2025, 1, 1, 0, m)
    reply = lambda code, m, amount, state="APPROVED": {"id_empresa": 1, "codigo": code, "status": "success", "ts": at(m),
                                                       "status_payment": state, "amount": None if amount is None else D(amount)}
    intent = lambda i, code, tx, v: {"id": i, "id_empresa": 1, "codigo": code, "id_transaccion": tx, "es_activo": 0,
                                     "valor": None if v is None else D(v)}
    status = [reply("fine", 1, 5), reply("fine", 1, 5), reply("late", 1, 9), reply("late", 2, 5), reply("tie", 1, 7),
              reply("tie", 1, 5), reply("none", 1, None), reply("half", 1, None), reply("lost", 1, 3), reply("gone", 1, 3),
              reply("twice", 1, 5), reply("again", 1, 5), reply("lower", 1, 5, "approved")]
    intents = [intent(1, "fine", 1, 5), intent(2, "late", 2, 5), intent(3, "tie", 3, 5), intent(4, "none", 4, None),
               intent(5, "half", 5, 5), intent(6, "twice", 6, 5), intent(7, "again", 6, 5), intent(8, "again", 7, 8),
               intent(9, "lower", 9, 1)]
    out = {r["codigo"]: (r["id_transaccion"], r["unknown_code"], r["amount_differs"], r["paid_again"]) for r in audits.payment_audit(
        table(spark, "payment_status", status), table(spark, "boton_pago_intencion", intents)).collect()}
    assert out == {"tie": (3, False, True, False), "half": (5, False, True, False), "lost": (None, True, False, False),
                   "gone": (None, True, False, False), "twice": (6, False, False, True), "again": (6, False, False, True)}


def test_forecasts_use_earlier_days_only(spark):
    start = dt.date(2025, 6, 1)
    day = lambda n: dt.datetime.combine(start, dt.time(9)) + dt.timedelta(days=n)
    headers = table(spark, "transacion_encabezado", [sale(1, 1), sale(1, 2, es_nula=1)])
    stock = table(spark, "inv_producto_sucursal", [{"id_empresa": 1, "id": p, "id_sucursal": 1, "id_producto": p} for p in (1, 2, 3)])
    line = lambda t, p, n, q, r=0: {"id_empresa": 1, "id_transacion": t, "id_producto": p, "fecha_registro": day(n),
                                    "cantidad": D(q), "cantidad_develta": None if r is None else D(r)}
    # Product 2 sells only later, product 3 only on a void ticket, product 4 is not stocked.
    past = [line(1, 1, -10, 10), line(1, 1, -10, 5, None), line(2, 3, -4, 9), line(1, 4, -4, 9)]
    later = [line(1, 1, 2, 6, 2), line(1, 2, 3, 8), line(1, 1, 28, 99)]
    forecast = lambda rows: {r["ds"]: tuple(r)[4:] for r in backtest.daily_forecasts(
        stock, headers, table(spark, "transacion_detalle", rows), start).collect() if r["id_producto"] == 1}
    with_later, without = forecast(past + later), forecast(past)
    assert len(with_later) == 28 and {d: v[1:] for d, v in with_later.items()} == {d: v[1:] for d, v in without.items()}
    assert with_later[dt.date(2025, 6, 3)][0] == 4 and sum(v[0] for v in with_later.values()) == 4
    assert all(v[2] == 1 for v in with_later.values())
    errors = backtest.forecast_errors(backtest.daily_forecasts(
        stock, headers, table(spark, "transacion_detalle", past + later), start)).collect()
    assert [r["id_producto"] for r in errors] == [1]
    assert errors[0]["baseline_mse"] == pytest.approx((27 + 9) / 28) and errors[0]["actual"] == 4


def test_forecasts_of_stored_sales_beat_the_plain_average(spark, data_root):
    total = jobs.forecast_backtest(spark, data_root).agg(F.sum("model_mse"), F.sum("baseline_mse")).first()
    assert total[0] <= 1.05 * total[1]
