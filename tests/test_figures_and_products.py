"""Sales figures, product comparisons, invoice numbers and returning customers on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal as D
from statistics import median

import pytest

from mostrador import jobs
from mostrador.operators import audits, customers, figures, products
from mostrador.schemas import TABLES


def table(spark, name, rows):
    """Rows given as dicts; missing columns are null. Numbers for decimal columns may be plain."""
    schema = TABLES[name]
    value = lambda f, v: D(str(v)) if v is not None and f.dataType.typeName() == "decimal" else v
    return spark.createDataFrame([tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows], schema)


def ticket(company, number, day=dt.datetime(2025, 1, 31, 23), **more):
    return {"id_empresa": company, "id_transacion": number, "id_sucursal": 1, "id_cliente": 5, "tipoDocumento": 1, "es_nula": 0,
            "fecha_registro": day, **more}


def line(number, product, quantity, total, back=0, **more):
    return {"id_empresa": 1, "id_transacion": number, "id_producto": product, "id_producto_sucursal": product, "cantidad": quantity,
            "cantidad_develta": back, "total": total, "costo": 1, **more}


def test_summary_counts_tickets_and_customers_once_at_each_level(spark):
    headers = [ticket(1, 1), ticket(1, 2, dt.datetime(2025, 2, 1)), ticket(1, 3, id_sucursal=2, id_cliente=1), ticket(1, 4, es_nula=None)]
    lines = [line(1, 1, 2, 10), line(1, 2, 4, 10, -2), line(2, 1, 1, 7, None), line(3, 9, 0, 5), line(4, 1, 1, 99)]
    goods = [{"id_empresa": 1, "id_producto": p, "id_categoria": p} for p in (1, 2)]
    out = figures.sales_summary(table(spark, "transacion_encabezado", headers), table(spark, "transacion_detalle", lines),
                                table(spark, "inv_producto", goods)).collect()
    rows = {tuple(r)[1:7]: tuple(r)[7:] for r in out}
    nothing = (None,) * 3
    assert len(out) == len(rows) and rows[(False, False, False, *nothing)] == (3, 1, 4, 15, 1.5)
    assert rows[(False, True, False, None, 1, None)] == (2, 1, 2, 10, 1)
    assert rows[(False, True, False, *nothing)] == (1, 0, 0, 0, 0)
    assert rows[(True, False, True, 1, None, dt.date(2025, 1, 1))] == (1, 1, 4, 15, 1.5)


def test_tax_by_kind_and_branch(spark):
    headers = [ticket(1, 1), ticket(1, 2, id_sucursal=2), ticket(1, 3, id_sucursal=3)]
    lines = [line(t, p, 2, 119) for t in (1, 2, 3) for p in (1, 2, 3)] + [line(1, 1, 0, 9), line(1, 1, 2, 119, None), line(1, 9, 1, 4)]
    stock = [{"id_empresa": 1, "id": p, "id_impuesto": p} for p in (1, 2, 3)]
    taxes = [{"id_empresa": 1, "id_impuesto": i, "tipo_impuesto": k, "valor_impuesto": v} for i, k, v in ((1, 1, 19), (2, 2, 3), (3, 1, None))]
    branches = [{"id_empresa": 1, "id_sucursal": b, "vender_con_impuestos": w, "vender_impuestos_agregado": a}
                for b, w, a in ((1, 1, 0), (2, 0, 1), (3, 0, None))]
    out = {r["id_impuesto"]: tuple(r)[3:] for r in figures.tax_return(
        table(spark, "transacion_encabezado", headers), table(spark, "transacion_detalle", lines),
        table(spark, "inv_producto_sucursal", stock), table(spark, "adm_impuestos", taxes), table(spark, "adm_sucursal", branches)).collect()}
    assert out == {1: (5, 357, pytest.approx(38)), 2: (3, 357, 12), 3: (3, 357, 0), None: (1, 4, 0)}


def test_products_linked_through_others(spark):
    rows = [(1, 5, " Red  Tea", None, "x"), (1, 9, "red tea", "A", None), (1, 7, "Other", "a ", ""), (1, 8, "x", "", " "),
            (1, 3, "Red\tTéa", None, None), (2, 4, "red tea", "A", "x")]
    rows += [(3, i, "same", None, None) for i in range(40)]
    out = products.duplicate_products(table(spark, "inv_producto", [
        dict(zip(("id_empresa", "id_producto", "nombre", "sku", "codigo_barras"), r)) for r in rows])).collect()
    assert {tuple(r) for r in out} == {(1, p, 5, 3) for p in (5, 7, 9)} | {(3, i, 0, 40) for i in range(40)}


@pytest.mark.parametrize("companies", range(1, 8))
def test_market_price_leaves_out_the_own_price(spark, companies):
    prices = {c: p for c, p in zip(range(companies), (5, 1, 9, 5, 0, 30, 2))}
    goods = [{"id_empresa": c, "id_producto": 1, "nombre": "Tea"} for c in prices]
    stock = [{"id_empresa": c, "id": i, "id_producto": 1, "es_activo": a, "precio_venta": p + d}
             for c, p in prices.items() for i, (d, a) in enumerate(((-1, 1), (1, 1), (90, 0), (90, None)))]
    out = {r["id_empresa"]: tuple(r)[2:] for r in products.price_benchmark(
        table(spark, "inv_producto", goods), table(spark, "inv_producto_sucursal", stock)).collect()}
    others = {c: [q for d, q in prices.items() if d != c] for c in prices}
    assert out == {c: (p, len(others[c]), median(others[c]), p / median(others[c]) if median(others[c]) else None)
                   for c, p in prices.items() if others[c]}


def test_gaps_and_repeats_over_long_numberings(spark):
    top = 10 ** 18 - 1
    texts = [" ab-007\t", "AB-9", "ab-9", "3", str(top), "0", None, "x", "1" * 19, "AB-" + str(audits.NUMBERS * 3), "AB-8"]
    out = audits.invoice_number_audit(table(spark, "transacion_encabezado", [
        ticket(1, i, nFactura=t) for i, t in enumerate(texts)])).collect()
    end = audits.NUMBERS * 3
    assert {tuple(r)[1:] for r in out} == {("AB-", "repeated", 9, 9, 2), ("AB-", "missing", 10, end - 1, end - 10),
                                           ("", "missing", 1, 2, 2), ("", "missing", 4, top - 1, top - 4)}


def test_returning_customers_are_predicted_from_the_past(spark, data_root):
    start = dt.date(2025, 5, 2)
    day = lambda n: dt.datetime.combine(start, dt.time()) + dt.timedelta(n)
    rows = [ticket(1, 1, day(-90)), ticket(1, 2, day(-10)), ticket(1, 3, day(59), id_cliente=6), ticket(1, 4, day(-1), id_cliente=6),
            ticket(1, 5, day(60)), ticket(1, 6, day(-5), id_cliente=1), ticket(1, 7, day(3), id_cliente=8)]
    predict = lambda rows: {r["id_cliente"]: tuple(r)[2:] for r in customers.customer_return(
        table(spark, "transacion_encabezado", rows), start).collect()}
    got = predict(rows)
    assert {c: v[:2] for c, v in got.items()} == {5: (2, False), 6: (1, True)} and all(0 <= v[2] <= 1 for v in got.values())
    assert {c: v[2] for c, v in predict([r for r in rows if r["fecha_registro"] < day(0)]).items()} == {c: v[2] for c, v in got.items()}
    assert predict([ticket(1, 1, day(-1))]) == {5: (1, False, 0.5)}
    assert jobs.customer_return(spark, data_root).where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
