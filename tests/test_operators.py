"""Operators on small hand-built tables (made-up rows for the test), covering the worked cases
and odd inputs: colliding ids across companies, missing parents, zero quantities, empty groups."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from mostrador.operators import catalog as C
from mostrador.operators import demand as Dm
from mostrador.operators import parking as P
from mostrador.operators import sales as S
from mostrador.schemas import TABLES


def table(spark, name, rows):
    """Rows given as dicts; missing columns are null."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def test_price_and_tax_modes(spark):
    modes = [(1, 0, 1, D("11900")), (1, 0, 0, D("11900")), (0, 0, 1, D("11900")),
             (0, 1, 1, D("11900")), (1, 0, 0, D("0")), (1, 0, 0, None)]
    branches, rows = [], []
    for i, (c, a, liq, online) in enumerate(modes, start=1):
        branches.append({"id_empresa": 1, "id_sucursal": i, "vender_con_impuestos": c,
                         "vender_impuestos_agregado": a, "activar_venta_compra_licores": liq,
                         "vender_ip_estampilla": liq})
        rows.append({"id_empresa": 1, "id": i, "id_producto": 1, "id_sucursal": i,
                     "id_impuesto": 1, "precio_venta": D("10000"), "precio_venta_online": online})
    products = table(spark, "inv_producto", [{"id_empresa": 1, "id_producto": 1,
                                              "total_impoconsumo": D("500"),
                                              "total_estampilla": D("100")}])
    taxes = table(spark, "adm_impuestos", [{"id_empresa": 1, "id_impuesto": 1,
                                            "valor_impuesto": D("19")}])
    out = {r["id"]: r for r in C.price_and_tax(
        products, table(spark, "inv_producto_sucursal", rows),
        table(spark, "adm_sucursal", branches), taxes).collect()}
    assert (out[1]["unit_price"], out[1]["tax_value"], out[1]["total_price"]) == \
        pytest.approx((10000, 1900, 12500))
    assert out[2]["total_price"] == 11900
    assert (out[3]["unit_price"], out[3]["tax_value"], out[3]["total_price"]) == \
        pytest.approx((10000, 0, 10000))
    assert (out[4]["unit_price"], out[4]["tax_value"], out[4]["total_price"]) == \
        pytest.approx((12500, 0, 12500))
    assert out[5]["unit_price"] == pytest.approx(8403.361344537815)
    assert out[5]["total_price"] == 10000
    assert out[6]["unit_price"] is None and out[6]["total_price"] == 0


def test_category_path_missing_parent_and_colliding_companies(spark):
    cats = table(spark, "inv_categoria", [
        {"id_empresa": 1, "id_categoria": 1, "nombre_categoria": "Root"},
        {"id_empresa": 1, "id_categoria": 2, "nombre_categoria": "Child", "id_categoria_padre": 1},
        {"id_empresa": 1, "id_categoria": 3, "nombre_categoria": "Orphan", "id_categoria_padre": 99},
        {"id_empresa": 2, "id_categoria": 1, "nombre_categoria": "Other company"},
        {"id_empresa": 2, "id_categoria": 2, "nombre_categoria": None},
        {"id_empresa": 2, "id_categoria": 3, "nombre_categoria": "Under a nameless parent",
         "id_categoria_padre": 2}])
    prods = table(spark, "inv_producto", [
        {"id_empresa": 1, "id_producto": 1, "id_categoria": 1},
        {"id_empresa": 1, "id_producto": 2, "id_categoria": 2},
        {"id_empresa": 1, "id_producto": 3, "id_categoria": 3},
        {"id_empresa": 1, "id_producto": 4, "id_categoria": 42},
        {"id_empresa": 2, "id_producto": 1, "id_categoria": 1},
        {"id_empresa": 2, "id_producto": 2, "id_categoria": 3}])
    got = {(r[0], r[1]): (r[2], r[3]) for r in C.category_path(prods, cats).collect()}
    assert got[(1, 1)] == ("Root", None)
    assert got[(1, 2)] == ("Root", "Child")
    assert got[(1, 3)] == ("", "Orphan")
    assert got[(1, 4)] == ("", None)
    assert got[(2, 1)] == ("Other company", None)
    assert got[(2, 2)] == (None, "Under a nameless parent")


def test_presentation_tiers_worked_case(spark):
    packs = ('[{"presentacion": "Box", "favorito": 1, "codigoBarras": "7701", "equivalencia": 12,'
             ' "cantDes1": 1, "cantHas1": 9, "precio1": 1200, "precio1_online": 0,'
             ' "cantDes2": 10, "cantHas2": 99999, "precio2": 1100, "precio2_online": 1050,'
             ' "cantDes3": 0, "cantHas3": 0, "precio3": 0, "precio3_online": 0},'
             ' {"presentacion": "Bag", "cantDes1": "5", "cantHas1": "20", "precio1_online": "",'
             ' "precio1": "300", "cantDes2": 21, "cantHas2": "10", "cantDes3": 1}]')
    # The second pack stops after tier 1: its bound 20 exceeds the next tier's bound 10.
    prods = table(spark, "inv_producto", [
        {"id_empresa": 1, "id_producto": 1, "presentaciones": packs},
        {"id_empresa": 1, "id_producto": 2, "presentaciones": "[]"},
        {"id_empresa": 1, "id_producto": 3, "presentaciones": '[{"cantDes1": 1'}])
    got = [(r["pack"], r["tier"], r["qty_from"], r["qty_to"], r["price"], r["favorite"])
           for r in C.presentation_tiers(prods).orderBy("pack", "tier").collect()]
    assert got == [(0, 1, 1.0, 9.0, 1200.0, True), (0, 2, 10.0, 99999.0, 1050.0, True),
                   (1, 1, 5.0, 20.0, 300.0, False)]


def test_compound_options_worked_case_and_empty_group(spark):
    opts = ('[{"titulo": "Side", "tipo": "opcion", "orden": 1, "permitirMarcarMultiplesOpciones": 0,'
            ' "cantidad_opciones": "2", "cantidad_opciones_minima": "1",'
            ' "opciones": [{"id_producto": 7, "precio": "500.5", "cantidad": "-1"}]},'
            ' {"titulo": "Empty", "tipo": "Opcion", "opciones": []}]')
    prods = table(spark, "inv_producto", [
        {"id_empresa": 1, "id_producto": 1, "id_tipo_producto": 2, "configuracion_dinamica": opts}])
    rows = table(spark, "inv_producto_sucursal", [
        {"id_empresa": 1, "id": 1, "id_producto": 1, "id_sucursal": 1}])
    comps = spark.createDataFrame([(1, 1, 7, 5)], "id_empresa long, id_sucursal long, "
                                  "id_producto long, id long")
    got = C.compound_options(prods, rows, comps).orderBy("grp", "opt").collect()
    assert len(got) == 2
    g0 = got[0]
    assert (g0["group_type"], g0["maximum_options"], g0["minimum_options"], g0["price"],
            g0["quantity"], g0["alias"], g0["has_product"]) == ("option", 2, 1, 500.0, 0.0, "", True)
    assert got[1]["group_type"] == "option_multiple" and got[1]["opt"] is None


def test_catalog_page_counts_before_name_test(spark):
    n = 7
    prods = table(spark, "inv_producto", [
        {"id_empresa": 1, "id_producto": i, "nombre": "abc" if i == 2 else f"Prod {i}",
         "es_ingrediente": 0, "mostrar_tienda_linea": 1, "id_categoria": 1, "id_marca": 1}
        for i in range(1, n + 1)])
    rows = table(spark, "inv_producto_sucursal", [
        {"id_empresa": 1, "id": 100 + i, "id_producto": i, "id_sucursal": 1, "id_impuesto": 1,
         "es_activo": 1} for i in range(1, n + 1)])
    base = C.catalog_base(rows, prods,
                          table(spark, "inv_categoria", [{"id_empresa": 1, "id_categoria": 1}]),
                          table(spark, "adm_impuestos", [{"id_empresa": 1, "id_impuesto": 1}]),
                          table(spark, "inv_marca", [{"id_empresa": 1, "id_marca": 1}]),
                          table(spark, "adm_cliente", []))
    got = {r["id_producto"]: r["page"] for r in C.catalog_page(base, page_size=3, bucket_ids=2)
           .collect()}
    assert 2 not in got
    assert got == {1: 0, 3: 0, 4: 1, 5: 1, 6: 1, 7: 2}


def _sales(spark):
    headers = table(spark, "transacion_encabezado", [
        {"id_empresa": 1, "id_transacion": 1, "id_sucursal": 1, "tipoDocumento": 1, "es_nula": 0,
         "fecha_registro": dt.datetime(2025, 3, 1, 10)},
        {"id_empresa": 1, "id_transacion": 2, "id_sucursal": 1, "tipoDocumento": 9, "es_nula": None,
         "fecha_registro": dt.datetime(2025, 3, 1, 11)},
        {"id_empresa": 2, "id_transacion": 1, "id_sucursal": 1, "tipoDocumento": 1, "es_nula": 0,
         "fecha_registro": dt.datetime(2025, 3, 2, 11)}])
    lines = table(spark, "transacion_detalle", [
        {"id_empresa": 1, "id_detalle_transacion": 1, "id_transacion": 1, "id_producto": 5,
         "cantidad": D(10), "cantidad_develta": D(2), "total": D(1000), "descuento_valor": D(50),
         "fecha_registro": dt.datetime(2025, 3, 1, 10)},
        {"id_empresa": 1, "id_detalle_transacion": 2, "id_transacion": 1, "id_producto": 5,
         "cantidad": D(2), "cantidad_develta": D(0), "total": D(300), "descuento_valor": D(0),
         "fecha_registro": dt.datetime(2025, 3, 1, 10)},
        {"id_empresa": 1, "id_detalle_transacion": 3, "id_transacion": 2, "id_producto": 5,
         "cantidad": D(1), "cantidad_develta": D(0), "total": D(99),
         "fecha_registro": dt.datetime(2025, 3, 1, 11)},
        {"id_empresa": 2, "id_detalle_transacion": 1, "id_transacion": 1, "id_producto": 5,
         "cantidad": D(3), "cantidad_develta": D(3), "total": D(30),
         "fecha_registro": dt.datetime(2025, 3, 2, 11)},
        {"id_empresa": 2, "id_detalle_transacion": 2, "id_transacion": 1, "id_producto": 6,
         "cantidad": D(0), "cantidad_develta": D(0), "total": D(30),
         "fecha_registro": dt.datetime(2025, 3, 2, 11)}])
    return headers, lines


def test_daily_sales_worked_case_and_returns(spark):
    headers, lines = _sales(spark)
    got = {(r[0], r[2]): r for r in S.daily_sales(headers, lines).collect()}
    r = got[(1, 5)]
    assert (r["units"], r["revenue"], r["avg_price"], r["avg_discount"], r["num_discounts"]) == \
        (10.0, 1100.0, 110.0, 4.0, 1)
    returned = S.to_features(S.daily_sales(headers, lines)).where("id_empresa = 2").collect()
    by_product = {x["id_producto"]: x for x in returned}
    assert by_product[5]["y"] == 0.0 and by_product[5]["avg_price"] == 0.0
    assert by_product[6]["total_price"] == 0.0


def test_net_of_returns_worked_case(spark):
    lines = table(spark, "transacion_detalle", [
        {"id_empresa": 1, "id_detalle_transacion": 1, "id_producto_sucursal": 1,
         "cantidad": D(10), "cantidad_develta": D(-2), "total": D(1000), "costo": D(600)},
        {"id_empresa": 1, "id_detalle_transacion": 2, "id_producto_sucursal": 9,
         "cantidad": D(0), "cantidad_develta": D(0), "total": D(5), "costo": D(1)}])
    rows = table(spark, "inv_producto_sucursal", [{"id_empresa": 1, "id": 1, "costo": D(70)}])
    got = {r[1]: r for r in S.net_of_returns(lines, rows).collect()}
    assert tuple(got[1][2:]) == (8.0, 800.0, 480.0, 560.0)
    assert got[2]["total_neto"] is None and got[2]["costo_actual"] == 0.0


def test_month_span_guard():
    S.check_report_range("2025-01-01", "2025-07-31")
    with pytest.raises(ValueError):
        S.check_report_range("2025-01-31", "2025-08-01")
    with pytest.raises(ValueError):
        Dm.check_lookback(13)


def test_demand_window_never_sold_and_first_sale_on_as_of(spark):
    headers, lines = _sales(spark)
    keys = spark.createDataFrame([(1, 1, 5), (1, 1, 77), (2, 1, 5)],
                                 "id_empresa long, id_sucursal long, id_producto long")
    sums = Dm.daily_sums(S.counting_lines(headers, lines))
    w = {(r[0], r[2]): r for r in Dm.lookback_window(keys, Dm.first_sale_days(sums),
                                                     dt.date(2025, 3, 2), 1).collect()}
    assert w[(1, 77)]["days"] == 28 and w[(1, 77)]["first_sale"] is None
    assert w[(1, 5)]["window_start"] == dt.date(2025, 3, 1) and w[(1, 5)]["days"] == 1
    assert w[(2, 5)]["days"] == 0


def test_impute_avg_price_worked_case(spark):
    vals = [0.0, 0.0, 5.0, 0.0, 7.0, 0.0]
    df = spark.createDataFrame(
        [(1, 1, 1, dt.date(2025, 1, i + 1), v) for i, v in enumerate(vals)] +
        [(1, 1, 2, dt.date(2025, 1, 1), 0.0)],
        "id_empresa long, id_sucursal long, id_producto long, ds date, avg_price double")
    got = [r["avg_price"] for r in Dm.impute_avg_price(df).where("id_producto = 1")
           .orderBy("ds").collect()]
    assert got == [5.0, 5.0, 5.0, 5.0, 7.0, 7.0]
    assert Dm.impute_avg_price(df).where("id_producto = 2").first()["avg_price"] == 0.0


def test_grace_rules_and_exempt_list_positions(spark):
    plates = [{"p": f"ZZZ{i:03d}"} for i in range(1, 102)] + [{"p": " abc123 "}, {"p": "late99"}]
    import json
    conf = json.dumps({"placas_excepciones": plates, "reglas_gratis": [
        {"dia": "L", "aplica": "true", "hora_inicio_gratis": 0, "hora_fin_gratis": 0,
         "min_gratis": 99},
        {"dia": "L", "aplica": True, "hora_inicio_gratis": 7, "hora_fin_gratis": 16,
         "min_gratis": 15}]})
    branches = table(spark, "adm_sucursal", [{"id_empresa": 1, "id_sucursal": 1,
                                              "conf_modulos": conf}])
    # Monday 07:00, 16:00 and 16:01 and Tuesday 09:00 in UTC-5 wall time.
    times = [dt.datetime(2025, 1, 6, 12, 0), dt.datetime(2025, 1, 6, 21, 0),
             dt.datetime(2025, 1, 6, 21, 1), dt.datetime(2025, 1, 7, 14, 0)]
    events = table(spark, "gate_events", [
        {"event_id": i, "ts": t, "id_empresa": 1, "id_sucursal": 1, "plate": "ABC123",
         "kind": "gate", "doorway": "exit"} for i, t in enumerate(times)] + [
        {"event_id": 9, "ts": times[0], "id_empresa": 1, "id_sucursal": 1, "plate": "LATE99",
         "kind": "gate", "doorway": "exit"}])
    mins = {r["event_id"]: r["minutes"] for r in P.grace_minutes(events, branches).collect()}
    assert [mins[i] for i in range(4)] == [15, 15, 0, 0]
    ex = {r["plate"]: r["exempt"] for r in P.exempt_plates(events, branches).collect()}
    assert ex == {"ABC123": True, "LATE99": False}
