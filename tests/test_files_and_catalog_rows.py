"""Reads, exports, catalog documents and demand tables on small rows made up for these tests."""

import base64
import datetime as dt
import json
import re
import zipfile
from decimal import Decimal as D
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from mostrador import jobs
from mostrador.operators import catalog as C
from mostrador.operators import companies
from mostrador.plans import catalog as catalog_plan
from mostrador.plans import demand
from mostrador.schemas import TABLES
from mostrador.sinks.json_export import json_export, read_back
from mostrador.sinks.workbook import write_workbooks
from mostrador.sources import extract, images
from mostrador.sources.tables import tenant_scan


def table(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_scan_of_chosen_companies(spark, tmp_path):
    table(spark, "inv_marca", *(dict(id_empresa=i, id_marca=1) for i in (1, 2, 3))).write.parquet(f"{tmp_path}/inv_marca.parquet")
    ids = lambda chosen: sorted(r["id_empresa"] for r in tenant_scan(spark, str(tmp_path), "inv_marca", chosen).collect())
    assert (ids([3, 1, 99]), ids([]), ids(None)) == ([1, 3], [], [1, 2, 3])


def test_extract_keeps_untypable_rows_apart(spark, tmp_path):
    source = spark.createDataFrame([(1, "5", "A"), (2, "x", "B"), (None, "7", "C")], "id_marca long, id_empresa string, nombre_marca string")
    source = source.withColumn("id_marca", source["id_marca"].cast("string")).replace("2", "two", "id_marca")

    def read(company, predicates):
        assert company in (1, 2) and len(predicates) == 2
        return source

    counts = extract.extract_tenant_table(spark, "inv_marca", [1, 2], read, "id_marca", lambda c: (1, 2), str(tmp_path), 2)
    assert sorted(map(tuple, counts.collect())) == [(1, 2, 1), (2, 2, 1)]
    assert json.loads(spark.read.parquet(f"{tmp_path}/quarantine").first()["row"])["id_marca"] == "two"
    extract.check_counts(counts, spark.createDataFrame([(1, 3), (2, 3)], "id_empresa long, source long"))
    with pytest.raises(ValueError):
        extract.check_counts(counts, spark.createDataFrame([(1, 3), (2, 4)], "id_empresa long, source long"))


def test_extract_asks_the_databases_for_companies_bounds_and_counts(spark, tmp_path):
    lines = {1: "SELECT id AS id_marca, 'A' AS nombre_marca FROM range(-5, 100)", 2: "SELECT 7 AS id_marca, 'B' AS nombre_marca",
             3: "SELECT 1 AS id_marca, 'C' AS nombre_marca WHERE false"}
    asked = []

    def load(company, source, predicates=None):
        """Stands for a database: answers the same SQL from made-up rows."""
        asked.append((company, bool(predicates)))
        spark.sql("SELECT explode(array(1, 2, 3, 3, null)) AS id_empresa" if company is None else lines[company]
                  ).createOrReplaceTempView("empresas" if company is None else "inv_marca")
        parts = [spark.sql(f"SELECT * FROM {source} WHERE {p}") for p in predicates or ["true"]]
        return reduce(DataFrame.union, parts)

    source = extract.TenantSource(load, "inv_marca", "id_marca")
    counts = extract.extract_source(spark, source, str(tmp_path), num_partitions=4)
    assert sorted(map(tuple, counts.collect())) == [(1, 105, 0), (2, 1, 0)]
    assert asked.count((1, True)) == 1 and (3, True) not in asked
    stored = spark.read.schema(TABLES["inv_marca"]).parquet(f"{tmp_path}/data")
    assert stored.where("id_empresa = 1").select("id_marca").distinct().count() == 105
    source.extents = lambda companies: {1: (-5, 99, 106)}
    with pytest.raises(ValueError, match="counts differ"):
        extract.extract_source(spark, source, str(tmp_path / "again"))


def test_stored_report_sums_valid_sales_by_day(spark, data_root):
    got = jobs.named_query(spark, data_root, d1=dt.date(2025, 3, 1), d2=dt.date(2025, 3, 31))
    days = {str(v)[:10] for r in got.collect() for v in r if isinstance(v, dt.date)}
    assert days and min(days) >= "2025-03-01" and max(days) <= "2025-03-31"


def test_json_keeps_nulls_and_every_column(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2 ** 60, None, [(1, None)]), (2, None, "x", [])],
                                 "id_empresa long, n long, s string, a array<struct<b: int, c: string>>")
    counts = json_export(spark, rows, str(tmp_path / "out"))
    assert sorted(map(tuple, counts.collect())) == [(1, 1), (2, 1)]
    texts = [json.loads(f.read_text()) for f in (tmp_path / "out").rglob("*.json")]
    assert {"id_empresa": 1, "n": 2 ** 60, "s": None, "a": [{"b": 1, "c": None}]} in texts
    back = read_back(spark, rows.schema, str(tmp_path / "out"))
    assert back.exceptAll(rows).count() == 0 and back.count() == 2


def test_workbook_holds_the_rows_of_its_branch(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, 2, "a<b\x01"), (1, 1, 1, None), (1, 2, 3, "c")],
                                 "id_empresa long, id_sucursal long, id_detalle_transacion long, s string")
    files = write_workbooks(rows, f"file://{tmp_path}/books").collect()
    assert sorted((r["id_sucursal"], r["n_rows"]) for r in files) == [(1, 2), (2, 1)]
    with zipfile.ZipFile(tmp_path / "books" / "ventas_1_1.xlsx") as book:
        assert book.testzip() is None
        sheet = book.read("xl/worksheets/sheet1.xml").decode()
    found = [re.findall(r"<(?:v|t)[^>]*>([^<]*)</", r) for r in re.findall(r"<row.*?</row>", sheet)]
    assert found == [rows.columns, ["1", "1", "1"], ["1", "1", "2", "a&lt;b"]]
    assert len(list((tmp_path / "books").iterdir())) == 2


def test_first_image_of_a_product_and_its_bytes(spark, tmp_path):
    rows = spark.createDataFrame([(1, 9, 5, 1, "jpg", "webp"), (1, 8, 5, 1, None, "webp"), (1, 7, 5, 2, "png", "png"),
                                  (1, 6, 4, 1, "jpg", "webp"), (2, 6, 4, 1, "", "webp")],
                                 "id_empresa long, id_imagen long, id_externo long, tipo int, ext1 string, ext2 string")
    found = C.product_image(rows, "http://shop.test/")
    urls = {(r["id_empresa"], r["id_producto"]): r["url_imagen"] for r in found.collect()}
    assert urls == {(1, 5): "http://shop.test/1/imagenes/8.null", (1, 4): "http://shop.test/1/imagenes/6-400.webp",
                    (2, 4): "http://shop.test/2/imagenes/6."}
    folder = tmp_path / "1" / "imagenes"
    folder.mkdir(parents=True)
    (folder / "6-400.webp").write_bytes(bytes(range(256)))
    got = {(r["id_empresa"], r["id_producto"]): r["base64"] for r in images.image_base64(spark, found, str(tmp_path)).collect()}
    assert got == {(1, 5): None, (1, 4): base64.b64encode(bytes(range(256))).decode(), (2, 4): None}


@pytest.fixture(scope="module")
def shop(spark):
    """Company 1 sells a menu (1) with a side dish (2), and a product in packs (3)."""
    options = [{"titulo": "Side", "tipo": "opcion", "opciones": [{"id_producto": 2, "precio": 5, "cantidad": 1}, {"id_producto": 9}]}]
    common = dict(id_empresa=1, id_categoria=1, id_marca=1, es_ingrediente=0, mostrar_tienda_linea=1, id_tipo_producto=1)
    products = table(spark, "inv_producto",
                     {**common, "id_producto": 1, "nombre": "Menu", "id_tipo_producto": 2, "configuracion_dinamica": json.dumps(options)},
                     {**common, "id_producto": 2, "nombre": "Rice", "es_ingrediente": 1},
                     {**common, "id_producto": 3, "nombre": "Soda", "presentaciones": "[]"},
                     {**common, "id_producto": 4, "nombre": "Bread", "presentaciones": "[{"})
    rows = table(spark, "inv_producto_sucursal", *(
        dict(id_empresa=1, id=10 + i, id_producto=i, id_sucursal=1, id_impuesto=1, es_activo=1, precio_venta=D(100)) for i in (1, 2, 3, 4)))
    recipe = spark.createDataFrame([(1, 2, 2, 1, D(-3), 1), (1, 1, 9, 1, D(2), 1), (1, 3, 2, 1, D(2), 0)],
                                   catalog_plan.COMPOUND_CONFIG_SCHEMA)
    return dict(branch_rows=rows, products=products, categories=table(spark, "inv_categoria", dict(
        id_empresa=1, id_categoria=1, nombre_categoria="Food")), taxes=table(spark, "adm_impuestos", dict(
            id_empresa=1, id_impuesto=1, valor_impuesto=D(0))), brands=table(spark, "inv_marca", dict(id_empresa=1, id_marca=1)),
        parties=table(spark, "adm_cliente"), branches=table(spark, "adm_sucursal", dict(
            id_empresa=1, id_sucursal=1, nombre_sucursal="Centre")), compound_config=recipe)


def test_ingredients_in_every_branch(shop):
    base = C.catalog_base(*(shop[k] for k in ("branch_rows", "products", "categories", "taxes", "brands", "parties")))
    got = C.bill_of_materials(shop["compound_config"], shop["products"], shop["branch_rows"], C.component_products(base))
    assert sorted((r["id_config"], r["id_ingrediente"], r["quantity"], r["has_product"]) for r in got.collect()) == [
        (1, 9, 2.0, False), (2, 2, 0.0, True)]


def test_catalog_documents(shop):
    docs = {r["id_producto"]: r.asDict(True) for r in catalog_plan.product_catalog(**shop).collect()}
    assert sorted(docs) == [1, 3, 4]
    menu = docs[1]
    assert (menu["product"]["product_type"], menu["product"]["category"], menu["product"]["name_branch"]) == ("COMPOUND", "Food", "Centre")
    group, = menu["configuration_compound_dynamic"]
    assert (group["title"], group["type"]) == ("Side", "option")
    assert [(o["id_product"], o["price"], (o["product"] or {}).get("name")) for o in group["options"]] == [(2, 5.0, "Rice"), (9, 0.0, None)]
    assert [(i["id_product"], i["quantity"], [p["name"] for p in i["product"]]) for i in menu["configuration_compound"]] == [
        (9, 2.0, []), (2, 0.0, ["Rice"])]
    assert menu["presentations"] is None
    assert (docs[3]["product"]["product_type"], docs[3]["presentations"], docs[3]["json_errors"]) == ("PRESENTATION", [], None)
    assert (docs[4]["presentations"], docs[4]["json_errors"]) == (None, ["presentaciones"])


def test_currency_of_a_branch_comes_from_its_owner(spark):
    owners = table(spark, "empresas", dict(id_empresa=1, nombre_empresa="Root", es_multi_empresa=1, es_activo=1),
                   dict(id_empresa=5, id_empresa_padre=1, id_sucursal=2, nombre_empresa="Child", es_activo=1))
    branches = table(spark, "adm_sucursal", dict(id_empresa=1, id_sucursal=1, simbolo_moneda="$"),
                     dict(id_empresa=1, id_sucursal=2, simbolo_moneda="$"), dict(id_empresa=5, id_sucursal=2, simbolo_moneda="E"))
    got = companies.branch_currency(owners, branches).where("id_empresa = 1").collect()
    assert {r["id_sucursal"]: (r["id_empresa_hija"], r["simbolo_moneda"]) for r in got} == {1: (1, "$"), 2: (5, "E")}


def series(spark, *rows):
    return spark.createDataFrame([(c, 1, 1, day, y, 0.0, 0.0, 0.0, 0, 0, 0, 0) for c, day, y in rows], (
        "id_empresa long, id_sucursal long, id_producto long, ds date, y double, total_price double, avg_price double, "
        "avg_discount double, num_promotions long, num_discounts long, promotions_flag int, discounts_flag int"))


def test_refresh_replaces_one_date_and_look_back(spark, tmp_path):
    day, path = dt.date(2025, 1, 1), str(tmp_path / "cache")
    both = series(spark, (1, day, 1.0), (2, day, 2.0))
    for months in (1, 2):
        demand.demand_cache_refresh(spark, both, path, "2025-02-01", months).count()
    left = demand.demand_cache_refresh(spark, both.where("id_empresa = 1"), path, "2025-02-01", 1)
    assert [(r["id_empresa"], r["y"], r["meses"]) for r in left.collect()] == [(1, 1.0, 1)]
    assert spark.read.parquet(path).where("meses = 2").count() == 2


def test_forecast_follows_weekdays_of_the_whole_history(spark):
    start, end = dt.date(2024, 7, 1), dt.date(2025, 6, 2)  # both Mondays
    days = [start + dt.timedelta(i) for i in range((end - start).days)]
    past = series(spark, *((1, d, 7.0 if d.weekday() == 5 else 1.0) for d in days), (2, start, 3.0))
    got = demand.demand_forecast(past, end, horizon=7).collect()
    assert [r["yhat"] for r in sorted(got, key=lambda r: r["ds"]) if r["id_empresa"] == 1] == [1, 1, 1, 1, 1, 7, 1]
    assert {r["yhat"] for r in got if r["id_empresa"] == 2} == {3.0}
