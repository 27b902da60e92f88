"""Companies, employees and numbering sequences, on small rows made up for these tests."""

import datetime as dt

import pytest

from mostrador.operators import companies as company_ops
from mostrador.operators import control
from mostrador.schemas import ADM_CONSECUTIVOS, ADM_EMPLEADOS, EMPRESAS, TRANSACION_ENCABEZADO_EXT

NOW = dt.datetime(2026, 7, 1)


def frame(spark, schema, *rows):
    """Rows given by the columns that matter; the others are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=lambda r: tuple((v is not None, v) for v in r))


@pytest.fixture(scope="module")
def branches(spark):
    return spark.createDataFrame([(1, 1), (1, 2), (2, 1), (9, 1)], "id_empresa long, id_sucursal long")


@pytest.fixture(scope="module")
def companies(spark):
    return frame(spark, EMPRESAS, dict(
        id_empresa=1, id_imagen=7, nombre_empresa="Uno",
        imagenes=[(7, None, "a", "png"), (8, 2, "b", "jpg"), (9, 2, "c", "gif")],
        saldos_fe=[(5, 40, NOW), (3, -2, NOW)],
        intentos_pago=[(dt.datetime(2026, 6, 21), 1), (dt.datetime(2026, 6, 20, 23), 2)],
        planes=[(1, 1, NOW)], aplicaciones=[(1, None, None, None, None, "x", NOW), (2, 4, "10.0.0.1", 3306, 0, "y", NOW)],
        eventos=[(1, "order-paid"), (2, "Order-paid"), (2, None)],
        tiendas=[(1, "uno", None), (2, "dos", 5), (2, None, None)],
        columnas_creadas=[("transacion_encabezado_ext", "es_conciliado", 2), ("transacion_mesas", "pago_realizado", 1)]), dict(
        id_empresa=2, id_imagen=99, imagenes=[], intentos_pago=[], aplicaciones=[(2, 4, "10.0.0.1", 3306, 0, "z", dt.datetime(2027, 1, 1))],
        planes=[(1, 0, NOW), (2, 1, None), (3, 1, None)]), dict(
        id_empresa=3, planes=[], aplicaciones=[(2, 4, "10.0.0.1", 3306, 0, "z", dt.datetime(2027, 1, 1))]))


def test_logo_of_branch_then_company(companies, branches):
    assert found(control.company_logo(companies, branches), "id_empresa", "id_sucursal", "logo") == [
        (1, 1, "7.png"), (1, 2, "1_2.jpg"), (2, 1, None), (9, 1, None)]


def test_lookups_cover_unregistered_companies(companies, branches):
    assert found(control.einvoice_balance(companies, branches), "id_empresa", "documentos") == [(1, -2), (2, 0), (3, 0), (9, 0)]
    assert found(control.recent_activation_attempts(companies, branches, NOW.date()), "id_empresa", "intentos") == [
        (1, 1), (2, 0), (3, 0), (9, 0)]
    assert found(control.active_event_flag(companies, branches, "order"), "id_empresa", "id_sucursal", "activo") == [
        (1, 1, True), (1, 2, False), (2, 1, False), (9, 1, False)]
    assert found(control.tenant_directory(companies, branches), "id_empresa", "nombreBaseDatos") == [
        (1, "y"), (2, "z"), (3, "z"), (9, None)]


def test_stores_without_an_external_shop(companies):
    assert found(control.store_urls(companies, "u/"), "id_sucursal", "url") == [(1, "u/uno"), (2, None)]


def test_grace_is_given_once(spark, companies):
    payments = spark.createDataFrame([(1, 10), (2, 21), (2, 20), (3, 30), (8, 80)], "id_empresa long, id_transaccion long")
    new, results = control.grant_plan_grace(companies, payments, NOW)
    assert found(results, "id_empresa", "id_transaccion", "resultado") == [
        (1, 10, "recent attempt"), (2, 20, "granted"), (3, 30, "granted"), (8, 80, "unknown company")]
    until = NOW + dt.timedelta(days=1)
    rows = {r["id_empresa"]: r for r in new.collect()}
    assert [p["fecha_vencimiento"] for p in rows[2]["planes"]] == [NOW, until, None]
    assert rows[2]["aplicaciones"][0]["fecha_vencimiento"].year == 2027
    assert rows[3]["aplicaciones"][0]["fecha_vencimiento"] == until
    assert [tuple(a) for a in rows[3]["intentos_pago"]] == [(NOW, 30)]
    assert rows[1] == companies.where("id_empresa = 1").first() and new.schema.names == companies.schema.names
    again = control.grant_plan_grace(new, payments, NOW)[1]
    assert {r["resultado"] for r in again.collect()} == {"recent attempt", "unknown company"}


@pytest.fixture(scope="module")
def employees(spark):
    return frame(spark, ADM_EMPLEADOS,
                 dict(id_empresa=1, id_empleado=1, id_usuario_portal=5, permisos=[(140, 1)], consecutivos=[(1, 1), (1, 1), (2, 1), (3, 0)]),
                 dict(id_empresa=1, id_empleado=2, id_usuario_portal=5, permisos=[], consecutivos=[(9, 1), (4, 1)]),
                 dict(id_empresa=1, id_empleado=3, permisos=[(140, 1)]),
                 dict(id_empresa=2, id_empleado=1, id_usuario_portal=5, permisos=[(140, 0), (14, 1)]))


def test_permission_of_the_portal_user(spark, employees):
    headers = spark.createDataFrame([(1, 1), (1, 7), (1, None)], "id_empresa long, id_empleado long")
    assert found(control.permission_check(employees, headers, 140), "id_empresa", "id_empleado", "permiso") == [
        (1, 1, "granted"), (1, 2, "granted"), (1, 3, "denied"), (1, 7, "unknown employee"), (2, 1, "denied")]


def test_sequences(spark, employees, branches):
    sequences = frame(spark, ADM_CONSECUTIVOS,
                      dict(id_empresa=1, id_consecutivo=1, es_activo=1, es_contingencia=1, tipo_consecutivo=1, numero=9),
                      dict(id_empresa=1, id_consecutivo=2, es_activo=1, id_sucursal=2, es_contingencia=1, tipo_consecutivo=2),
                      dict(id_empresa=1, id_consecutivo=3, es_activo=1), dict(id_empresa=1, id_consecutivo=4, es_activo=0))
    assert found(control.active_sequences(sequences), "id_consecutivo", "contingencia") == [(1, True), (2, False), (3, False)]
    usable = control.employee_sequences(employees, sequences, branches)
    assert found(usable, "id_empleado", "id_sucursal", "id_consecutivo", "numero", "permiso") == [
        (1, 1, 1, 10, True), (1, 2, 1, 10, True), (1, 2, 2, None, True)]


def test_first_active_tag_of_a_name(spark):
    tags = frame(spark, TRANSACION_ENCABEZADO_EXT,
                 dict(id_empresa=1, id_transacion=1, id_tag=1, nombre_tag="Mesa 1", tag_activa=0),
                 dict(id_empresa=1, id_transacion=2, id_tag=2, nombre_tag=" mesa  1", tag_activa=1),
                 dict(id_empresa=1, id_transacion=3, id_tag=3, nombre_tag="MESA 1", tag_activa=1))
    headers = spark.createDataFrame([(1, i, 4, 1, 1, None, 5.0, 1, 1, NOW) for i in (1, 2, 3)], (
        "id_empresa long, id_transacion long, id_cliente long, tipoDocumento int, n_transacion long, nFactura string, "
        "total_neto double, es_activo int, es_nula int, fecha_registro timestamp_ntz"))
    customers = spark.createDataFrame([(1, 4, "Ana", None, None)], "id_empresa long, id_cliente long, nombre_cliente string, ciudad string, zona string")
    assert found(control.transaction_by_tag(tags, headers, customers), "tag", "id_transacion", "nombre_cliente") == [("mesa 1", 2, "Ana")]


def test_backfill_runs_once(spark, companies):
    rows = frame(spark, TRANSACION_ENCABEZADO_EXT, dict(id_empresa=1, id_transacion=1, es_conciliado=0, numero_mesa=3),
                 dict(id_empresa=2, id_transacion=1, numero_mesa=3, pago_realizado=1), dict(id_empresa=2, id_transacion=2))
    ledger = control.column_ledger(companies)
    new, added = control.backfill_columns(rows, ledger)
    expected = [(1, 1, 0, 0), (2, 1, 1, 1), (2, 2, 1, None)]
    columns = "id_empresa", "id_transacion", "es_conciliado", "pago_realizado"
    assert found(new, *columns) == expected
    assert found(added, "id_empresa", "nombre_columna") == [(1, "pago_realizado"), (2, "es_conciliado"), (2, "pago_realizado")]
    again, more = control.backfill_columns(new, ledger.unionByName(added))
    assert found(again, *columns) == expected and more.count() == 0


def test_the_first_child_of_a_branch_gives_its_profile(spark, branches):
    rows = frame(spark, EMPRESAS, dict(id_empresa=1, nombre_empresa="Root", nit_empresa="1", es_multi_empresa=1),
                 dict(id_empresa=4, id_empresa_padre=1, id_sucursal=1, nombre_empresa="First", nit_empresa="4"),
                 dict(id_empresa=5, id_empresa_padre=1, id_sucursal=2, nombre_empresa=" ", nit_empresa="5"),
                 dict(id_empresa=6, id_empresa_padre=1, id_sucursal=2, nombre_empresa="Second", nit_empresa="6"))
    assert found(company_ops.company_profile(rows, branches), "id_sucursal", "nombre_empresa") == [(1, "First"), (2, "Root")]


def test_family_and_owner_of_a_branch(spark, branches):
    rows = frame(spark, EMPRESAS, dict(id_empresa=1, nombre_empresa="Root", nit_empresa="1", es_multi_empresa=1, es_activo=1),
                 dict(id_empresa=4, id_empresa_padre=1, id_sucursal=2, nombre_empresa="Off", nit_empresa="4", es_activo=0),
                 dict(id_empresa=5, id_empresa_padre=1, id_sucursal=2, nombre_empresa="On", nit_empresa="1", es_activo=1))
    assert found(company_ops.branch_company(rows, branches), "id_empresa", "id_sucursal", "id_empresa_hija") == [(1, 1, 1), (1, 2, 5)]
    assert found(company_ops.company_family(rows).where("id_empresa = 1"), "nit_empresa", "id_empresa_nit") == [("1", 1)]
    assert found(company_ops.active_companies(rows), "id_empresa") == [(1,), (5,)]
