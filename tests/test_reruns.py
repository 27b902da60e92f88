"""Runs that repeat, and dates read on hosts outside UTC."""

import datetime as dt
import time

import pytest

from mostrador import jobs
from mostrador.operators.sales import valid_sales


def test_second_reconciliation_adds_no_receipt(spark, data_root, tmp_path):
    first = jobs.reconcile_payments(spark, data_root, output=str(tmp_path)).count()
    assert first > 0
    assert jobs.reconcile_payments(spark, data_root, output=str(tmp_path)).count() == first


@pytest.fixture
def bogota(monkeypatch):
    monkeypatch.setenv("TZ", "America/Bogota")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_a_days_sales_start_at_midnight_in_any_host_zone(spark, bogota):
    row = spark.sql("""SELECT 1L id_empresa, 1L id_transacion, 1L id_sucursal, 1L id_cliente, 1L id_empleado,
                       1 tipoDocumento, 0 es_nula, timestamp_ntz'2025-03-01 00:30:00' fecha_registro, 1 total_neto""")
    day = dt.date(2025, 3, 1)
    assert valid_sales(row, day, day).count() == 1
    assert valid_sales(row, day - dt.timedelta(1), day - dt.timedelta(1)).count() == 0
