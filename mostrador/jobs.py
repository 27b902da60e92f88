"""Runnable jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

These are the entry points a scheduler calls. They read the tables with their declared schemas
and hand DataFrames to the operators; parameters default to the values below and can be passed
by keyword. Jobs that write take an output folder; when none is given they write under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators import audits as audit_ops
from mostrador.operators import backoffice as backoffice_ops
from mostrador.operators import baskets as basket_ops
from mostrador.operators import catalog as catalog_ops
from mostrador.operators import companies as company_ops
from mostrador.operators import control as control_ops
from mostrador.operators import parking as parking_ops
from mostrador.operators import payments as payment_ops
from mostrador.operators import customers as customer_ops
from mostrador.operators import demand as demand_ops
from mostrador.operators import figures as figure_ops
from mostrador.operators import occupancy as occupancy_ops
from mostrador.operators import products as product_ops
from mostrador.operators import replenishment as replenishment_ops
from mostrador.operators import sales as sales_ops
from mostrador.plans import backtest as backtest_plan
from mostrador.plans import catalog as catalog_plan
from mostrador.plans import demand as demand_plan
from mostrador.plans import sales_report as report_plan
from mostrador.schemas import TABLES
from mostrador.session import shared_dir
from mostrador.sinks import json_export as json_sink
from mostrador.sinks import workbook as workbook_sink
from mostrador.sources import extract
from mostrador.sources import named_query as named
from mostrador.sources.tables import Tables, read_if_present, read_stream, tenant_scan as scan_tables
from mostrador.streaming import parking_gate as gate_stream
from mostrador.streaming import payment_webhook as pay_stream

# Default parameters of the scheduled runs.
REPORT_FROM = dt.date(2025, 1, 1)
REPORT_TO = dt.date(2025, 6, 30)
AS_OF = dt.date(2026, 7, 1)
LOOKBACK_MONTHS = 12
HELD_OUT_FROM = dt.date(2026, 6, 3)
RETURNS_FROM = dt.date(2026, 5, 2)


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output or shared_dir(spark, f"{name}/{uuid.uuid4().hex}")


# --- sales -------------------------------------------------------------------------------------

def valid_sales(spark: SparkSession, root: str, d1=REPORT_FROM, d2=REPORT_TO) -> DataFrame:
    return sales_ops.valid_sales(Tables(spark, root).transacion_encabezado, d1, d2)


def sales_line_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_ops.sales_line_join(t.transacion_encabezado, t.transacion_detalle,
                                     t.inv_producto, t.inv_producto_sucursal, t.adm_cliente,
                                     t.inv_categoria, t.inv_marca)


def net_of_returns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_ops.net_of_returns(t.transacion_detalle, t.inv_producto_sucursal)


def month_span_check(spark: SparkSession, root: str) -> DataFrame:
    return sales_ops.month_span_check(Tables(spark, root).transacion_encabezado)


def sales_report(spark: SparkSession, root: str, d1=REPORT_FROM, d2=REPORT_TO,
                 output: str | None = None, write: bool = True) -> DataFrame:
    """The report for ``d1``..``d2``; written partitioned by company and branch, then read back."""
    t = Tables(spark, root)
    rep = report_plan.sales_report(t.transacion_encabezado, t.transacion_detalle, t.inv_producto,
                                   t.inv_producto_sucursal, t.adm_cliente, t.inv_categoria,
                                   t.inv_marca, d1, d2)
    if not write:
        return rep
    path = _out(spark, output, "sales_report")
    report_plan.write_report(rep, path)
    return spark.read.schema(rep.schema).parquet(path).select(*report_plan.REPORT_COLUMNS)


def first_sale_date(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_ops.first_sale_date(t.transacion_encabezado, t.transacion_detalle)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_ops.daily_sales(t.transacion_encabezado, t.transacion_detalle)


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_ops.demand_features(t.transacion_encabezado, t.transacion_detalle)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return basket_ops.bought_together(t.transacion_encabezado, t.transacion_detalle)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return figure_ops.sales_summary(t.transacion_encabezado, t.transacion_detalle, t.inv_producto)


def tax_return(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return figure_ops.tax_return(t.transacion_encabezado, t.transacion_detalle, t.inv_producto_sucursal,
                                 t.adm_impuestos, t.adm_sucursal)


def customer_return(spark: SparkSession, root: str, start=RETURNS_FROM, days: int = 60) -> DataFrame:
    return customer_ops.customer_return(Tables(spark, root).transacion_encabezado, start, days)


# --- demand ------------------------------------------------------------------------------------

def lookback_window(spark: SparkSession, root: str, as_of=AS_OF,
                    months: int = LOOKBACK_MONTHS) -> DataFrame:
    demand_ops.check_lookback(months)
    t = Tables(spark, root)
    sums = demand_ops.daily_sums(sales_ops.counting_lines(t.transacion_encabezado,
                                                          t.transacion_detalle))
    return demand_ops.lookback_window(demand_ops.series_keys(t.inv_producto_sucursal),
                                      demand_ops.first_sale_days(sums), as_of, months)


def calendar_fill(spark: SparkSession, root: str, as_of=AS_OF,
                  months: int = LOOKBACK_MONTHS) -> DataFrame:
    t = Tables(spark, root)
    return demand_ops.calendar_fill(demand_ops.series_keys(t.inv_producto_sucursal),
                                    t.transacion_encabezado, t.transacion_detalle, as_of, months)


def _series(spark: SparkSession, root: str, as_of, months: int, **how) -> DataFrame:
    t = Tables(spark, root)
    return demand_plan.demand_series(t.inv_producto_sucursal, t.transacion_encabezado,
                                     t.transacion_detalle, as_of, months, **how)


def demand_series(spark: SparkSession, root: str, as_of=AS_OF, months: int = LOOKBACK_MONTHS,
                  output: str | None = None, write: bool = True) -> DataFrame:
    """All demand series; written partitioned by company, then read back."""
    s = _series(spark, root, as_of, months, by_company=write)
    if not write:
        return s
    path = _out(spark, output, "demand_series")
    demand_plan.write_series(s, path)
    return spark.read.schema(s.schema).parquet(path).select(*demand_plan.SERIES_COLUMNS)


def impute_avg_price(spark: SparkSession, root: str, as_of=AS_OF,
                     months: int = LOOKBACK_MONTHS) -> DataFrame:
    s = _series(spark, root, as_of, months, impute=True, by_company=True)
    return s.select(*demand_ops.SERIES_KEY, "ds", "y", "avg_price")


def demand_cache_refresh(spark: SparkSession, root: str, as_of=AS_OF,
                         months: int = LOOKBACK_MONTHS, output: str | None = None) -> DataFrame:
    s = _series(spark, root, as_of, months, by_company=True)
    return demand_plan.demand_cache_refresh(spark, s, _out(spark, output, "demand_cache"),
                                            as_of, months)


def demand_forecast(spark: SparkSession, root: str, as_of=AS_OF, months: int = LOOKBACK_MONTHS,
                    horizon: int = 14) -> DataFrame:
    s = _series(spark, root, as_of, months, by_company=True)
    return demand_plan.demand_forecast(s, as_of, horizon)


def forecast_backtest(spark: SparkSession, root: str, start=HELD_OUT_FROM, days: int = 28,
                      output: str | None = None) -> DataFrame:
    """Write daily forecasts beside the actual units, by company; return the errors of every series."""
    t = Tables(spark, root)
    path = f"{_out(spark, output, 'forecast_backtest')}/daily"
    daily = backtest_plan.daily_forecasts(t.inv_producto_sucursal, t.transacion_encabezado, t.transacion_detalle,
                                          start, days)
    demand_plan.write_series(daily.hint("rebalance", "id_empresa"), path)
    return backtest_plan.forecast_errors(spark.read.schema(daily.schema).parquet(path))


# --- catalog -----------------------------------------------------------------------------------

def _base(t: Tables) -> DataFrame:
    return catalog_ops.catalog_base(t.inv_producto_sucursal, t.inv_producto, t.inv_categoria,
                                    t.adm_impuestos, t.inv_marca, t.adm_cliente)


def catalog_join(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.catalog_join(_base(Tables(spark, root)))


def sellable_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_ops.sellable_products(t.inv_producto, t.inv_producto_sucursal)


def component_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.component_products(_base(Tables(spark, root)))


def catalog_page(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.catalog_page(_base(Tables(spark, root)))


def category_path(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_ops.category_path(t.inv_producto, t.inv_categoria)


def price_and_tax(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_ops.price_and_tax(t.inv_producto, t.inv_producto_sucursal, t.adm_sucursal,
                                     t.adm_impuestos)


def decode_product_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_ops.decode_product_codes(t.inv_producto, t.inv_producto_sucursal,
                                            t.adm_impuestos)


def round_quantity(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.round_quantity_rows(Tables(spark, root).inv_producto_sucursal)


def round_money(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.round_money_rows(Tables(spark, root).inv_producto_sucursal)


def lenient_number(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.lenient_number_rows(Tables(spark, root).adm_impuestos)


def presentation_tiers(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.presentation_tiers(Tables(spark, root).inv_producto)


def compound_options(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_ops.compound_options(t.inv_producto, t.inv_producto_sucursal,
                                        catalog_ops.component_products(_base(t)))


def category_list(spark: SparkSession, root: str) -> DataFrame:
    return catalog_ops.category_list(Tables(spark, root).inv_categoria)


def product_catalog(spark: SparkSession, root: str, compound_config: DataFrame | None = None,
                    images: DataFrame | None = None, catalog_name: str | None = "online"
                    ) -> DataFrame:
    """Nested catalog documents; ingredients and images come from optional extra tables."""
    t = Tables(spark, root)
    return catalog_plan.product_catalog(t.inv_producto_sucursal, t.inv_producto, t.inv_categoria,
                                        t.adm_impuestos, t.inv_marca, t.adm_cliente,
                                        t.adm_sucursal, compound_config, images, catalog_name)


def duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    return product_ops.duplicate_products(Tables(spark, root).inv_producto)


def price_benchmark(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_ops.price_benchmark(t.inv_producto, t.inv_producto_sucursal)


# --- back office -------------------------------------------------------------------------------

def supplier_list(spark: SparkSession, root: str) -> DataFrame:
    return backoffice_ops.supplier_list(Tables(spark, root).adm_cliente)


def branch_settings(spark: SparkSession, root: str) -> DataFrame:
    return backoffice_ops.branch_settings(Tables(spark, root).adm_sucursal)


def module_flag(spark: SparkSession, root: str) -> DataFrame:
    return backoffice_ops.module_flag(Tables(spark, root).adm_sucursal)


def cash_close_window(spark: SparkSession, root: str,
                      as_of: dt.datetime = dt.datetime.combine(AS_OF, dt.time())) -> DataFrame:
    return backoffice_ops.cash_close_window(Tables(spark, root).transacion_encabezado, as_of)


def round_to_step(spark: SparkSession, root: str, digits: int = 1, is_decimal: bool = True,
                  places: int = 2) -> DataFrame:
    return backoffice_ops.round_to_step(Tables(spark, root).transacion_encabezado, digits,
                                        is_decimal, places)


def replenishment_plan(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the order proposals partitioned by company and return them."""
    t = Tables(spark, root)
    plan = replenishment_ops.replenishment_plan(t.inv_producto_sucursal, t.transacion_encabezado, t.transacion_detalle)
    path = f"{_out(spark, output, 'replenishment_plan')}/plan"
    plan.hint("rebalance", "id_empresa").write.mode("overwrite").partitionBy("id_empresa").parquet(path)
    return spark.read.schema(plan.schema).parquet(path).select(*plan.columns)


def reference_audit(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Count how every reference resolves; write the rows with an unresolved one to ``quarantine``."""
    out = _out(spark, output, "reference_audit")
    tables = {name: scan_tables(spark, root, name) for name in audit_ops.AUDITED_TABLES}
    audit_ops.reference_values(tables).write.mode("overwrite").parquet(f"{out}/values")
    values = spark.read.parquet(f"{out}/values")
    audit_ops.unresolved_rows(tables, values).write.mode("overwrite").partitionBy("relation").parquet(f"{out}/quarantine")
    return audit_ops.reference_counts(values)


def invoice_number_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.invoice_number_audit(Tables(spark, root).transacion_encabezado)


# --- companies and control tables --------------------------------------------------------------

def active_companies(spark: SparkSession, root: str) -> DataFrame:
    return company_ops.active_companies(Tables(spark, root).empresas)


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return company_ops.company_profile(t.empresas, t.adm_sucursal)


def branch_company(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return company_ops.branch_company(t.empresas, t.adm_sucursal)


def branch_currency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return company_ops.branch_currency(t.empresas, t.adm_sucursal)


def company_family(spark: SparkSession, root: str) -> DataFrame:
    return company_ops.company_family(Tables(spark, root).empresas)


def company_logo(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return control_ops.company_logo(t.empresas, t.adm_sucursal)


def store_urls(spark: SparkSession, root: str, base_url: str = control_ops.STORE_URL) -> DataFrame:
    return control_ops.store_urls(Tables(spark, root).empresas, base_url)


def einvoice_balance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return control_ops.einvoice_balance(t.empresas, t.adm_sucursal)


def recent_activation_attempts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return control_ops.recent_activation_attempts(t.empresas, t.adm_sucursal, as_of)


def grant_plan_grace(spark: SparkSession, root: str, payments: DataFrame,
                     now: dt.datetime = dt.datetime.combine(AS_OF, dt.time()),
                     output: str | None = None) -> DataFrame:
    """Write the companies with their days of grace; return what each paying company got."""
    out = _out(spark, output, "grant_plan_grace")
    new, results = control_ops.grant_plan_grace(Tables(spark, root).empresas, payments, now)
    new.write.mode("overwrite").parquet(f"{out}/empresas")
    return results


def active_event_flag(spark: SparkSession, root: str, text: str = "order") -> DataFrame:
    t = Tables(spark, root)
    return control_ops.active_event_flag(t.empresas, t.adm_sucursal, text)


def tenant_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return control_ops.tenant_directory(t.empresas, t.adm_sucursal)


def active_sequences(spark: SparkSession, root: str) -> DataFrame:
    return control_ops.active_sequences(Tables(spark, root).adm_consecutivos)


def employee_sequences(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return control_ops.employee_sequences(t.adm_empleados, t.adm_consecutivos, t.adm_sucursal)


def permission_check(spark: SparkSession, root: str,
                     permission: int = control_ops.SEQUENCE_PERMISSION) -> DataFrame:
    t = Tables(spark, root)
    return control_ops.permission_check(t.adm_empleados, t.transacion_encabezado, permission)


def transaction_by_tag(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return control_ops.transaction_by_tag(t.transacion_encabezado_ext, t.transacion_encabezado,
                                          t.adm_cliente)


def backfill_columns(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the filled header extensions and the extended ledger; return the extensions."""
    t = Tables(spark, root)
    out = _out(spark, output, "backfill_columns")
    ledger = control_ops.column_ledger(t.empresas)
    filled, added = control_ops.backfill_columns(t.transacion_encabezado_ext, ledger)
    filled.write.mode("overwrite").parquet(f"{out}/transacion_encabezado_ext")
    ledger.unionByName(added).write.mode("overwrite").parquet(f"{out}/columnas_creadas")
    return spark.read.schema(filled.schema).parquet(f"{out}/transacion_encabezado_ext")


# --- parking -----------------------------------------------------------------------------------

def classify_plates(spark: SparkSession, root: str) -> DataFrame:
    return parking_ops.classify_plates(Tables(spark, root).gate_events)


def local_time(spark: SparkSession, root: str) -> DataFrame:
    return parking_ops.local_time(Tables(spark, root).gate_events)


def exempt_plates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return parking_ops.exempt_plates(t.gate_events, t.adm_sucursal)


def grace_minutes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return parking_ops.grace_minutes(t.gate_events, t.adm_sucursal)


def parking_entries(spark: SparkSession, root: str) -> DataFrame:
    return parking_ops.parking_entries(Tables(spark, root).gate_events)


def document_codes(spark: SparkSession, root: str) -> DataFrame:
    return parking_ops.document_codes(Tables(spark, root).gate_events)


def parking_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return occupancy_ops.parking_occupancy(Tables(spark, root).gate_events)


def parking_gate_stream(spark: SparkSession, root: str, output: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Run the gate stream over the available events and return the decision log."""
    run = uuid.uuid4().hex
    out = output or shared_dir(spark, f"parking_gate/{run}/out")
    ckpt = checkpoint or shared_dir(spark, f"parking_gate/{run}/checkpoint")
    events = read_stream(spark, root, "gate_events")
    gate_stream.run_gate_stream(spark, events, Tables(spark, root).adm_sucursal, out, ckpt)
    return gate_stream.read_decisions(spark, out)


# --- payments ----------------------------------------------------------------------------------

def active_payment_intents(spark: SparkSession, root: str) -> DataFrame:
    return payment_ops.active_payment_intents(Tables(spark, root).boton_pago_intencion)


def reconcile_payments(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Settle approved payments; writes receipts, the new intent snapshot and counts per company.

    Receipts are appended to those that ``output`` holds from earlier runs, and a code that has one
    gets none again. Returns all receipts.
    """
    t = Tables(spark, root)
    out = output or shared_dir(spark, f"reconcile_payments/{uuid.uuid4().hex}")
    stored = read_if_present(spark, pay_stream.RECEIPT_SCHEMA, f"{out}/receipts")
    new, snap, counts = payment_ops.reconcile_payments(t.boton_pago_intencion, t.payment_status, stored)
    new.write.mode("append").parquet(f"{out}/receipts")
    snap.write.mode("overwrite").parquet(f"{out}/intents")
    counts.write.mode("overwrite").parquet(f"{out}/settled_counts")
    return spark.read.schema(new.schema).parquet(f"{out}/receipts").select(*payment_ops.RECEIPT_COLUMNS)


def payment_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_ops.payment_audit(t.payment_status, t.boton_pago_intencion)


def payment_webhook_stream(spark: SparkSession, root: str, output: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Run the payment webhook stream over the available replies; return all receipts."""
    run = uuid.uuid4().hex
    out = output or shared_dir(spark, f"payment_webhook/{run}/out")
    ckpt = checkpoint or shared_dir(spark, f"payment_webhook/{run}/checkpoint")
    replies = read_stream(spark, root, "payment_status")
    pay_stream.run_payment_stream(spark, replies, Tables(spark, root).boton_pago_intencion, out,
                                  ckpt)
    return pay_stream.read_receipts(spark, f"{out}/receipts").select(*payment_ops.RECEIPT_COLUMNS)


# --- sources -----------------------------------------------------------------------------------

def tenant_scan(spark: SparkSession, root: str, companies=(1, 2, 3),
                table: str = "transacion_detalle") -> DataFrame:
    df = scan_tables(spark, root, table, companies)
    if table == "transacion_detalle":
        df = df.select("id_empresa", "id_detalle_transacion", "id_transacion", "id_producto",
                       "cantidad", "total", "fecha_registro")
    return df


def json_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Sellable products written as JSON lines per company; rows written per company."""
    out = output or shared_dir(spark, f"json_export/{uuid.uuid4().hex}")
    return json_sink.json_export(spark, sellable_products(spark, root), out)


def report_export(spark: SparkSession, root: str, d1=REPORT_FROM, d2=REPORT_TO,
                  output: str | None = None) -> DataFrame:
    """The sales report as one workbook per company and branch; one row per file written."""
    out = output or shared_dir(spark, f"report_export/{uuid.uuid4().hex}")
    rep = sales_report(spark, root, d1, d2, write=False)
    files = workbook_sink.write_workbooks(rep, f"{out}/workbooks")
    files.write.mode("overwrite").parquet(f"{out}/manifest")
    return (spark.read.schema(workbook_sink.RESULT_SCHEMA).parquet(f"{out}/manifest")
            .select("id_empresa", "id_sucursal", "n_rows"))


def jdbc_ingest(spark: SparkSession, root: str, url_for=None, properties: dict | None = None,
                table: str = "transacion_detalle", key: str = "id_detalle_transacion",
                num_partitions: int = 4, output: str | None = None) -> DataFrame:
    """Extract ``table`` of every company into one company-partitioned table.

    With ``url_for`` (company -> JDBC URL; None -> the central database) companies, key ranges, counts and rows
    all come from the databases. Without it the source is the table's files under ``root``.
    """
    out = output or shared_dir(spark, f"jdbc_ingest/{uuid.uuid4().hex}")
    if url_for is not None:
        source = extract.TenantSource(extract.jdbc_load(spark, url_for, properties or {}), table, key)
        extract.extract_source(spark, source, out, num_partitions)
    else:
        src = scan_tables(spark, root, table)
        counts = extract.write_extract(spark, table, *extract.typed(src, table, None), out)
        extract.check_counts(counts, src.groupBy("id_empresa").agg(F.count("*").alias("source")))
    data = spark.read.schema(TABLES[table]).parquet(f"{out}/data")
    if table == "transacion_detalle":
        data = data.select("id_empresa", "id_detalle_transacion", "id_transacion", "id_producto",
                           "cantidad", "total", "fecha_registro")
    return data


def named_query(spark: SparkSession, root: str, name: str = "daily_branch_sales",
                d1=REPORT_FROM, d2=REPORT_TO) -> DataFrame:
    named.register_tables(spark, root, ["transacion_encabezado", "transacion_detalle"])
    return named.named_query(spark, name, d1=str(d1), d2=str(d2))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "dt", "uuid", "read_if_present", "read_stream", "TABLES", "json_sink", "workbook_sink", "extract", "named", "DataFrame", "SparkSession", "F", "Tables", "shared_dir", "scan_tables"}]
