"""Each job over the sf0.01 tables agrees with the SQL statement of what it returns."""

import pytest

from compare import diff
from mostrador import jobs
from mostrador.operators import (audits_sql, backoffice_sql, catalog_sql, figures_sql, parking_sql,
                                 payments_sql, products_sql, sales_sql)
from mostrador.plans import demand_sql, sales_report_sql

CASES = [
    (jobs.valid_sales, sales_sql.VALID_SALES_SQL),
    (jobs.sales_line_join, sales_sql.SALES_LINE_JOIN_SQL),
    (jobs.net_of_returns, sales_sql.NET_OF_RETURNS_SQL),
    (jobs.month_span_check, sales_sql.MONTH_SPAN_CHECK_SQL),
    (jobs.sales_report, sales_report_sql.SALES_REPORT_SQL),
    (jobs.report_export, sales_report_sql.REPORT_EXPORT_SQL),
    (jobs.first_sale_date, sales_sql.FIRST_SALE_DATE_SQL),
    (jobs.daily_sales, sales_sql.DAILY_SALES_SQL),
    (jobs.demand_features, sales_sql.DEMAND_FEATURES_SQL),
    (jobs.lookback_window, demand_sql.LOOKBACK_WINDOW_SQL),
    (jobs.calendar_fill, demand_sql.CALENDAR_FILL_SQL),
    (jobs.demand_series, demand_sql.DEMAND_SERIES_SQL),
    (jobs.catalog_join, catalog_sql.CATALOG_JOIN_SQL),
    (jobs.sellable_products, catalog_sql.SELLABLE_PRODUCTS_SQL),
    (jobs.component_products, catalog_sql.COMPONENT_PRODUCTS_SQL),
    (jobs.catalog_page, catalog_sql.CATALOG_PAGE_SQL),
    (jobs.category_path, catalog_sql.CATEGORY_PATH_SQL),
    (jobs.price_and_tax, catalog_sql.PRICE_AND_TAX_SQL),
    (jobs.decode_product_codes, catalog_sql.DECODE_PRODUCT_CODES_SQL),
    (jobs.round_quantity, catalog_sql.ROUND_QUANTITY_SQL),
    (jobs.round_money, catalog_sql.ROUND_MONEY_SQL),
    (jobs.lenient_number, catalog_sql.LENIENT_NUMBER_SQL),
    (jobs.category_list, catalog_sql.CATEGORY_LIST_SQL),
    (jobs.supplier_list, backoffice_sql.SUPPLIER_LIST_SQL),
    (jobs.branch_settings, backoffice_sql.BRANCH_SETTINGS_SQL),
    (jobs.cash_close_window, backoffice_sql.CASH_CLOSE_WINDOW_SQL),
    (jobs.round_to_step, backoffice_sql.ROUND_TO_STEP_SQL),
    (jobs.classify_plates, parking_sql.CLASSIFY_PLATES_SQL),
    (jobs.local_time, parking_sql.LOCAL_TIME_SQL),
    (jobs.active_payment_intents, payments_sql.ACTIVE_PAYMENT_INTENTS_SQL),
    (jobs.reconcile_payments, payments_sql.RECONCILE_PAYMENTS_SQL),
    (jobs.bought_together, sales_sql.BOUGHT_TOGETHER_SQL),
    (jobs.parking_occupancy, parking_sql.PARKING_OCCUPANCY_SQL),
    (jobs.replenishment_plan, backoffice_sql.REPLENISHMENT_PLAN_SQL),
    (jobs.reference_audit, audits_sql.REFERENCE_AUDIT_SQL),
    (jobs.payment_audit, payments_sql.PAYMENT_AUDIT_SQL),
    (jobs.sales_summary, figures_sql.SALES_SUMMARY_SQL),
    (jobs.tax_return, figures_sql.TAX_RETURN_SQL),
    (jobs.duplicate_products, products_sql.DUPLICATE_PRODUCTS_SQL),
    (jobs.price_benchmark, products_sql.PRICE_BENCHMARK_SQL),
    (jobs.invoice_number_audit, audits_sql.INVOICE_NUMBER_AUDIT_SQL),
]


# Rounded amounts may differ by one cent where a decimal tie meets a double sum.
ROUNDED = {jobs.sales_report, jobs.daily_sales, jobs.demand_features, jobs.calendar_fill, jobs.demand_series}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    assert diff(job(spark, data_root), sql, data_root, absol=0.011 if job in ROUNDED else 1e-6) == []


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert diff(job(spark, odd_root), sql, odd_root, absol=0.011 if job in ROUNDED else 1e-6) == []
