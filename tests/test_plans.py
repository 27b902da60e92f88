"""Physical plans: filters reach the scans, projections are pruned, no cartesian products and no
Python evaluation in the batch jobs."""

import contextlib
import io

from mostrador import jobs
from mostrador.operators.demand import impute_avg_price
from mostrador.plans import demand


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_sales_report_pushes_filters_and_prunes(spark, data_root):
    p = plan(jobs.sales_report(spark, data_root, write=False))
    assert "In(tipoDocumento, [1,9])" in p and "EqualTo(es_nula,0)" in p
    assert "GreaterThanOrEqual(fecha_registro" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    header_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")
                     and "tipoDocumento" in line]
    assert header_schema and all("total_neto" not in line for line in header_schema)


def test_demand_series_has_no_cartesian_product(spark, data_root):
    p = plan(jobs.demand_series(spark, data_root, write=False))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "Generate explode" in p or "Generate" in p


def test_calendar_days_are_generated_after_the_last_shuffle(spark, data_root):
    series = jobs.demand_series(spark, data_root, write=False)
    for df in (series, demand.demand_forecast(series, jobs.AS_OF), jobs.impute_avg_price(spark, data_root)):
        tree = plan(df).split("\n\n")[0]
        assert "Generate" in tree and "Exchange" not in tree[:tree.index("Generate")]


def test_prices_filled_before_the_calendar_equal_those_filled_after(spark, odd_root):
    series = jobs.demand_series(spark, odd_root, write=False)
    after = impute_avg_price(series).select("id_empresa", "id_sucursal", "id_producto", "ds", "y", "avg_price")
    before = jobs.impute_avg_price(spark, odd_root)
    assert before.where("avg_price > 0").count() > 0
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_catalog_jobs_stay_in_the_jvm(spark, data_root):
    for job in (jobs.catalog_page, jobs.price_and_tax, jobs.compound_options,
                jobs.presentation_tiers, jobs.daily_sales):
        p = plan(job(spark, data_root))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
        assert "CartesianProduct" not in p
