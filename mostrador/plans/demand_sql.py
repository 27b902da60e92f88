"""What the demand jobs return, stated as DuckDB SQL with the default ``as_of`` (2026-07-01)
and a 12-month look-back (cutoff 2025-07-01). Tests compare the Spark results with these."""

from mostrador.operators.sales_sql import COUNTING_LINES_SQL, DEMAND_FEATURES_SQL

_KEYS = "SELECT DISTINCT id_empresa, id_sucursal, id_producto FROM inv_producto_sucursal"
_FIRST = f"""SELECT id_empresa, id_sucursal, id_producto, MIN(sale_date) AS first_sale
FROM ({COUNTING_LINES_SQL}) GROUP BY id_empresa, id_sucursal, id_producto"""

LOOKBACK_WINDOW_SQL = f"""
SELECT k.id_empresa, k.id_sucursal, k.id_producto, f.first_sale,
       GREATEST(DATE '2025-07-01', COALESCE(f.first_sale, DATE '2025-07-01')) AS window_start,
       DATE '2026-06-30' AS window_end,
       CAST(CASE WHEN GREATEST(DATE '2025-07-01', COALESCE(f.first_sale, DATE '2025-07-01'))
                 > DATE '2026-06-30' THEN 0
            ELSE DATE '2026-06-30' - GREATEST(DATE '2025-07-01',
                 COALESCE(f.first_sale, DATE '2025-07-01')) + 1 END AS INTEGER) AS days
FROM ({_KEYS}) k LEFT JOIN ({_FIRST}) f USING (id_empresa, id_sucursal, id_producto)
"""

CALENDAR_FILL_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS ds
              FROM range(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
sold AS (SELECT id_empresa, id_sucursal, id_producto, sale_date AS ds,
                SUM(cantidad - cantidad_develta) AS u
         FROM ({COUNTING_LINES_SQL}) GROUP BY ALL)
SELECT k.id_empresa, k.id_sucursal, k.id_producto, days.ds,
       COALESCE(ROUND(CAST(s.u AS DOUBLE), 2), 0) AS units
FROM ({_KEYS}) k CROSS JOIN days
LEFT JOIN sold s ON s.id_empresa = k.id_empresa AND s.id_sucursal = k.id_sucursal
     AND s.id_producto = k.id_producto AND s.ds = days.ds
"""

DEMAND_SERIES_SQL = f"""
WITH w AS ({LOOKBACK_WINDOW_SQL}),
days AS (SELECT w.id_empresa, w.id_sucursal, w.id_producto, CAST(d AS DATE) AS ds
         FROM w, range(w.window_start, w.window_end + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE w.days > 0),
f AS ({DEMAND_FEATURES_SQL})
SELECT days.id_empresa, days.id_sucursal, days.id_producto, days.ds,
       COALESCE(f.y, 0) AS y, COALESCE(f.total_price, 0) AS total_price,
       COALESCE(f.avg_price, 0) AS avg_price, COALESCE(f.avg_discount, 0) AS avg_discount,
       COALESCE(f.num_promotions, 0) AS num_promotions,
       COALESCE(f.num_discounts, 0) AS num_discounts,
       COALESCE(f.promotions_flag, 0) AS promotions_flag,
       COALESCE(f.discounts_flag, 0) AS discounts_flag
FROM days LEFT JOIN f USING (id_empresa, id_sucursal, id_producto, ds)
"""
