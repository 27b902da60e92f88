"""What the back-office operators return, stated as DuckDB SQL with the jobs' defaults."""

SUPPLIER_LIST_SQL = """
SELECT id_empresa, id_cliente, nombre_cliente, identificacion FROM adm_cliente
WHERE es_activo = 1 AND es_proveedor = 1 AND id_cliente > 2
"""

BRANCH_SETTINGS_SQL = """
SELECT id_empresa, id_sucursal, nombre_sucursal, vender_con_impuestos, vender_impuestos_agregado,
       activar_venta_compra_licores, vender_ip_estampilla, digitos_decimales, reondeoTotales,
       simbolo_moneda, conf_modulos, personalizado
FROM adm_sucursal
"""

CASH_CLOSE_WINDOW_SQL = """
SELECT id_empresa, id_sucursal, id_empleado,
       MIN(CASE WHEN es_nula = 0 THEN fecha_real END) AS desde,
       TIMESTAMP '2026-07-01 00:00:00' AS hasta
FROM transacion_encabezado GROUP BY id_empresa, id_sucursal, id_empleado
UNION ALL
SELECT id_empresa, id_sucursal, 0 AS id_empleado,
       MIN(CASE WHEN es_nula = 0 THEN fecha_real END) AS desde,
       TIMESTAMP '2026-07-01 00:00:00' AS hasta
FROM transacion_encabezado GROUP BY id_empresa, id_sucursal
"""

ROUND_TO_STEP_SQL = """
WITH x AS (SELECT id_empresa, id_transacion, CAST(total_neto AS DOUBLE) AS v, total_neto
           FROM transacion_encabezado),
t AS (SELECT *, CASE WHEN v < 0 THEN ceil(v) ELSE floor(v) END AS tr FROM x),
c AS (SELECT *, floor((v - tr) * 100 + 0.5) AS cents FROM t)
SELECT id_empresa, id_transacion,
       COALESCE(CASE WHEN cents = 0 THEN ceil(v / 10 - 0.5) * 10
                     ELSE tr + ceil(cents / 10 - 0.5) * 10 / 100 END, 0) AS rounded,
       CAST(round(total_neto, 2) AS DOUBLE) AS to_places
FROM c
"""

REPLENISHMENT_PLAN_SQL = """
WITH open_orders AS (
  SELECT h.id_empresa, h.id_sucursal, l.id_producto, SUM(l.cantidad - ABS(COALESCE(l.cantidad_develta, 0))) AS q
  FROM transacion_detalle l JOIN transacion_encabezado h USING (id_empresa, id_transacion)
  WHERE h."tipoDocumento" IN (23, 24) AND h.es_nula = 0 AND h.es_activo = 1 AND l.cantidad IS NOT NULL
  GROUP BY ALL),
stock AS (
  SELECT s.*, COALESCE(q, 0) AS on_order, COALESCE(existencias, 0) + COALESCE(q, 0) AS available
  FROM inv_producto_sucursal s LEFT JOIN open_orders USING (id_empresa, id_sucursal, id_producto)
  WHERE s.es_activo = 1)
SELECT id_empresa, id, id_sucursal, id_producto, id_proveedor, on_order::DOUBLE AS on_order,
       available::DOUBLE AS available, (stock_maximo - available)::DOUBLE AS order_quantity,
       (stock_maximo - available)::DOUBLE * precio_compra::DOUBLE AS order_cost
FROM stock WHERE available <= stock_minino AND available < stock_maximo
"""
