"""What the sales operators return, stated as DuckDB SQL over the tables (views named as the
tables), with the jobs' default parameters. Tests compare the Spark results with these."""

VALID_SALES_SQL = """
SELECT id_empresa, id_transacion, id_sucursal, id_cliente, id_empleado, tipoDocumento,
       fecha_registro, total_neto
FROM transacion_encabezado
WHERE tipoDocumento IN (1, 9) AND es_nula = 0
  AND fecha_registro >= TIMESTAMP '2025-01-01 00:00:00'
  AND fecha_registro < TIMESTAMP '2025-07-01 00:00:00'
"""

SALES_LINE_JOIN_SQL = """
SELECT d.id_empresa, d.id_detalle_transacion, d.id_transacion, h.id_sucursal, h.tipoDocumento,
       h.es_nula, d.fecha_registro, d.id_producto, d.cantidad, d.cantidad_develta, d.total,
       d.costo, ps.costo AS costo_sucursal, ps.id_proveedor, sup.nombre_cliente AS provedor,
       h.id_cliente, cus.nombre_cliente, cat.nombre_categoria, mar.nombre_marca
FROM transacion_detalle d
JOIN transacion_encabezado h ON h.id_empresa = d.id_empresa AND h.id_transacion = d.id_transacion
JOIN inv_producto p ON p.id_empresa = d.id_empresa AND p.id_producto = d.id_producto
JOIN inv_producto_sucursal ps ON ps.id_empresa = d.id_empresa AND ps.id = d.id_producto_sucursal
JOIN adm_cliente sup ON sup.id_empresa = d.id_empresa AND sup.id_cliente = ps.id_proveedor
JOIN adm_cliente cus ON cus.id_empresa = d.id_empresa AND cus.id_cliente = h.id_cliente
JOIN inv_categoria cat ON cat.id_empresa = d.id_empresa AND cat.id_categoria = p.id_categoria
JOIN inv_marca mar ON mar.id_empresa = d.id_empresa AND mar.id_marca = p.id_marca
"""

NET_OF_RETURNS_SQL = """
SELECT d.id_empresa, d.id_detalle_transacion,
       CAST(d.cantidad AS DOUBLE) - ABS(CAST(d.cantidad_develta AS DOUBLE)) AS cantidad_neta,
       CASE WHEN d.cantidad = 0 THEN NULL ELSE CAST(d.total AS DOUBLE) / CAST(d.cantidad AS DOUBLE)
            * (CAST(d.cantidad AS DOUBLE) - ABS(CAST(d.cantidad_develta AS DOUBLE))) END AS total_neto,
       CASE WHEN d.cantidad = 0 THEN NULL ELSE CAST(d.costo AS DOUBLE) / CAST(d.cantidad AS DOUBLE)
            * (CAST(d.cantidad AS DOUBLE) - ABS(CAST(d.cantidad_develta AS DOUBLE))) END AS costo_neto,
       CASE WHEN d.cantidad IS NULL OR d.cantidad_develta IS NULL THEN NULL
            ELSE COALESCE(CAST(ps.costo AS DOUBLE) * (CAST(d.cantidad AS DOUBLE)
                 - ABS(CAST(d.cantidad_develta AS DOUBLE))), 0) END AS costo_actual
FROM transacion_detalle d
LEFT JOIN inv_producto_sucursal ps ON ps.id_empresa = d.id_empresa AND ps.id = d.id_producto_sucursal
"""

MONTH_SPAN_CHECK_SQL = """
SELECT id_empresa, id_sucursal, d1, d2,
       CAST((year(d2) - year(d1)) * 12 + month(d2) - month(d1) AS INTEGER) AS months,
       (year(d2) - year(d1)) * 12 + month(d2) - month(d1) > 6 AS too_long
FROM (SELECT id_empresa, id_sucursal, CAST(MIN(fecha_registro) AS DATE) AS d1,
             CAST(MAX(fecha_registro) AS DATE) AS d2
      FROM transacion_encabezado GROUP BY id_empresa, id_sucursal)
"""

COUNTING_LINES_SQL = """
SELECT d.*, h.id_sucursal, CAST(d.fecha_registro AS DATE) AS sale_date
FROM transacion_detalle d
JOIN transacion_encabezado h ON h.id_empresa = d.id_empresa AND h.id_transacion = d.id_transacion
WHERE h.tipoDocumento IN (1, 9) AND h.es_nula = 0
"""

FIRST_SALE_DATE_SQL = f"""
SELECT id_empresa, id_sucursal, id_producto, MIN(fecha_registro) AS first_sale
FROM ({COUNTING_LINES_SQL}) GROUP BY id_empresa, id_sucursal, id_producto
"""

DAILY_SUMS_SQL = f"""
SELECT id_empresa, id_sucursal, id_producto, sale_date,
       SUM(cantidad - cantidad_develta) AS u,
       SUM(CASE WHEN cantidad = 0 THEN NULL ELSE CAST(total AS DOUBLE) / CAST(cantidad AS DOUBLE)
           * CAST(cantidad - cantidad_develta AS DOUBLE) END) AS rev,
       SUM(CASE WHEN cantidad = 0 THEN NULL ELSE CAST(descuento_valor AS DOUBLE)
           / CAST(cantidad AS DOUBLE) * CAST(cantidad - cantidad_develta AS DOUBLE) END) AS disc,
       CAST(SUM(es_promocion) AS BIGINT) AS num_promotions,
       CAST(COUNT(*) FILTER (WHERE descuento_valor > 0) AS BIGINT) AS num_discounts
FROM ({COUNTING_LINES_SQL}) GROUP BY id_empresa, id_sucursal, id_producto, sale_date
"""

DAILY_SALES_SQL = f"""
SELECT id_empresa, id_sucursal, id_producto, sale_date,
       ROUND(CAST(u AS DOUBLE), 2) AS units, ROUND(rev, 2) AS revenue,
       ROUND(CASE WHEN u = 0 THEN NULL ELSE rev / CAST(u AS DOUBLE) END, 2) AS avg_price,
       ROUND(CASE WHEN u = 0 THEN NULL ELSE disc / CAST(u AS DOUBLE) END, 2) AS avg_discount,
       num_promotions, num_discounts
FROM ({DAILY_SUMS_SQL})
"""

DEMAND_FEATURES_SQL = f"""
SELECT id_empresa, id_sucursal, id_producto, sale_date AS ds,
       COALESCE(units, 0) AS y, COALESCE(revenue, 0) AS total_price,
       COALESCE(avg_price, 0) AS avg_price, COALESCE(avg_discount, 0) AS avg_discount,
       COALESCE(num_promotions, 0) AS num_promotions, COALESCE(num_discounts, 0) AS num_discounts,
       CASE WHEN COALESCE(num_promotions, 0) > 0 THEN 1 ELSE 0 END AS promotions_flag,
       CASE WHEN COALESCE(num_discounts, 0) > 0 THEN 1 ELSE 0 END AS discounts_flag
FROM ({DAILY_SALES_SQL})
"""

BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT l.id_empresa, l.id_transacion, l.id_producto
  FROM transacion_detalle l JOIN transacion_encabezado h USING (id_empresa, id_transacion)
  WHERE h."tipoDocumento" IN (1, 9) AND h.es_nula = 0),
held AS (SELECT id_empresa, id_producto, COUNT(*) AS n FROM items GROUP BY ALL),
every AS (SELECT id_empresa, COUNT(DISTINCT id_transacion) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.id_empresa, a.id_producto AS product_a, b.id_producto AS product_b, COUNT(*) AS tickets
  FROM items a JOIN items b ON a.id_empresa = b.id_empresa AND a.id_transacion = b.id_transacion
                           AND a.id_producto < b.id_producto
  GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT p.id_empresa, product_a, product_b, tickets, a.n AS tickets_a, b.n AS tickets_b,
       tickets * e.n / (a.n * b.n::DOUBLE) AS lift
FROM pairs p JOIN held a ON a.id_empresa = p.id_empresa AND a.id_producto = product_a
             JOIN held b ON b.id_empresa = p.id_empresa AND b.id_producto = product_b
             JOIN every e ON e.id_empresa = p.id_empresa
"""
