"""What the sales figures are, as DuckDB SQL."""

SALES_SUMMARY_SQL = """
WITH j AS (
  SELECT h.id_empresa, h.id_sucursal, p.id_categoria, date_trunc('month', h.fecha_registro)::DATE AS mes,
         h.id_transacion AS ticket, NULLIF(h.id_cliente, 1) AS customer, l.cantidad::DOUBLE AS q, l.total::DOUBLE AS t,
         l.costo::DOUBLE AS c, l.cantidad::DOUBLE - ABS(l.cantidad_develta::DOUBLE) AS n
  FROM transacion_detalle l JOIN transacion_encabezado h USING (id_empresa, id_transacion)
  LEFT JOIN inv_producto p ON p.id_empresa = l.id_empresa AND p.id_producto = l.id_producto
  WHERE h."tipoDocumento" IN (1, 9) AND h.es_nula = 0)
SELECT id_empresa, GROUPING(id_sucursal) = 0 AS by_branch, GROUPING(id_categoria) = 0 AS by_category,
       GROUPING(mes) = 0 AS by_month, id_sucursal, id_categoria, mes, COUNT(DISTINCT ticket) AS tickets,
       COUNT(DISTINCT customer) AS customers, COALESCE(SUM(n), 0) AS units,
       COALESCE(SUM(t / NULLIF(q, 0) * n), 0) AS revenue, COALESCE(SUM(c / NULLIF(q, 0) * n), 0) AS cost
FROM j GROUP BY id_empresa, CUBE (id_sucursal, id_categoria, mes)
"""

TAX_RETURN_SQL = """
WITH j AS (
  SELECT h.id_empresa, date_trunc('month', h.fecha_registro)::DATE AS mes, i.id_impuesto, i.tipo_impuesto AS kind,
         i.valor_impuesto::DOUBLE AS v, l.cantidad::DOUBLE - ABS(l.cantidad_develta::DOUBLE) AS n,
         l.total::DOUBLE / NULLIF(l.cantidad::DOUBLE, 0) AS price,
         COALESCE(b.vender_con_impuestos = 0 AND b.vender_impuestos_agregado IN (0, 1), FALSE) AS untaxed
  FROM transacion_detalle l JOIN transacion_encabezado h USING (id_empresa, id_transacion)
  LEFT JOIN inv_producto_sucursal s ON s.id_empresa = l.id_empresa AND s.id = l.id_producto_sucursal
  LEFT JOIN adm_impuestos i ON i.id_empresa = l.id_empresa AND i.id_impuesto = s.id_impuesto
  LEFT JOIN adm_sucursal b ON b.id_empresa = h.id_empresa AND b.id_sucursal = h.id_sucursal
  WHERE h."tipoDocumento" IN (1, 9) AND h.es_nula = 0)
SELECT id_empresa, mes, id_impuesto, COUNT(*) AS lines, COALESCE(SUM(price * n), 0) AS sales,
       COALESCE(SUM(CASE WHEN price * n IS NULL OR untaxed OR v IS NULL OR v <= 0 THEN 0 WHEN kind = 2 THEN v * n
                         ELSE price * n - price * n / (1 + v / 100) END), 0) AS tax
FROM j GROUP BY ALL
"""
