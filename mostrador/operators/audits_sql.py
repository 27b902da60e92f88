"""What the reference audit returns, as DuckDB SQL."""

REFERENCE_AUDIT_SQL = """
WITH refs AS (
  SELECT id_empresa, 'inv_categoria.id_categoria_padre' AS relation, id_categoria_padre AS v, 'cat' AS k FROM inv_categoria
  UNION ALL SELECT id_empresa, 'inv_producto.id_categoria', id_categoria, 'cat' FROM inv_producto
  UNION ALL SELECT id_empresa, 'inv_producto.id_marca', id_marca, 'brand' FROM inv_producto
  UNION ALL SELECT id_empresa, 'inv_producto_sucursal.id_producto', id_producto, 'product' FROM inv_producto_sucursal
  UNION ALL SELECT id_empresa, 'inv_producto_sucursal.id_sucursal', id_sucursal, 'branch' FROM inv_producto_sucursal
  UNION ALL SELECT id_empresa, 'inv_producto_sucursal.id_impuesto', id_impuesto, 'tax' FROM inv_producto_sucursal
  UNION ALL SELECT id_empresa, 'inv_producto_sucursal.id_proveedor', id_proveedor, 'party' FROM inv_producto_sucursal
  UNION ALL SELECT id_empresa, 'transacion_encabezado.id_sucursal', id_sucursal, 'branch' FROM transacion_encabezado
  UNION ALL SELECT id_empresa, 'transacion_encabezado.id_cliente', id_cliente, 'party' FROM transacion_encabezado
  UNION ALL SELECT id_empresa, 'transacion_detalle.id_transacion', id_transacion, 'header' FROM transacion_detalle
  UNION ALL SELECT id_empresa, 'transacion_detalle.id_producto', id_producto, 'product' FROM transacion_detalle
  UNION ALL SELECT id_empresa, 'transacion_detalle.id_producto_sucursal', id_producto_sucursal, 'stock' FROM transacion_detalle),
keys AS (
  SELECT id_empresa, 'cat' AS k, id_categoria AS v FROM inv_categoria
  UNION SELECT id_empresa, 'brand', id_marca FROM inv_marca
  UNION SELECT id_empresa, 'product', id_producto FROM inv_producto
  UNION SELECT id_empresa, 'branch', id_sucursal FROM adm_sucursal
  UNION SELECT id_empresa, 'tax', id_impuesto FROM adm_impuestos
  UNION SELECT id_empresa, 'party', id_cliente FROM adm_cliente
  UNION SELECT id_empresa, 'header', id_transacion FROM transacion_encabezado
  UNION SELECT id_empresa, 'stock', id FROM inv_producto_sucursal)
SELECT r.id_empresa, relation, COUNT(*) AS total, COUNT(*) FILTER (r.v IS NULL) AS empty,
       COUNT(*) FILTER (r.v IS NOT NULL AND keys.v IS NULL) AS missing
FROM refs r LEFT JOIN keys ON keys.id_empresa = r.id_empresa AND keys.k = r.k AND keys.v = r.v
GROUP BY ALL
"""

INVOICE_NUMBER_AUDIT_SQL = r"""
WITH t AS (SELECT id_empresa, regexp_replace(nFactura, '^\s+|\s+$', '', 'g') AS t FROM transacion_encabezado),
d AS (SELECT id_empresa, t, regexp_extract(t, '[0-9]+$') AS d FROM t),
numbers AS (
  SELECT id_empresa, UPPER(LEFT(t, LENGTH(t) - LENGTH(d))) AS serie, d::BIGINT AS n, COUNT(*) AS total
  FROM d WHERE LENGTH(d) BETWEEN 1 AND 18 GROUP BY ALL),
seen AS (SELECT *, LAG(n) OVER (PARTITION BY id_empresa, serie ORDER BY n) AS before FROM numbers)
SELECT id_empresa, serie, 'missing' AS kind, before + 1 AS desde, n - 1 AS hasta, n - before - 1 AS total
FROM seen WHERE n - before > 1
UNION ALL SELECT id_empresa, serie, 'repeated', n, n, total FROM numbers WHERE total > 1
"""
