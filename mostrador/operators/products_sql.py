"""What the product comparisons return, as DuckDB SQL."""

DUPLICATE_PRODUCTS_SQL = r"""
WITH RECURSIVE named AS (
  SELECT id_empresa, id_producto, kind, TRIM(LOWER(regexp_replace(v, '\s+', ' ', 'g'))) AS v
  FROM (SELECT id_empresa, id_producto, UNNEST([nombre, sku, codigo_barras]) AS v, UNNEST([1, 2, 3]) AS kind FROM inv_producto)),
edges AS (
  SELECT DISTINCT a.id_empresa AS e, a.id_producto AS a, b.id_producto AS b
  FROM named a JOIN named b ON a.id_empresa = b.id_empresa AND a.kind = b.kind AND a.v = b.v WHERE a.v <> ''),
reach AS (SELECT e, a, b FROM edges UNION SELECT r.e, r.a, g.b FROM reach r JOIN edges g ON g.e = r.e AND g.a = r.b)
SELECT e AS id_empresa, a AS id_producto, MIN(b) AS id_grupo, COUNT(*) AS productos FROM reach GROUP BY ALL HAVING COUNT(*) > 1
"""

PRICE_BENCHMARK_SQL = r"""
WITH named AS (
  SELECT id_empresa, id_producto, TRIM(LOWER(regexp_replace(nombre, '\s+', ' ', 'g'))) AS articulo FROM inv_producto),
prices AS (
  SELECT n.id_empresa, articulo, AVG(s.precio_venta::DOUBLE) AS price
  FROM named n JOIN inv_producto_sucursal s USING (id_empresa, id_producto)
  WHERE articulo <> '' AND s.es_activo = 1 AND s.precio_venta IS NOT NULL GROUP BY ALL)
SELECT a.id_empresa, a.articulo, a.price, COUNT(*) AS others, MEDIAN(b.price) AS market_price,
       a.price / NULLIF(MEDIAN(b.price), 0) AS ratio
FROM prices a JOIN prices b ON a.articulo = b.articulo AND a.id_empresa <> b.id_empresa
GROUP BY a.id_empresa, a.articulo, a.price
"""
