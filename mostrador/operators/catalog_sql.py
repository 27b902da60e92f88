"""What the catalog operators return, stated as DuckDB SQL; tests compare with these."""

_BASE = """
FROM inv_producto_sucursal ps
JOIN inv_producto p ON p.id_empresa = ps.id_empresa AND p.id_producto = ps.id_producto
JOIN inv_categoria c ON c.id_empresa = ps.id_empresa AND c.id_categoria = p.id_categoria
JOIN adm_impuestos t ON t.id_empresa = ps.id_empresa AND t.id_impuesto = ps.id_impuesto
JOIN inv_marca m ON m.id_empresa = ps.id_empresa AND m.id_marca = p.id_marca
LEFT JOIN adm_cliente s ON s.id_empresa = ps.id_empresa AND s.id_cliente = ps.id_proveedor
"""

CATALOG_JOIN_SQL = f"""
SELECT ps.id_empresa, ps.id, ps.id_sucursal, ps.id_producto, p.nombre, ps.precio_venta,
       ps.precio_venta_online, ps.existencias, c.nombre_categoria, t.nombre_impuesto,
       t.valor_impuesto, m.nombre_marca, s.nombre_cliente AS nombre_proveedor,
       s.identificacion AS identificacion_proveedor
{_BASE}
"""

SELLABLE_PRODUCTS_SQL = """
SELECT ps.id_empresa, ps.id_sucursal, ps.id_producto, ps.id, p.nombre
FROM inv_producto_sucursal ps
JOIN inv_producto p ON p.id_empresa = ps.id_empresa AND p.id_producto = ps.id_producto
WHERE p.es_ingrediente = 0 AND ps.es_activo = 1 AND p.mostrar_tienda_linea = 1
  AND p.id_padre IS NULL AND p.nombre IS NOT NULL AND length(p.nombre) > 3
"""

COMPONENT_PRODUCTS_SQL = f"""
SELECT ps.id_empresa, ps.id_sucursal, ps.id_producto, ps.id
{_BASE}
WHERE ps.es_activo = 1 AND p.mostrar_tienda_linea = 1 AND p.id_padre IS NULL
"""

CATALOG_PAGE_SQL = f"""
SELECT id_empresa, id_sucursal, id_producto, id, CAST(floor(n / 50000) AS INTEGER) AS page
FROM (SELECT ps.id_empresa, ps.id_sucursal, ps.id_producto, ps.id, p.nombre,
             row_number() OVER (PARTITION BY ps.id_empresa, ps.id_sucursal
                                ORDER BY ps.id_producto, ps.id) - 1 AS n
      {_BASE}
      WHERE p.es_ingrediente = 0 AND ps.es_activo = 1 AND p.mostrar_tienda_linea = 1
        AND p.id_padre IS NULL)
WHERE nombre IS NOT NULL AND length(nombre) > 3
"""

CATEGORY_PATH_SQL = """
SELECT p.id_empresa, p.id_producto,
       CASE WHEN c.id_categoria IS NULL THEN ''
            WHEN c.id_categoria_padre IS NULL THEN c.nombre_categoria
            WHEN pc.id_categoria IS NULL THEN '' ELSE pc.nombre_categoria END AS category,
       CASE WHEN c.id_categoria IS NOT NULL AND c.id_categoria_padre IS NOT NULL
            THEN c.nombre_categoria END AS subcategory
FROM inv_producto p
LEFT JOIN inv_categoria c ON c.id_empresa = p.id_empresa AND c.id_categoria = p.id_categoria
LEFT JOIN inv_categoria pc ON pc.id_empresa = c.id_empresa AND pc.id_categoria = c.id_categoria_padre
"""

PRICE_AND_TAX_SQL = """
WITH b AS (
  SELECT ps.id_empresa, ps.id,
         CAST(ps.precio_venta AS DOUBLE) AS reg, CAST(ps.precio_venta_online AS DOUBLE) AS onl,
         CAST(t.valor_impuesto AS DOUBLE) AS rate0,
         CAST(p.total_impoconsumo AS DOUBLE) AS exc, CAST(p.total_estampilla AS DOUBLE) AS stp,
         s.vender_con_impuestos AS c, s.vender_impuestos_agregado AS a,
         (s.activar_venta_compra_licores = 1 AND s.vender_ip_estampilla = 1) AS liquor
  FROM inv_producto_sucursal ps
  JOIN inv_producto p ON p.id_empresa = ps.id_empresa AND p.id_producto = ps.id_producto
  JOIN adm_sucursal s ON s.id_empresa = ps.id_empresa AND s.id_sucursal = ps.id_sucursal
  JOIN adm_impuestos t ON t.id_empresa = ps.id_empresa AND t.id_impuesto = ps.id_impuesto),
g AS (SELECT *, CASE WHEN onl = 0 AND reg > 0 THEN reg ELSE onl END AS gross FROM b),
n AS (SELECT *, CASE WHEN rate0 > 0 THEN gross / (rate0 / 100 + 1) ELSE gross END AS net0,
             COALESCE(c = 0 AND a = 0, false) AS untaxed, COALESCE(c = 0 AND a = 1, false) AS added
      FROM g),
r AS (SELECT *, CASE WHEN untaxed THEN 0 ELSE rate0 END AS rate1,
             CASE WHEN untaxed OR NOT COALESCE(liquor, false) THEN 0 ELSE exc END AS exc1,
             CASE WHEN untaxed OR NOT COALESCE(liquor, false) THEN 0 ELSE stp END AS stp1
      FROM n),
tt AS (SELECT *, net0 * (1 + rate1 / 100) AS total0 FROM r)
SELECT id_empresa, id,
       CASE WHEN added THEN total0 + exc1 + stp1 ELSE net0 END AS unit_price,
       CASE WHEN added THEN 0 ELSE rate1 END AS tax,
       CASE WHEN added THEN 0 ELSE total0 - net0 END AS tax_value,
       CASE WHEN added THEN 0 ELSE exc1 END AS departmental_consumption_tax,
       CASE WHEN added THEN 0 ELSE stp1 END AS stamp_tax,
       COALESCE(ceil(total0 + exc1 + stp1 - 0.5), 0) AS total_price
FROM tt
"""

DECODE_PRODUCT_CODES_SQL = """
SELECT ps.id_empresa, ps.id, ps.id_producto, CAST(ps.id_producto AS VARCHAR) AS sku,
       CASE t.tipo_impuesto WHEN 2 THEN 'VALUE' WHEN 3 THEN 'ICO' ELSE 'TAX_STANDARD' END AS tax_type,
       CASE t.clasificacion_tributaria WHEN 2 THEN 'EXCLUDED' WHEN 3 THEN 'EXEMPT' ELSE 'TAXED' END
         AS tax_classification,
       CASE WHEN p.id_tipo_producto = 2 THEN 'COMPOUND' ELSE 'STANDARD' END AS product_type,
       COALESCE(ps.es_activo = 1, false) AS is_active,
       COALESCE(p.mostrar_tienda_linea = 1, false) AS online_store,
       COALESCE(p.controla_inventario_tienda_linea = 1, false) AS inventory_control,
       COALESCE(p.es_servicio = 1, false) AS is_service,
       COALESCE(p.vender_solo_presentacion = 1, false) AS sell_only_presentation
FROM inv_producto_sucursal ps
JOIN inv_producto p ON p.id_empresa = ps.id_empresa AND p.id_producto = ps.id_producto
JOIN adm_impuestos t ON t.id_empresa = ps.id_empresa AND t.id_impuesto = ps.id_impuesto
"""

ROUND_QUANTITY_SQL = """
SELECT id_empresa, id,
  CASE WHEN floor(CAST(existencias AS DOUBLE) * 100 + 0.5) / 100 < 0 THEN 0
       ELSE floor(CAST(existencias AS DOUBLE) * 100 + 0.5) / 100 END AS stock,
  CASE WHEN floor(CAST(stock_minino AS DOUBLE) * 100 + 0.5) / 100 < 0 THEN 0
       ELSE floor(CAST(stock_minino AS DOUBLE) * 100 + 0.5) / 100 END AS stock_min,
  CASE WHEN floor(CAST(stock_maximo AS DOUBLE) * 100 + 0.5) / 100 < 0 THEN 0
       ELSE floor(CAST(stock_maximo AS DOUBLE) * 100 + 0.5) / 100 END AS stock_max
FROM inv_producto_sucursal
"""

ROUND_MONEY_SQL = """
SELECT id_empresa, id,
       COALESCE(ceil(CAST(precio_venta AS DOUBLE) - 0.5), 0) AS precio,
       COALESCE(ceil(CAST(precio_venta_online AS DOUBLE) - 0.5), 0) AS precio_online,
       COALESCE(ceil(CAST(precio_compra AS DOUBLE) - 0.5), 0) AS compra
FROM inv_producto_sucursal
"""

LENIENT_NUMBER_SQL = r"""
SELECT id_empresa, id_impuesto, nombre_impuesto AS tax_name,
       TRY_CAST(NULLIF(regexp_extract(nombre_impuesto,
         '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE)
         AS name_tax
FROM adm_impuestos
"""

CATEGORY_LIST_SQL = """
SELECT id_empresa, id_categoria, nombre_categoria, id_categoria_padre, es_activo, id_imagen,
       es_visible_tienda, mostrar_tienda_linea, mostrar_catalogo_linea,
       metadata, alias
FROM inv_categoria
"""
