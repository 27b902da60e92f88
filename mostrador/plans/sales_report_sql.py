"""The sales report for 2025-01-01..2025-06-30 stated as DuckDB SQL; tests compare with it."""

SALES_REPORT_SQL = """
SELECT h.id_empresa, h.id_sucursal, h.id_transacion, d.id_detalle_transacion, d.fecha_registro,
       h.n_transacion, h.nFactura, h.numeracion, h.medio_pago, d.id_producto, d.descripcion,
       d.presentacion, CAST(d.equivalencia AS DOUBLE) AS equivalencia,
       CAST(d.precio_venta AS DOUBLE) AS precio_venta, d.json,
       CAST(d.cantidad AS DOUBLE) - ABS(CAST(d.cantidad_develta AS DOUBLE)) AS cantidad,
       CASE WHEN d.cantidad = 0 THEN NULL ELSE CAST(d.total AS DOUBLE) / CAST(d.cantidad AS DOUBLE)
            * (CAST(d.cantidad AS DOUBLE) - ABS(CAST(d.cantidad_develta AS DOUBLE))) END AS total_neto,
       CASE WHEN d.cantidad = 0 THEN NULL ELSE CAST(d.costo AS DOUBLE) / CAST(d.cantidad AS DOUBLE)
            * (CAST(d.cantidad AS DOUBLE) - ABS(CAST(d.cantidad_develta AS DOUBLE))) END AS costo,
       CASE WHEN d.cantidad IS NULL OR d.cantidad_develta IS NULL THEN NULL
            ELSE COALESCE(CAST(ps.costo AS DOUBLE) * (CAST(d.cantidad AS DOUBLE)
                 - ABS(CAST(d.cantidad_develta AS DOUBLE))), 0) END AS costo_actual,
       h.id_cliente, cus.nombre_cliente, cus.identificacion, cus.alias, cus.direccion, cus.ciudad,
       cus.departamento, cus.pais, cus.id_tipo_cliente, ps.id_proveedor,
       sup.nombre_cliente AS provedor, cat.nombre_categoria, mar.nombre_marca
FROM transacion_encabezado h
JOIN transacion_detalle d ON d.id_empresa = h.id_empresa AND d.id_transacion = h.id_transacion
JOIN inv_producto p ON p.id_empresa = d.id_empresa AND p.id_producto = d.id_producto
JOIN inv_producto_sucursal ps ON ps.id_empresa = d.id_empresa AND ps.id = d.id_producto_sucursal
JOIN adm_cliente sup ON sup.id_empresa = d.id_empresa AND sup.id_cliente = ps.id_proveedor
JOIN adm_cliente cus ON cus.id_empresa = h.id_empresa AND cus.id_cliente = h.id_cliente
JOIN inv_categoria cat ON cat.id_empresa = p.id_empresa AND cat.id_categoria = p.id_categoria
JOIN inv_marca mar ON mar.id_empresa = p.id_empresa AND mar.id_marca = p.id_marca
WHERE h.tipoDocumento IN (1, 9) AND h.es_nula = 0
  AND h.fecha_registro >= TIMESTAMP '2025-01-01 00:00:00'
  AND h.fecha_registro < TIMESTAMP '2025-07-01 00:00:00'
"""

REPORT_EXPORT_SQL = f"""
SELECT id_empresa, id_sucursal, COUNT(*) AS n_rows FROM ({SALES_REPORT_SQL})
GROUP BY id_empresa, id_sucursal
"""
