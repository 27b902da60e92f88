-- Daily net sales per company and branch between two dates (both inclusive).
SELECT h.id_empresa, h.id_sucursal, CAST(h.fecha_registro AS DATE) AS dia,
       COUNT(*) AS lineas,
       SUM(d.cantidad - ABS(d.cantidad_develta)) AS unidades,
       SUM(TRY_DIVIDE(d.total, d.cantidad) * (d.cantidad - ABS(d.cantidad_develta))) AS total_neto
FROM transacion_encabezado h
JOIN transacion_detalle d ON d.id_empresa = h.id_empresa AND d.id_transacion = h.id_transacion
WHERE h.tipoDocumento IN (1, 9) AND h.es_nula = 0
  AND h.fecha_registro >= CAST(:d1 AS TIMESTAMP_NTZ)
  AND h.fecha_registro < CAST(:d2 AS TIMESTAMP_NTZ) + INTERVAL 1 DAY
GROUP BY h.id_empresa, h.id_sucursal, CAST(h.fecha_registro AS DATE)
