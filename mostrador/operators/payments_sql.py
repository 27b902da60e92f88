"""What the payment operators return, stated as DuckDB SQL; tests compare with these."""

ACTIVE_PAYMENT_INTENTS_SQL = """
SELECT id, id_empresa, id_sucursal, id_transaccion, codigo, valor, url, x_gtm, es_activo
FROM boton_pago_intencion WHERE es_activo = 1
"""

RECONCILE_PAYMENTS_SQL = """
WITH replies AS (
  SELECT DISTINCT * FROM payment_status),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_empresa, codigo ORDER BY ts DESC,
           (status = 'success' AND status_payment = 'APPROVED') DESC, id DESC) AS rn
  FROM replies)
SELECT i.id_empresa, i.codigo, i.id_sucursal, i.id_transaccion AS id_transacion_erp,
       r.transaction_id, r.id, 1 AS bank_id, 1 AS payment_medium_id, 1 AS cost_center_id,
       1 AS employee_id, CAST(r.amount AS DOUBLE) AS amount, i.x_gtm, r.gateway
FROM boton_pago_intencion i
JOIN ranked r ON r.id_empresa = i.id_empresa AND r.codigo = i.codigo AND r.rn = 1
WHERE i.es_activo = 1 AND r.status = 'success' AND r.status_payment = 'APPROVED'
"""

PAYMENT_AUDIT_SQL = """
WITH paid AS (
  SELECT id_empresa, codigo, ARG_MAX({'a': amount}, {'t': ts, 'v': COALESCE(amount, -1e12)}).a AS amount
  FROM payment_status WHERE status = 'success' AND status_payment = 'APPROVED' GROUP BY ALL),
intent AS (
  SELECT * FROM boton_pago_intencion
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id_empresa, codigo ORDER BY id) = 1),
j AS (
  SELECT p.id_empresa, p.codigo, i.id, i.id_transaccion, i.valor, p.amount
  FROM paid p LEFT JOIN intent i ON i.id_empresa = p.id_empresa AND i.codigo = p.codigo),
flags AS (
  SELECT *, id IS NULL AS unknown_code, id IS NOT NULL AND valor IS DISTINCT FROM amount AS amount_differs,
         id_transaccion IS NOT NULL AND COUNT(*) OVER (PARTITION BY id_empresa, id_transaccion) > 1 AS paid_again
  FROM j)
SELECT id_empresa, codigo, id_transaccion, valor::DOUBLE AS valor, amount::DOUBLE AS amount, unknown_code,
       amount_differs, paid_again
FROM flags WHERE unknown_code OR amount_differs OR paid_again
"""
