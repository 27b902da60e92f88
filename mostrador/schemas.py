"""Declared schemas of the ERP tables. Tables are always read with these; types are never inferred.

Ids and counts are ``bigint``, flags ``int`` (0/1, sometimes null or other values), money and
quantities ``decimal(18,4)``, times ``timestamp_ntz`` (zone-less wall time) and JSON is kept as text.
Every tenant table starts with ``id_empresa``; all other ids are local to the company.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
M = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ADM_SUCURSAL = _struct(
    ("id_empresa", L), ("id_sucursal", L), ("nombre_sucursal", S), ("nota", S), ("id_padre", L),
    ("vender_con_impuestos", I), ("vender_impuestos_agregado", I),
    ("activar_venta_compra_licores", I), ("vender_ip_estampilla", I), ("digitos_decimales", I),
    ("reondeoTotales", I), ("simbolo_moneda", S), ("conf_modulos", S), ("personalizado", S),
)

ADM_IMPUESTOS = _struct(
    ("id_empresa", L), ("id_impuesto", L), ("nombre_impuesto", S), ("valor_impuesto", M),
    ("tipo_impuesto", I), ("clasificacion_tributaria", I),
)

INV_CATEGORIA = _struct(
    ("id_empresa", L), ("id_categoria", L), ("nombre_categoria", S), ("id_categoria_padre", L),
    ("es_activo", I), ("id_imagen", L), ("es_visible_tienda", I), ("mostrar_tienda_linea", I),
    ("mostrar_catalogo_linea", I), ("metadata", S), ("alias", S),
)

INV_MARCA = _struct(("id_empresa", L), ("id_marca", L), ("nombre_marca", S))

INV_PRODUCTO = _struct(
    ("id_empresa", L), ("id_producto", L), ("sku", S), ("codigo_barras", S), ("nombre", S),
    ("nota", S), ("invima", S), ("cum", S), ("id_categoria", L), ("id_marca", L),
    ("id_tipo_medida", L), ("id_imagen", L), ("id_padre", L), ("id_tipo_producto", I),
    ("es_ingrediente", I), ("es_servicio", I), ("mostrar_tienda_linea", I),
    ("controla_inventario_tienda_linea", I), ("vende_sin_existencia", I),
    ("vender_solo_presentacion", I), ("total_estampilla", M), ("total_impoconsumo", M),
    ("presentaciones", S), ("configuracion_dinamica", S),
)

INV_PRODUCTO_SUCURSAL = _struct(
    ("id_empresa", L), ("id", L), ("id_producto", L), ("id_sucursal", L), ("id_impuesto", L),
    ("id_proveedor", L), ("precio_venta", M), ("precio_venta_online", M), ("precio_compra", M),
    ("costo", M), ("existencias", M), ("stock_minino", M), ("stock_maximo", M), ("ubicacion", S),
    ("es_activo", I),
)

ADM_CLIENTE = _struct(
    ("id_empresa", L), ("id_cliente", L), ("nombre_cliente", S), ("identificacion", S),
    ("alias", S), ("direccion", S), ("ciudad", S), ("departamento", S), ("pais", S), ("zona", S),
    ("id_tipo_cliente", I), ("es_activo", I), ("es_proveedor", I),
)

TRANSACION_ENCABEZADO = _struct(
    ("id_empresa", L), ("id_transacion", L), ("id_sucursal", L), ("id_cliente", L),
    ("id_empleado", L), ("id_vendedor", L), ("id_centro_costo", L), ("tipoDocumento", I),
    ("es_nula", I), ("es_activo", I), ("fecha_registro", TS), ("fecha_real", TS),
    ("medio_pago", S), ("n_transacion", L), ("nFactura", S), ("numeracion", S),
    ("total_neto", M),
)

TRANSACION_DETALLE = _struct(
    ("id_empresa", L), ("id_detalle_transacion", L), ("id_transacion", L), ("id_producto", L),
    ("id_producto_sucursal", L), ("id_centro_costo", L), ("tipoDocumento", I),
    ("descripcion", S), ("presentacion", S), ("equivalencia", M), ("cantidad", M),
    ("cantidad_develta", M), ("precio_venta", M), ("total", M), ("costo", M),
    ("descuento_valor", M), ("es_promocion", I), ("fecha_registro", TS), ("json", S),
)

BOTON_PAGO_INTENCION = _struct(
    ("id", L), ("id_empresa", L), ("id_sucursal", L), ("id_transaccion", L), ("codigo", S),
    ("valor", M), ("url", S), ("x_gtm", S), ("es_activo", I),
)

PAYMENT_STATUS = _struct(
    ("id_empresa", L), ("codigo", S), ("status", S), ("status_payment", S), ("gateway", S),
    ("transaction_id", S), ("id", S), ("amount", M), ("ts", TS),
)

GATE_EVENTS = _struct(
    ("event_id", L), ("ts", TS), ("id_empresa", L), ("id_sucursal", L), ("id_empleado", L),
    ("plate", S), ("doorway", S), ("kind", S), ("id_transacion", L),
)

EMPRESAS = _struct(
    ("id_empresa", L),
    ("nombre_empresa", S),
    ("nit_empresa", S),
    ("alias", S),
    ("es_activo", I),
    ("es_multi_empresa", I),
    ("id_empresa_padre", L),
    ("id_sucursal", L),
    ("id_imagen", L),
    ("ciudad", S),
    ("departamento", S),
    ("pais", S),
    ("id_sector_empresa", I),
    ("imagenes", T.ArrayType(_struct(("id_imagen", L), ("id_sucursal", L), ("nombre", S),
         ("formato", S)))),
    ("saldos_fe", T.ArrayType(_struct(("id", L), ("cantidad_documentos", L), ("ultima_compra",
         TS)))),
    ("intentos_pago", T.ArrayType(_struct(("fecha_registro", TS), ("id_transaccion", L)))),
    ("planes", T.ArrayType(_struct(("id_plan_empresa", L), ("es_activo", I), ("fecha_vencimiento",
         TS)))),
    ("aplicaciones", T.ArrayType(_struct(("id_aplicacion", I), ("id_servidor", L), ("ip", S),
         ("puerto", I), ("es_proxy", I), ("nombreBaseDatos", S), ("fecha_vencimiento", TS)))),
    ("eventos", T.ArrayType(_struct(("id_sucursal", L), ("slug", S)))),
    ("tiendas", T.ArrayType(_struct(("id_sucursal", L), ("alias_tienda", S), ("id_sucursal_externa",
         L)))),
    ("columnas_creadas", T.ArrayType(_struct(("nombre_tabla", S), ("nombre_columna", S),
         ("id_aplicacion", I)))),
)

ADM_EMPLEADOS = _struct(
    ("id_empresa", L),
    ("id_empleado", L),
    ("nombre_empleado", S),
    ("id_usuario_portal", L),
    ("es_activo", I),
    ("permisos", T.ArrayType(_struct(("id_lista_permisos", I), ("es_activo", I)))),
    ("consecutivos", T.ArrayType(_struct(("id_consecutivo", L), ("es_activo", I)))),
)

ADM_CONSECUTIVOS = _struct(
    ("id_empresa", L),
    ("id_consecutivo", L),
    ("id_sucursal", L),
    ("nombre_consecutivo", S),
    ("prefijo", S),
    ("resolucion", S),
    ("es_activo", I),
    ("es_contingencia", I),
    ("tipo_consecutivo", I),
    ("es_factura_electronica", I),
    ("fecha_vencimiento", TS),
    ("finaliza", L),
    ("numero", L),
)

TRANSACION_ENCABEZADO_EXT = _struct(
    ("id_empresa", L),
    ("id_transacion", L),
    ("es_conciliado", I),
    ("id_conciliacio_pago", L),
    ("numero_mesa", I),
    ("pago_realizado", I),
    ("id_tag", L),
    ("nombre_tag", S),
    ("tag_activa", I),
)

TABLES: dict[str, T.StructType] = {
    "empresas": EMPRESAS,
    "adm_empleados": ADM_EMPLEADOS,
    "adm_consecutivos": ADM_CONSECUTIVOS,
    "transacion_encabezado_ext": TRANSACION_ENCABEZADO_EXT,
    "adm_sucursal": ADM_SUCURSAL,
    "adm_impuestos": ADM_IMPUESTOS,
    "inv_categoria": INV_CATEGORIA,
    "inv_marca": INV_MARCA,
    "inv_producto": INV_PRODUCTO,
    "inv_producto_sucursal": INV_PRODUCTO_SUCURSAL,
    "adm_cliente": ADM_CLIENTE,
    "transacion_encabezado": TRANSACION_ENCABEZADO,
    "transacion_detalle": TRANSACION_DETALLE,
    "boton_pago_intencion": BOTON_PAGO_INTENCION,
    "payment_status": PAYMENT_STATUS,
    "gate_events": GATE_EVENTS,
}
