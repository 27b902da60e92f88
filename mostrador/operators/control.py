"""Operators over the control tables: registered companies, employees, numbering sequences and the
extensions of document headers.

Lists inside a company or employee row are read in place with array functions, so a lookup costs one
scan of a small table. A company that has data but isn't registered counts as one without entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.clock import local_literal

CO = "id_empresa"
STORE_URL = "https://tiendas.example.com/"
GRACE_DAYS, ATTEMPT_DAYS = 1, 10
SEQUENCE_PERMISSION = 140
# Ledger entries (table, column, application) of the columns that were added after a company started.
RECONCILED = ("transacion_encabezado_ext", "es_conciliado", 2)
TABLE_PAID = ("transacion_mesas", "pago_realizado", 2)


def _every_company(companies: DataFrame, others: DataFrame) -> DataFrame:
    """``companies`` with an empty row for each company that only ``others`` names."""
    return companies.join(others.select(CO).distinct(), CO, "full")


def _per_branch(companies: DataFrame, branches: DataFrame, *columns: str) -> DataFrame:
    keys = branches.select(CO, F.col("id_sucursal").alias("branch")).distinct()
    return keys.join(companies.select(CO, *columns), CO, "left")


def company_logo(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Logo file of every branch: its first image, else the company's own image, else null.

    A branch image is stored as ``<company>_<branch>``, a company image under its id.
    """
    rows = _per_branch(companies, branches, "id_imagen", "imagenes")
    own = F.get(F.filter("imagenes", lambda i: i["id_sucursal"] == F.col("branch")), 0)
    shared = F.get(F.filter("imagenes", lambda i: i["id_imagen"] == F.col("id_imagen")), 0)

    def file(name: Column, image: Column) -> Column:
        return F.when(image.isNotNull(), F.concat(name, F.lit("."), F.coalesce(image["formato"], F.lit(""))))

    return rows.select(CO, F.col("branch").alias("id_sucursal"), F.coalesce(
        file(F.concat_ws("_", CO, "branch"), own), file(F.col("id_imagen").cast("string"), shared)).alias("logo"))


def store_urls(companies: DataFrame, base_url: str = STORE_URL) -> DataFrame:
    """Every online store without a linked external shop; a store without an alias has no URL yet."""
    return (companies.select(CO, "nit_empresa", "nombre_empresa", F.explode("tiendas").alias("t"))
            .where("t.id_sucursal_externa IS NULL")
            .select(CO, "t.id_sucursal", "nit_empresa", "nombre_empresa",
                    F.concat(F.lit(base_url), F.col("t.alias_tienda")).alias("url")))


def einvoice_balance(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Electronic-invoice documents left to each company by its first balance row; 0 without one."""
    first = F.array_min("saldos_fe")["cantidad_documentos"]
    return _every_company(companies, branches).select(CO, F.coalesce(first, F.lit(0)).alias("documentos"))


def _recent(as_of: dt.date) -> Column:
    """Number of activation attempts since midnight ``ATTEMPT_DAYS`` days before ``as_of``."""
    since = local_literal(dt.datetime(as_of.year, as_of.month, as_of.day) - dt.timedelta(days=ATTEMPT_DAYS))
    attempts = F.coalesce("intentos_pago", F.array())
    return F.size(F.filter(attempts, lambda a: a["fecha_registro"] >= since)).cast("long")


def recent_activation_attempts(companies: DataFrame, branches: DataFrame, as_of: dt.date) -> DataFrame:
    return _every_company(companies, branches).select(CO, _recent(as_of).alias("intentos"))


def grant_plan_grace(companies: DataFrame, payments: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Give companies that paid to activate a plan a day of grace, once in ten days.

    ``payments`` has ``id_empresa, id_transaccion``; a company's lowest transaction counts. The attempt is
    recorded and the first active plan runs until a day from ``now`` at least. Without an active plan all
    applications run until then. Returns the new companies snapshot and, per paying company,
    ``resultado``: ``granted``, ``recent attempt`` or ``unknown company``.
    """
    paid = payments.groupBy(CO).agg(F.min("id_transaccion").alias("_paid"))
    until = local_literal(now + dt.timedelta(days=GRACE_DAYS))
    rows = companies.join(paid, CO, "left").withColumn("_granted", F.col("_paid").isNotNull() & (_recent(now) == 0))
    plans = F.coalesce("planes", F.array())
    first = F.array_position(F.transform(plans, lambda p: F.coalesce(p["es_activo"] == 1, F.lit(False))), True) - 1
    changes = {
        "intentos_pago": F.array_append(F.coalesce("intentos_pago", F.array()), F.struct(
            local_literal(now).alias("fecha_registro"), F.col("_paid").alias("id_transaccion"))),
        "planes": F.transform("planes", lambda p, i: F.when(i == first, p.withField(
            "fecha_vencimiento", F.greatest(p["fecha_vencimiento"], until))).otherwise(p)),
        "aplicaciones": F.when(first < 0, F.transform("aplicaciones", lambda a: a.withField(
            "fecha_vencimiento", until))).otherwise(F.col("aplicaciones")),
    }
    # All three are computed from the old row.
    new = rows.select(*(F.when(F.col("_granted"), changes[c]).otherwise(F.col(c)).alias(c) if c in changes else c
                        for c in companies.columns))
    granted = paid.join(rows.select(CO, "_granted"), CO, "left")
    result = (F.when(F.col("_granted"), "granted").when(~F.col("_granted"), "recent attempt")
              .otherwise("unknown company"))
    return new, granted.select(CO, F.col("_paid").alias("id_transaccion"), result.alias("resultado"))


def active_event_flag(companies: DataFrame, branches: DataFrame, text: str) -> DataFrame:
    """Whether an integration event of each branch has ``text`` in its slug, in the same case."""
    found = F.exists("eventos", lambda e: (e["id_sucursal"] == F.col("branch")) & e["slug"].contains(text))
    return _per_branch(companies, branches, "eventos").select(
        CO, F.col("branch").alias("id_sucursal"), F.coalesce(found, F.lit(False)).alias("activo"))


def tenant_directory(companies: DataFrame, branches: DataFrame) -> DataFrame:
    """Server and database of every company's applications.

    Applications whose server is gone are left out. A company without any other has one row with
    nulls, so that it can be found and mapped.
    """
    mapped = F.filter("aplicaciones", lambda a: a["ip"].isNotNull())
    return (_every_company(companies, branches).select(CO, F.explode_outer(mapped).alias("a"))
            .select(CO, "a.id_aplicacion", "a.id_servidor", "a.ip", "a.puerto", "a.es_proxy", "a.nombreBaseDatos"))


def active_sequences(sequences: DataFrame) -> DataFrame:
    """Active numbering sequences; ``contingencia`` marks those for use while the tax service is down."""
    backup = (F.col("es_contingencia") == 1) & (F.col("tipo_consecutivo") == 1)
    return sequences.where("es_activo = 1").select(
        CO, "id_consecutivo", "id_sucursal", "nombre_consecutivo", "resolucion",
        F.coalesce(backup, F.lit(False)).alias("contingencia"))


def _with_permission(employees: DataFrame, permission: int) -> DataFrame:
    """``employees`` with ``granted``. Grants belong to the portal user, whom employees may share."""
    user = [CO, "id_usuario_portal"]
    holders = employees.where(F.exists("permisos", lambda p: (p["id_lista_permisos"] == permission) & (
        p["es_activo"] == 1))).select(*user).distinct().withColumn("granted", F.lit(True))
    return employees.join(holders, user, "left").withColumn("granted", F.coalesce("granted", F.lit(False)))


def permission_check(employees: DataFrame, headers: DataFrame, permission: int) -> DataFrame:
    """``granted``, ``denied`` or ``unknown employee`` for each employee registered or named in a document."""
    key = [CO, "id_empleado"]
    named = headers.select(*key).where("id_empleado IS NOT NULL").distinct()
    state = F.when(F.col("granted"), "granted").when(~F.col("granted"), "denied").otherwise("unknown employee")
    return _with_permission(employees, permission).join(named, key, "full").select(*key, state.alias("permiso"))


def employee_sequences(employees: DataFrame, sequences: DataFrame, branches: DataFrame,
                       permission: int = SEQUENCE_PERMISSION) -> DataFrame:
    """Active sequences that each employee may use in each branch, with the next number.

    A sequence without a branch holds for every branch of its company.
    """
    active = sequences.where("es_activo = 1")
    everywhere = active.where("id_sucursal IS NULL").drop("id_sucursal").join(
        branches.select(CO, "id_sucursal").distinct(), CO)
    usable = active.where("id_sucursal IS NOT NULL").unionByName(everywhere).select(
        CO, "id_sucursal", "id_consecutivo", "nombre_consecutivo", "prefijo", "es_factura_electronica",
        "fecha_vencimiento", "finaliza", (F.col("numero") + 1).alias("numero"))
    given = F.array_distinct(F.transform(F.filter("consecutivos", lambda c: c["es_activo"] == 1),
                                         lambda c: c["id_consecutivo"]))
    return _with_permission(employees, permission).select(
        CO, "id_empleado", "id_usuario_portal", F.col("granted").alias("permiso"),
        F.explode(given).alias("id_consecutivo")).join(usable, [CO, "id_consecutivo"])


def transaction_by_tag(extensions: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Document and customer behind each tag name of a company, by its active tag with the lowest id.

    ``tag`` is the name in lower case with single spaces. Void documents are included; a tag whose
    document or customer is missing gives no row.
    """
    name = F.lower(F.trim(F.regexp_replace("nombre_tag", r"\s+", " ")))
    first = (extensions.where("tag_activa = 1 AND nombre_tag IS NOT NULL").groupBy(CO, name.alias("tag"))
             .agg(F.min(F.struct("id_tag", "id_transacion")).alias("t"))
             .select(CO, "tag", "t.id_tag", "t.id_transacion"))
    return (first.join(headers.select(CO, "id_transacion", "id_cliente", "tipoDocumento", "n_transacion", "nFactura",
                                      "total_neto", "es_activo", "es_nula", "fecha_registro"), [CO, "id_transacion"])
            .join(customers.select(CO, "id_cliente", "nombre_cliente", "ciudad", "zona"), [CO, "id_cliente"]))


def column_ledger(companies: DataFrame) -> DataFrame:
    """One row for each column that was added later, per company."""
    return companies.select(CO, F.inline("columnas_creadas")).distinct()


def backfill_columns(extensions: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill the columns added later for companies that the ledger lacks.

    Their old documents count as reconciled, and restaurant tables without a payment mark as unpaid.
    Returns the new extensions and the rows to add to the ledger; with these added, a second run
    changes nothing.
    """
    def missing(table: str, column: str, application: int) -> DataFrame:
        known = ledger.where((F.col("nombre_tabla") == table) & (F.col("nombre_columna") == column)
                             & (F.col("id_aplicacion") == application))
        return extensions.select(CO).distinct().join(known, CO, "left_anti").select(
            CO, F.lit(table).alias("nombre_tabla"), F.lit(column).alias("nombre_columna"),
            F.lit(application).alias("id_aplicacion"))

    old, unpaid = missing(*RECONCILED), missing(*TABLE_PAID)
    rows = (extensions.join(old.select(CO, F.lit(True).alias("_old")), CO, "left")
            .join(unpaid.select(CO, F.lit(True).alias("_unpaid")), CO, "left"))
    filled = rows.withColumn("es_conciliado", F.when(F.col("_old"), 1).otherwise(F.col("es_conciliado"))).withColumn(
        "pago_realizado", F.when(F.col("_unpaid") & F.col("numero_mesa").isNotNull(), F.coalesce(
            "pago_realizado", F.lit(0))).otherwise(F.col("pago_realizado")))
    return filled.select(extensions.columns), old.unionByName(unpaid)
