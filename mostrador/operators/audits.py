"""Audits of stored data: references that resolve to nothing, and payments that need a person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.operators.payments import is_approved

CO = "id_empresa"

# Each reference as (table, column, target table, target column).
REFERENCES = [
    ("inv_categoria", "id_categoria_padre", "inv_categoria", "id_categoria"),
    ("inv_producto", "id_categoria", "inv_categoria", "id_categoria"),
    ("inv_producto", "id_marca", "inv_marca", "id_marca"),
    ("inv_producto_sucursal", "id_producto", "inv_producto", "id_producto"),
    ("inv_producto_sucursal", "id_sucursal", "adm_sucursal", "id_sucursal"),
    ("inv_producto_sucursal", "id_impuesto", "adm_impuestos", "id_impuesto"),
    ("inv_producto_sucursal", "id_proveedor", "adm_cliente", "id_cliente"),
    ("transacion_encabezado", "id_sucursal", "adm_sucursal", "id_sucursal"),
    ("transacion_encabezado", "id_cliente", "adm_cliente", "id_cliente"),
    ("transacion_detalle", "id_transacion", "transacion_encabezado", "id_transacion"),
    ("transacion_detalle", "id_producto", "inv_producto", "id_producto"),
    ("transacion_detalle", "id_producto_sucursal", "inv_producto_sucursal", "id"),
]
AUDITED_TABLES = sorted({name for source, _, target, _ in REFERENCES for name in (source, target)})


def reference_values(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """How the rows of each reference resolve: one row per company and reference, and one per value without target.

    Returns ``id_empresa, relation, unresolved, total, empty``, where ``unresolved`` is the value that no target
    row holds (else null), ``total`` the rows and ``empty`` those of them without a value. Each table is read
    once: a row gives one entry for every reference that it holds and one for every key that others look for.
    Entries are counted before they are shuffled, so a value that a third of all rows share costs one row per
    task.
    """
    def entries(name: str) -> DataFrame:
        entry = lambda target, column, value, relation: F.struct(
            F.lit(f"{target}.{column}").alias("target"), F.col(value).alias("value"), F.lit(relation).cast("string").alias("relation"))
        keys = sorted({(t, c) for _, _, t, c in references if t == name})
        held = [entry(t, c, column, f"{source}.{column}") for source, column, t, c in references if source == name]
        return (tables[name].select(CO, F.explode(F.array(*(entry(t, c, c, None) for t, c in keys), *held)).alias("e"))
                .select(CO, "e.*").groupBy(CO, "target", "value", "relation").agg(F.count("*").alias("n")))

    names = sorted({n for source, _, target, _ in references for n in (source, target)})
    every = reduce(DataFrame.unionByName, map(entries, names))
    uses = F.collect_list(F.when(F.col("relation").isNotNull(), F.struct("relation", "n")))
    return (every.groupBy(CO, "target", "value")
            .agg(uses.alias("uses"), F.bool_or(F.col("relation").isNull() & F.col("value").isNotNull()).alias("found"))
            .select(CO, F.explode("uses").alias("use"), "value", "found")
            .groupBy(CO, "use.relation", F.when(~F.col("found"), F.col("value")).alias("unresolved"))
            .agg(F.sum("use.n").alias("total"), F.sum(F.when(F.col("value").isNull(), F.col("use.n"))).alias("empty")))


def reference_counts(values: DataFrame) -> DataFrame:
    """Rows, null references and unresolved references of each relation and company."""
    missing = F.when(F.col("unresolved").isNotNull(), F.col("total"))
    count = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return values.groupBy(CO, "relation").agg(F.sum("total").alias("total"), count("empty").alias("empty"),
                                              count(missing).alias("missing"))


def unresolved_rows(tables: dict[str, DataFrame], values: DataFrame, references=REFERENCES) -> DataFrame:
    """The rows whose reference resolves to nothing: ``id_empresa, relation, value`` and the row as JSON.

    Only tables that hold such rows are read. A row with several unresolved references appears once for each.
    """
    broken = values.where("unresolved IS NOT NULL").select(CO, "relation", F.col("unresolved").alias("value"))
    found = {r["relation"] for r in broken.select("relation").distinct().collect()}
    row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    parts = [tables[name].select(CO, F.col(column).alias("value"), row.alias("row"))
             .join(broken.where(F.col("relation") == f"{name}.{column}"), [CO, "value"]).select(CO, "relation", "value", "row")
             for name, column, _, _ in references if f"{name}.{column}" in found]
    none = broken.where("false").select("*", F.lit(None).cast("string").alias("row"))
    return reduce(DataFrame.unionByName, parts, none)


def payment_audit(status: DataFrame, intents: DataFrame) -> DataFrame:
    """Approved payments with an unknown code, another amount than their intent, or a transaction paid twice.

    A payment is one code of a company, however many approved replies it got; the latest reply gives its
    amount, the highest if several came at once. Inactive intents count, and of several with one code the one
    with the lowest id. Two missing amounts agree; one missing differs. The flags are never null.
    """
    code = [CO, "codigo"]
    paid = (status.where(is_approved()).groupBy(*code)
            .agg(F.max(F.struct("ts", "amount")).alias("last")).select(*code, F.col("last.amount").alias("amount")))
    intent = (intents.groupBy(*code).agg(F.min(F.struct("id", "id_transaccion", "valor")).alias("intent"))
              .select(*code, "intent.*"))
    payments = paid.join(intent, code, "left")
    again = (payments.where("id_transaccion IS NOT NULL").groupBy(CO, "id_transaccion").agg(F.count("*").alias("n"))
             .where("n > 1").select(CO, "id_transaccion", F.lit(True).alias("again")))
    unknown = F.col("id").isNull()
    return (payments.join(again, [CO, "id_transaccion"], "left")
            .select(*code, "id_transaccion", F.col("valor").cast("double").alias("valor"),
                    F.col("amount").cast("double").alias("amount"), unknown.alias("unknown_code"),
                    (~unknown & ~F.col("valor").eqNullSafe(F.col("amount"))).alias("amount_differs"),
                    F.coalesce("again", F.lit(False)).alias("paid_again"))
            .where("unknown_code OR amount_differs OR paid_again"))


# Numbers of one numbering that are searched for gaps together.
NUMBERS = 1 << 20


def invoice_number_audit(headers: DataFrame) -> DataFrame:
    """Missing and repeated numbers in the invoice numbering of each company and series.

    A number is the digits at the end of ``nFactura``, up to 18 of them, and the series what stands before it,
    upper-cased; other values are left out. ``missing`` rows are the longest runs that no document has between the
    lowest and the highest number, ``repeated`` rows the numbers that several documents have. Numbers are searched
    in ranges, and only the first and last of each range meet across ranges, so a long numbering isn't one task.
    """
    trimmed = F.regexp_replace("nFactura", r"^\s+|\s+$", "")
    digits = F.regexp_extract(trimmed, "([0-9]+)$", 1)
    serie = F.upper(F.expr("substring(t, 1, length(t) - length(d))"))
    series = [CO, "serie"]
    numbers = (headers.select(CO, trimmed.alias("t"), digits.alias("d")).where("length(d) BETWEEN 1 AND 18")
               .select(CO, serie.alias("serie"), F.col("d").cast("long").alias("n")).groupBy(*series, "n").agg(F.count("*").alias("total"))
               .withColumn("part", F.floor(F.col("n") / NUMBERS)))
    inside = Window.partitionBy(*series, "part").orderBy("n")
    numbers = numbers.withColumn("before", F.lag("n").over(inside)).withColumn(
        "edge", F.col("before").isNull() | F.lead("n").over(inside).isNull())
    across = Window.partitionBy(*series, F.when(~F.col("edge"), F.col("part"))).orderBy("n")
    numbers = numbers.withColumn("before", F.coalesce("before", F.lag("n").over(across)))
    found = lambda kind, start, end, total: F.struct(F.lit(kind).alias("kind"), start.alias("desde"), end.alias("hasta"), total.alias("total"))
    n, before = F.col("n"), F.col("before")
    gap = F.when(n - before > 1, found("missing", before + 1, n - 1, n - before - 1))
    again = F.when(F.col("total") > 1, found("repeated", n, n, F.col("total")))
    return numbers.select(*series, F.explode(F.array_compact(F.array(gap, again))).alias("f")).select(*series, "f.*")
