"""Parking-gate operators: plates, gate clock, exemptions, grace rules, entries and exit decisions.

Branch rules live in the branch module JSON. They are parsed once per branch and flattened into
small keyed tables (exempt plates by branch; the first applicable rule by branch and weekday), which
are then equi-joined to the events, so per-event work stays a hash lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions import jsonfields as J
from mostrador.functions.clock import minute_of_day, to_local, weekday_code
from mostrador.functions.codes import DEFAULT_SALT, entry_stamp, qr_code
from mostrador.functions.text import leading_int, normalize_plate, vehicle_class

CO = "id_empresa"
EXEMPT_LIST_LIMIT = 102
ENTRY_DOC_TYPE = 10
ENTRANCE = "entrance"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (retried webhooks repeat whole rows)."""
    return events.dropDuplicates(["event_id"])


def classify_plates(events: DataFrame) -> DataFrame:
    raw = events.select(F.col("plate").alias("raw_plate")).distinct()
    p = normalize_plate("raw_plate")
    return raw.select("raw_plate", p.alias("plate"), vehicle_class(p).alias("vehicle_class"))


def local_time(events: DataFrame) -> DataFrame:
    e = distinct_events(events.select("event_id", "ts"))
    lt = to_local("ts")
    return e.select("event_id", lt.alias("local_ts"), weekday_code(lt).alias("weekday"),
                    minute_of_day(lt).alias("minute_of_day"))


def exempt_lists(branches: DataFrame, limit: int = EXEMPT_LIST_LIMIT) -> DataFrame:
    """Normalised plates among the first ``limit`` entries of each branch's exemption list."""
    v = J.parse("conf_modulos")
    lst = F.slice(F.coalesce(J.elements(v, "$.placas_excepciones"),
                             F.array().cast("array<variant>")), 1, limit)
    return (branches.select(CO, "id_sucursal", F.explode(lst).alias("e"))
            .select(CO, "id_sucursal", normalize_plate(J.text(F.col("e"), "$.p")).alias("plate"))
            .where(F.col("plate").isNotNull()).distinct())


def exempt_plates(events: DataFrame, branches: DataFrame) -> DataFrame:
    keys = events.select(CO, "id_sucursal", normalize_plate("plate").alias("plate")).distinct()
    ex = exempt_lists(branches).withColumn("exempt", F.lit(True))
    return (keys.join(ex, [CO, "id_sucursal", "plate"], "left")
            .select(CO, "id_sucursal", "plate", F.coalesce("exempt", F.lit(False)).alias("exempt")))


def grace_rules(branches: DataFrame) -> DataFrame:
    """First rule per branch and weekday whose ``aplica`` is the JSON boolean true."""
    v = J.parse("conf_modulos")
    rules = F.coalesce(J.elements(v, "$.reglas_gratis"), F.array().cast("array<variant>"))
    r = branches.select(CO, "id_sucursal", F.posexplode(rules).alias("pos", "r"))
    rv = F.col("r")
    r = r.select(CO, "id_sucursal", "pos", J.text(rv, "$.dia").alias("dia"),
                 J.is_true(rv, "$.aplica").alias("aplica"),
                 leading_int(J.text(rv, "$.hora_inicio_gratis"), 0).alias("start_h"),
                 leading_int(J.text(rv, "$.hora_fin_gratis"), 0).alias("end_h"),
                 leading_int(J.text(rv, "$.min_gratis"), 0).alias("min_gratis"))
    return (r.where(F.col("aplica") & F.col("dia").isNotNull())
            .groupBy(CO, "id_sucursal", F.col("dia").alias("weekday"))
            .agg(F.min_by(F.struct("start_h", "end_h", "min_gratis"), "pos").alias("rule")))


def grace_minutes_at(events: DataFrame, branches: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Adds ``minutes``: free minutes at each event's time from its branch's weekday rule."""
    lt = to_local(ts_col)
    e = events.withColumn("weekday", weekday_code(lt)).withColumn("_mod", minute_of_day(lt))
    j = e.join(grace_rules(branches), [CO, "id_sucursal", "weekday"], "left")
    s, en = F.col("rule.start_h"), F.col("rule.end_h")
    applies = ((s == 0) & (en == 0)) | ((F.col("_mod") >= s * 60) & (F.col("_mod") <= en * 60))
    minutes = F.when(F.col("rule").isNotNull() & applies, F.col("rule.min_gratis")).otherwise(0)
    return j.withColumn("minutes", minutes.cast("int")).drop("weekday", "_mod", "rule")


def grace_minutes(events: DataFrame, branches: DataFrame) -> DataFrame:
    e = distinct_events(events.select("event_id", "ts", CO, "id_sucursal"))
    return grace_minutes_at(e, branches).select("event_id", CO, "id_sucursal", "minutes")


def is_entrance() -> F.Column:
    """Exactly ``entrance``: case and spaces matter."""
    return (F.col("kind") == "gate") & (F.col("doorway") == ENTRANCE)


def parking_entries(events: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """A zero-value type-10 document for each distinct entrance event."""
    e = distinct_events(events).where(is_entrance())
    p = normalize_plate("plate")
    return e.select(
        "event_id", CO, "id_sucursal", "id_empleado",
        F.lit(ENTRY_DOC_TYPE).alias("tipoDocumento"), F.lit(-1).cast("long").alias("id_cliente"),
        F.lit(0.0).alias("total_neto"), p.alias("plate"), vehicle_class(p).alias("vehicle_class"),
        F.col("ts").alias("fecha"),
        qr_code(CO, ENTRY_DOC_TYPE, "id_empleado", "event_id", salt).alias("qr"),
        p.alias("nombre_cliente"), p.alias("identificacion"))


def document_codes(events: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    e = distinct_events(events).where(is_entrance())
    return e.select("event_id",
                    qr_code(CO, ENTRY_DOC_TYPE, "id_empleado", "event_id", salt).alias("qr"),
                    entry_stamp(CO, "id_empleado", to_local("ts"), "event_id", salt)
                    .alias("stamp"))


def latest_exit(sessions: DataFrame) -> DataFrame:
    """Most recent finished session per company and plate across branches (ties: higher id).

    ``sessions`` has ``id_empresa, id_sesion, id_sucursal, placa, id_transacion, fecha_ingreso,
    fecha_salida``. A per-key ``max_by`` keeps it a partial aggregation, with no sort of a plate's
    whole history.
    """
    done = sessions.where(F.col("fecha_salida").isNotNull())
    return (done.groupBy(CO, "placa")
            .agg(F.max_by(F.struct("fecha_salida", "id_sesion", "id_sucursal", "id_transacion"),
                          F.struct("fecha_salida", "id_sesion")).alias("s"))
            .select(CO, "placa", F.col("s.id_sesion").alias("id_sesion"),
                    F.col("s.id_sucursal").alias("id_sucursal"),
                    F.col("s.id_transacion").alias("id_transacion"),
                    F.col("s.fecha_salida").alias("fecha_salida")))


def exit_decisions(exits: DataFrame, sessions: DataFrame, branches: DataFrame) -> DataFrame:
    """Decide exits against a session snapshot.

    ``exits``: ``event_id, ts, id_empresa, id_sucursal, plate`` (plate normalised). The first
    matching rule wins: an open invoiced session in the branch keeps the barrier closed with
    ``I-<invoice>``; an open session within its grace minutes, or of an exempt plate, opens and
    closes the session (``F-<session>``); any other open session stays closed; with no open session
    the latest finished one anywhere in the company opens (``I-`` or ``F-``); no history: closed,
    ``F-``.
    """
    open_s = (sessions.where(F.col("fecha_salida").isNull() & (F.col("es_activo") == 1))
              .groupBy(CO, "id_sucursal", F.col("placa").alias("plate"))
              .agg(F.min_by(F.struct("id_sesion", "id_transacion", "fecha_ingreso"), "id_sesion")
                   .alias("o")))
    last = latest_exit(sessions).select(CO, F.col("placa").alias("plate"),
                                        F.struct("id_sesion", "id_transacion").alias("last"))
    ex = exempt_lists(branches).withColumn("exempt", F.lit(True))
    e = grace_minutes_at(exits, branches)
    j = (e.join(open_s, [CO, "id_sucursal", "plate"], "left")
         .join(ex, [CO, "id_sucursal", "plate"], "left")
         .join(last, [CO, "plate"], "left"))
    o_id = F.col("o.id_sesion").cast("string")
    within = (F.col("minutes") > 0) & (
        F.col("o.fecha_ingreso") >= F.col("ts") - F.make_dt_interval(mins=F.col("minutes")))
    exempt = F.coalesce(F.col("exempt"), F.lit(False))
    has_open = F.col("o").isNotNull()
    invoiced = has_open & F.col("o.id_transacion").isNotNull()
    frees = has_open & ~invoiced & (within | exempt)
    last_ext = F.when(F.col("last.id_transacion").isNotNull(),
                      F.concat(F.lit("I-"), F.col("last.id_transacion").cast("string"))) \
        .otherwise(F.concat(F.lit("F-"), F.col("last.id_sesion").cast("string")))
    open_barrier = (F.when(invoiced, False).when(frees, True).when(has_open, False)
                    .when(F.col("last").isNotNull(), True).otherwise(False))
    external = (F.when(invoiced, F.concat(F.lit("I-"), F.col("o.id_transacion").cast("string")))
                .when(has_open, F.concat(F.lit("F-"), o_id))
                .when(F.col("last").isNotNull(), last_ext).otherwise(F.lit("F-")))
    return j.select("event_id", CO, "id_sucursal", "plate", open_barrier.alias("open_barrier"),
                    external.alias("external_id"), frees.alias("closes_session"),
                    F.when(frees, F.col("o.id_sesion")).alias("closed_session"))
