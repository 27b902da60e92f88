"""Column helpers on small hand-built rows (values made up for the test), including odd ones."""

import datetime as dt

from pyspark.sql import functions as F
from mostrador.functions.clock import minute_of_day, to_local, weekday_code
from mostrador.functions.codes import payment_code, qr_code
from mostrador.functions.rounding import round_money, round_quantity, round_to_step
from mostrador.functions.text import lenient_number, normalize_plate, vehicle_class


def col(spark, values, expr, typ="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_quantity_ties_up_and_clamps(spark):
    assert col(spark, [0.125, 1.005, -3.0, None], round_quantity) == [0.13, 1.0, 0.0, None]


def test_round_money_ties_down_and_missing_is_zero(spark):
    assert col(spark, [2.5, 2.51, 3.5, -2.5, None], round_money) == [2.0, 3.0, 3.0, -3.0, 0.0]


def test_round_to_step_decimal_mode_is_arithmetic(spark):
    got = col(spark, [1.96, 2.5, None], lambda c: round_to_step(c, 1, True, 2))
    assert got[0] == 2.0 and got[2] == 0.0
    assert col(spark, [2.5, 15.0], lambda c: round_to_step(c, 0, False)) == [2.0, 15.0]
    assert col(spark, [15.0, 14.9], lambda c: round_to_step(c, 1, False)) == [10.0, 10.0]


def test_lenient_number(spark):
    got = col(spark, ["19% IVA", "IVA 19", "8 Impoconsumo", " 5.5x", None, "1e3x", "-.5"],
              lenient_number, "string")
    assert got == [19.0, None, 8.0, 5.5, None, 1000.0, -0.5]


def test_plates(spark):
    raw = ["abc12", "JQX73E", "ABC123", " xyz99 \t", "AB-123", "ab c12", None]
    norm = col(spark, raw, normalize_plate, "string")
    assert norm[:5] == ["ABC12", "JQX73E", "ABC123", "XYZ99", "AB-123"]
    classes = col(spark, norm, vehicle_class, "string")
    assert classes == ["M", "M", "A", "M", "A", "A", "A"]


def test_local_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 6, 12, 0),), (dt.datetime(2025, 1, 6, 3, 0),)],
                               "ts timestamp_ntz")
    lt = to_local("ts")
    got = df.select(lt.alias("l"), weekday_code(lt).alias("w"), minute_of_day(lt).alias("m")) \
        .collect()
    assert got[0]["l"] == dt.datetime(2025, 1, 6, 7, 0) and got[0]["w"] == "L" and got[0]["m"] == 420
    assert got[1]["w"] == "D" and got[1]["m"] == 22 * 60


def test_codes_are_deterministic_and_laid_out(spark):
    df = spark.createDataFrame([(7, 42, 3)], "co long, txn long, br long")
    a = df.select(payment_code("co", "txn", "br").alias("c")).first()["c"]
    b = df.select(payment_code("co", "txn", "br").alias("c")).first()["c"]
    assert a == b
    head, h1, h2, h3 = a.rsplit("-", 3)
    assert head == "7-42-3" and len(h1) == 8 and len(h2) == 4 and len(h3) == 3
    qr = df.select(qr_code("co", 10, "br", "txn").alias("q")).first()["q"]
    parts = qr.split("-")
    assert parts[:3] == ["7", "10", "3"] and len(parts[3]) == 8 and 1 <= int(parts[4]) <= 9998
