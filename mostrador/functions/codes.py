"""Deterministic document codes.

The ERP draws these codes at random. Here the random-looking parts are a salted hash of the request
key, so a retried request (or a recomputed Spark task) produces the same code while different
requests almost surely differ. Layouts:

* payment code: ``<company>-<transaction>-<branch>-`` + 15 lower-case hex digits grouped 8-4-3;
* QR code: ``<company>-<type>-<user>-<8 chars of 0-9a-z>-<1..9998>``;
* entry stamp: company, user, year-1900, month, day, hour, minute, second and millisecond, unpadded
  and without separators, then ``1..9998``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SALT = "mostrador"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _hash(salt: str, tag: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(salt), F.lit(tag), *keys)


def payment_code(company: Column | str, transaction: Column | str, branch: Column | str,
                 salt: str = DEFAULT_SALT) -> Column:
    co, txn, br = _col(company), _col(transaction), _col(branch)
    hexd = F.substring(F.sha2(F.concat_ws("|", F.lit(salt), co.cast("string"),
                                          txn.cast("string"), br.cast("string")), 256), 1, 15)
    return F.concat(co.cast("string"), F.lit("-"), txn.cast("string"), F.lit("-"),
                    br.cast("string"), F.lit("-"), F.substring(hexd, 1, 8), F.lit("-"),
                    F.substring(hexd, 9, 4), F.lit("-"), F.substring(hexd, 13, 3))


def _small_int(salt: str, tag: str, key: Column) -> Column:
    """Integer in 1..9998."""
    return (F.pmod(_hash(salt, tag, key), F.lit(9998)) + 1).cast("string")


def qr_code(company: Column | str, doc_type: int, user: Column | str, key: Column | str,
            salt: str = DEFAULT_SALT) -> Column:
    k = _col(key)
    b36 = F.lower(F.conv(F.pmod(_hash(salt, "qr", k), F.lit(36 ** 8)).cast("string"), 10, 36))
    return F.concat_ws("-", _col(company).cast("string"), F.lit(str(doc_type)),
                       _col(user).cast("string"), F.lpad(b36, 8, "0"), _small_int(salt, "qrn", k))


def entry_stamp(company: Column | str, user: Column | str, local_ts: Column | str,
                key: Column | str, salt: str = DEFAULT_SALT) -> Column:
    t = _col(local_ts)
    millis = (F.date_format(t, "SSS").cast("int")).cast("string")
    parts = [_col(company).cast("string"), _col(user).cast("string"),
             (F.year(t) - 1900).cast("string"), F.month(t).cast("string"),
             F.dayofmonth(t).cast("string"), F.hour(t).cast("string"),
             F.minute(t).cast("string"), F.second(t).cast("string"), millis,
             _small_int(salt, "stamp", _col(key))]
    return F.concat(*parts)
