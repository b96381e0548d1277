"""Value-cleaning expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import (
    full_name,
    iso_instant,
    line_amount,
    money,
    money_rounded,
    normalize_flag,
    title_case,
    trim_spaces,
    utc_date,
)


def test_normalize_flag_reads_text_of_any_type(spark):
    rows = [(" YES ",), ("inactive",), ("t",), ("1",), ("0",), ("Active",), (None,), ("",), ("n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(normalize_flag("v")).collect()]
    assert got == [True, False, None, True, False, True, None, None, False]
    bools = spark.createDataFrame([(True,), (False,), (None,)], "v boolean")
    assert [r[0] for r in bools.select(normalize_flag("v")).collect()] == [True, False, None]


def test_money_rounds_shortest_decimal_half_up_and_nulls_overflow(spark):
    rows = [(1.005,), (0.285,), (-0.004,), (1e17,), (9999999999999999.0,), (12.345,), (float("nan"),), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d double").select(money("d")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.29"), Decimal("0.00"), None, None, Decimal("12.35"), None, None]
    schema = spark.createDataFrame(rows, "d double").select(money_rounded("d")).schema
    assert schema.fields[0].dataType.simpleString() == "decimal(19,2)"


def test_iso_instant_accepts_only_iso_shapes(spark):
    rows = [
        ("2026-01-01T10:00:00Z",),
        ("2026-01-01T10:00:00.123+02:00",),
        ("2026-01-01T10:00:00",),
        ("2026-13-01T00:00:00Z",),
        ("31/01/2026 10:00",),
        ("not a date",),
        ("",),
        ("2026-01-01",),
        ("2026-01-01 10:00:00",),
        ("2026-02-30T00:00:00Z",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(iso_instant("s")).collect()]
    assert got[0] == dt.datetime(2026, 1, 1, 10, 0)
    assert got[1] == dt.datetime(2026, 1, 1, 8, 0, 0, 123000)
    assert got[2] == dt.datetime(2026, 1, 1, 10, 0)
    assert got[3:] == [None] * 7


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-01-01T23:30:00-05:00",)], "s string").select(iso_instant("s").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2026, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_text_helpers_trim_spaces_only_and_title_case(spark):
    rows = [("  uSB-c cable ",), ("\tTab ",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == ["Usb-c Cable", "\ttab", None]
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["uSB-c cable", "\tTab", None]


def test_full_name_skips_nulls_only(spark):
    rows = [("Ada", "Lovelace"), ("", "Lee"), (None, None), ("Ann", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "f string, l string").select(full_name("f", "l")).collect()]
    assert got == ["Ada Lovelace", " Lee", "", "Ann"]


def test_line_amount(spark):
    rows = [(3, 12.25), (0, 5.0), (-1, 5.0), (2, -0.01), (None, 1.0), (2, None), (1, 1e17), (2, 0.995), (1, -0.004)]
    got = [r[0] for r in spark.createDataFrame(rows, "q int, p double").select(line_amount("q", "p")).collect()]
    assert got == [Decimal("36.75"), None, None, None, None, None, None, Decimal("1.99"), None]
