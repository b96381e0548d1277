"""Decoding JSON lines under a fixed schema, with rescue of what does not fit.

All lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from strata.functions.records import JSON_OBJECT_FLAG, RESCUED_KEYS, decode_json_lines, plain_line_pattern

FIELDS = (("s", "string"), ("d", "double"), ("i", "int"), ("b", "boolean"), ("t", "timestamp"))


def decode(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, raw_line string")
    return {r["n"]: r for r in decode_json_lines(df, FIELDS).collect()}


def test_declared_fields_are_typed_strictly(spark):
    rows = decode(
        spark,
        [
            '{"s":"x","d":12.99,"i":3,"b":true,"t":"2026-01-01T00:00:00Z"}',
            '{"s":5,"d":"12.99","i":2.0,"b":"true","t":"2026-13-01T00:00:00Z"}',
            '{"s":null,"d":1e17,"i":3000000000,"b":1,"t":12345}',
            '{"d":7,"i":-2,"b":false,"t":"2026-01-01T10:00:00+02:00"}',
        ],
    )
    assert (rows[0]["s"], rows[0]["d"], rows[0]["i"], rows[0]["b"]) == ("x", 12.99, 3, True)
    assert rows[0]["t"] == dt.datetime(2026, 1, 1)
    assert (rows[1]["s"], rows[1]["d"], rows[1]["i"], rows[1]["b"], rows[1]["t"]) == ("5", None, None, None, None)
    assert (rows[2]["s"], rows[2]["d"], rows[2]["i"], rows[2]["b"], rows[2]["t"]) == (None, 1e17, None, None, None)
    assert (rows[3]["d"], rows[3]["i"], rows[3]["b"]) == (7.0, -2, False)
    assert rows[3]["t"] == dt.datetime(2026, 1, 1, 8)


def test_rescued_data_holds_undeclared_and_ill_typed_raw_values(spark):
    rows = decode(
        spark,
        [
            '{"s":"x","extra":{"k":[1,"a"]},"d":"$12.99","tags":["a","b"]}',
            '{"s":"x","i":2.5,"b":"yes","t":"31/01/2026 10:00","n":2.0}',
            '{"s":"x","d":1.5}',
            '{"s":"x","d":null,"i":null}',
        ],
    )
    assert json.loads(rows[0]["_rescued_data"]) == {"extra": {"k": [1, "a"]}, "d": "$12.99", "tags": ["a", "b"]}
    assert json.loads(rows[1]["_rescued_data"]) == {"i": 2.5, "b": "yes", "t": "31/01/2026 10:00", "n": 2.0}
    assert rows[1][RESCUED_KEYS] == ["i", "b", "t", "n"]
    assert rows[2]["_rescued_data"] is None and rows[2][RESCUED_KEYS] == []
    # A JSON null is not a value to rescue.
    assert rows[3]["_rescued_data"] is None


def test_lines_that_are_not_one_object_are_rescued_whole(spark):
    lines = ['{"s":"trunc', "export interrupted", '[{"s":"x"}]', '"x"', "42", '{"s":"x"}{"s":"y"}']
    lines += ["{'s':'x'}", '{"d":NaN}', '{"s":"x"}]', '{"s":"x"}] junk', '{"s":"x"},{"s":"y"}', '{"s":"x"},{"s":"y"}]']
    rows = decode(spark, lines)
    for n, line in enumerate(lines):
        assert rows[n][JSON_OBJECT_FLAG] is False
        assert rows[n]["_rescued_data"] == line
        assert rows[n]["s"] is None and rows[n]["d"] is None


def test_white_space_around_an_object_is_fine(spark):
    rows = decode(spark, ['  {"s":" padded "}  ', "{}"])
    assert rows[0][JSON_OBJECT_FLAG] is True and rows[0]["s"] == " padded "
    assert rows[1][JSON_OBJECT_FLAG] is True and rows[1]["_rescued_data"] is None


def test_plain_lines_are_read_as_all_others_are(spark):
    """A sign, an escape or a space before the colon makes a line take the longer way."""
    plain = [
        '{"s":"x","d":12.5,"i":3,"b":true,"t":"2026-01-01T00:00:00Z","u":"é","v":{"k":"1","l":"{"}}',
        '{"s":"x","t":"2026-13-01T00:00:00Z","u":"y"}',
        '{"s":"x","s":"y","u":"1","u":"2","d":null}',
        '{"s":"x","u":{"k":"1","k":"2"}}',
        '{"s":"x","u":"{\'k\'"}',
    ]
    other = [line.replace('{"s":', '{"s" :', 1) for line in plain]
    pattern = F.col("raw_line").rlike(plain_line_pattern(FIELDS))
    df = spark.createDataFrame([(line,) for line in plain + other], "raw_line string")
    assert [r[0] for r in df.select(pattern).collect()] == [True, True, True, False, False] + [False] * 5
    rows = decode(spark, plain + other)
    for n in range(len(plain)):
        a, b = rows[n].asDict(), rows[n + len(plain)].asDict()
        if a["_rescued_data"] == a["raw_line"]:
            assert b.pop("_rescued_data") == b["raw_line"] and a.pop("_rescued_data")
        assert {k: v for k, v in a.items() if k not in ("n", "raw_line")} == {
            k: v for k, v in b.items() if k not in ("n", "raw_line")
        }
