"""Column expressions on hand-made edge cases."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiclime.functions import (
    fallback_label,
    finite_or_zero,
    humidity_level,
    is_json_object,
    normalise_country,
    parse_event_time,
    point_label,
    round_half_away,
    season_of,
    utc_month,
    weather_stress_index,
    whole_text_match,
)
from epiclime.operators.reports import page_size


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_event_time(spark):
    texts = [
        "2024-01-05T10:00:00.123456789Z",
        "2024-01-05 10:00:00",
        "2024-03-01T01:00:00+03:00",
        "2023-01-02T10:00:00+0530",
        "2024-01-05",
        "2024-01-05T10:00:00-02",
        "2024",
        "01/05/2024 10:00",
        "unknown",
        "2023-02-29",
        "2024-1-5",
        None,
    ]
    got = one_column(spark, texts, "string", parse_event_time)
    assert got[:6] == [
        datetime(2024, 1, 5, 10, 0, 0, 123456),
        datetime(2024, 1, 5, 10, 0, 0),
        datetime(2024, 2, 29, 22, 0, 0),
        datetime(2023, 1, 2, 4, 30, 0),
        datetime(2024, 1, 5),
        datetime(2024, 1, 5, 12, 0, 0),
    ]
    assert got[6:] == [None] * 6


def test_season_and_month(spark):
    got = one_column(spark, list(range(1, 13)), "int", season_of)
    assert got == ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer",
                   "Autumn", "Autumn", "Autumn", "Winter"]
    ts = spark.createDataFrame([("2024-03-01T01:00:00+03:00",)], "t string")
    assert ts.select(season_of(utc_month(parse_event_time(F.col("t"))))).first()[0] == "Winter"


def test_humidity_level(spark):
    got = one_column(spark, [39.99, 40.0, 59.99, 60.0, None, float("nan")], "double", humidity_level)
    assert got == ["Low", "Medium", "Medium", "High", "High", "High"]


def test_stress_index(spark):
    rows = [(9.99, 39.99, 5.01), (10.0, 40.0, 5.0), (None, None, None), (float("nan"), float("nan"), float("nan"))]
    df = spark.createDataFrame(rows, "t double, h double, w double")
    got = [r[0] for r in df.select(weather_stress_index(F.col("t"), F.col("h"), F.col("w"))).collect()]
    assert got == [3, 0, 0, 1]


def test_finite_or_zero_and_rounding(spark):
    got = one_column(spark, [None, float("nan"), float("inf"), float("-inf"), -2.5], "double", finite_or_zero)
    assert got == [0.0, 0.0, 0.0, 0.0, -2.5]
    got = one_column(spark, [1.005, -1.005, 2.5, 0.125], "double", lambda c: round_half_away(c, 2))
    assert got == [1.01, -1.01, 2.5, 0.13]


def test_country_normalisation_keeps_tabs(spark):
    got = one_column(spark, ["  FRANCE ", "\tFrance", "Élbaria"], "string", normalise_country)
    assert got == ["france", "\tfrance", "élbaria"]


def test_labels(spark):
    got = one_column(spark, [None, "", "x"], "string", lambda c: fallback_label(c, "Unknown"))
    assert got == ["Unknown", "Unknown", "x"]
    df = spark.createDataFrame([("a", None, "")], "a string, b string, c string")
    assert df.select(point_label(F.col("a"), F.col("b"), F.col("c"))).first()[0] == "a-null-"


def test_whole_text_match(spark):
    values = ["france", "France ", "fra", ".*", None]
    assert one_column(spark, values, "string", lambda c: whole_text_match(c, " FRANCE ")) == [
        True, False, False, False, None]
    assert one_column(spark, values, "string", lambda c: whole_text_match(c, ".*")) == [
        False, False, False, True, None]


def test_json_object_detection(spark):
    # Payloads made up for the test: malformed, truncated and non-object JSON.
    texts = ['{"a": 1}', '{"a": NaN}', '{"a": "x", "b": 55.5}', "{bad", '{"a": 1', "null", "[1]", "5",
             '"s"', "\n  {\n \"a\": 1\n }\n"]
    got = one_column(spark, texts, "string", is_json_object)
    assert got == [True, True, True, False, False, False, False, False, False, True]


@pytest.mark.parametrize(
    "arg,expected",
    [(None, 500), ("", 500), (0, 500), ("abc", 500), ("12.7", 12), (-5, 1), ("-5", 1), (5000, 2000),
     ("2000", 2000), (" 42x", 42), (float("nan"), 500)],
)
def test_page_size(arg, expected):
    assert page_size(arg) == expected
    assert not math.isnan(page_size(arg))


def test_decoding_keeps_only_values_of_the_declared_type(spark):
    from epiclime.operators.clean import decoded

    # Payloads made up for the test: wrong types, and text behind the object.
    payloads = [
        ('{"country":"x","rate":1.5}', "x", 1.5),
        ('{"country":"5","rate":-2}', "5", -2.0),
        ('{"country":5,"rate":"1"}', None, None),
        ('{"country":true}', None, None),
        ('{"country":{"a":1},"rate":2}', None, 2.0),
        ('{"country":["a"],"rate":2}', None, 2.0),
        ('{"country":"[a]","rate":"NaN"}', "[a]", None),
        ('{"country":"x","rate":"-Infinity"}', "x", None),
        ('{"country":"x","rate":Infinity}', "x", float("inf")),
        ('{"country":"x"} junk', None, None),
        ('{"country":"x"}{"country":"y"}', None, None),
        ("[1]", None, None),
    ]
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("rate", T.DoubleType())])
    df = spark.createDataFrame([(i, p[0].encode()) for i, p in enumerate(payloads)], "i int, value binary")
    rows = decoded(df, schema, "i").select("i", F.col("_p.*")).orderBy("i").collect()
    assert [(r["country"], r["rate"]) for r in rows] == [p[1:] for p in payloads]


def test_fields_of_another_json_type_are_null(spark):
    from epiclime.functions import decode_json

    inner = T.StructType([T.StructField("deg", T.IntegerType()), T.StructField("speed", T.DoubleType())])
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("humidity", T.IntegerType()),
                           T.StructField("temperature", T.DoubleType()), T.StructField("wind", inner)])
    nan, nothing = float("nan"), (None, None)
    expected = {
        '{"country":"x","humidity":55,"temperature":20.1,"wind":{"deg":1,"speed":2}}': ("x", 55, 20.1, (1, 2.0)),
        # A nested field of the same name doesn't count for the outer one.
        '{"country":5,"temperature":"NaN","meta":{"country":"x","temperature":1},"wind":{}}': (None, None, None, nothing),
        '{"country":"5","humidity":"55","temperature":"Infinity","wind":5}': ("5", None, None, None),
        '{"country":"NaN","humidity":55.0,"temperature":NaN,"wind":{"speed":"NaN","deg":"1"}}': ("NaN", None, nan, nothing),
        '{"country":true,"humidity":3000000000,"temperature":-Infinity,"wind":{"speed":1e2,"deg":null}}': (None, None, float("-inf"), (None, 100.0)),
        '{"country":{"a":1},"humidity":[1],"temperature":false,"wind":null}': (None, None, None, None),
        '{"country":"x"} 5': None, '{"country":"x"': None, "[1]": None, "null": None, '"x"': None, "{}": (None, None, None, None),
    }
    rows = one_column(spark, list(expected), "string", lambda c: decode_json(c, schema))
    for text, row in zip(expected, rows, strict=True):
        found = row and tuple(tuple(v) if isinstance(v, tuple) else v for v in row)
        assert repr(found) == repr(expected[text]), text


def test_numbers_read_directly_keep_the_strict_rules(spark):
    from epiclime.functions import decode_json

    schema = T.StructType([T.StructField("rate", T.DoubleType()), T.StructField("n", T.IntegerType())])
    expected = {
        '{"rate":-0.0,"n":1}': (0.0, 1),
        '{"rate":1,"rate":"x","n":1}': (None, 1),
        '{"rate":"x","rate":1,"n":1}': (1.0, 1),
        '{"rate":"-INF","n":2}': (None, 2),
        '{"rate":1e999,"n":1.0}': (math.inf, None),
        '{"rate":1,"n":2},"_corrupt_record":"x"': (1.0, 2),
    }
    rows = one_column(spark, list(expected), "string", lambda c: decode_json(c, schema))
    assert [repr(tuple(r)) if r else None for r in rows] == [repr(v) for v in expected.values()]


def test_the_time_of_a_message_is_parsed_once(spark, capsys):
    from epiclime.operators.clean import normalise_disease, normalise_weather
    from epiclime.schemas import ENVELOPE

    messages = spark.createDataFrame([(None, b"{}", "t", 0, 0, datetime(2024, 1, 1), 0)], ENVELOPE)
    for normalise in (normalise_weather, normalise_disease):
        normalise(messages).explain()
        assert capsys.readouterr().out.count("try_cast(") == 1
