"""Column functions on hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from grainline.functions import (
    count_to_long,
    half_up_ratio,
    slash_date,
    space_token_array,
    word_array,
)
from grainline.functions.records import decode_json, rows_as_json


def test_space_tokens_follow_file_tokenizer(spark):
    lines = ["a b a", "a  b", " a", "a  ", "", "   ", "A\ta,"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r.t for r in df.select(space_token_array("v").alias("t")).collect()]
    assert got == [["a", "b", "a"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["A\ta,"]]


def test_word_tokens_are_lower_ascii_runs(spark):
    df = spark.createDataFrame([("Café au_lait, 42x 中文!",), ("HELLO\tWorld",), ("",)], "v string")
    got = [r.w for r in df.select(word_array("v").alias("w")).collect()]
    assert got == [["caf", "au_lait", "42x"], ["hello", "world"], []]


def test_slash_dates_reject_everything_else(spark):
    cases = {
        "2020/5/9": dt.date(2020, 5, 9),
        "2020/05/09": dt.date(2020, 5, 9),
        "2020-05-09": None,
        "2020/02/30": None,
        "2020/13/40": None,
        "2020/5/9x": None,
        "28.02.2020": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", slash_date("s").alias("d")).collect()}
    assert got == cases


def test_counts_take_integer_part(spark):
    cases = {"12": 12, "12.0": 12, "": None, "n/a": None, None: None, "-3.7": -3, "0": 0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.n for r in df.select("s", count_to_long("s").alias("n")).collect()}
    assert got == cases


def test_rate_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [(57, 800), (1, 0), (None, 5), (5, None), (1, 3), (2, 3), (1, 8), (0, 7)], "d long, c long"
    )
    got = [r.r for r in df.select(half_up_ratio("d", "c").alias("r")).collect()]
    # 57/800 is 0.07125 exactly and must round up, 1/8 = 0.125 as well.
    assert got == [0.0713, None, None, None, 0.3333, 0.6667, 0.125, 0.0]


def test_decode_json_types_fields_one_by_one(spark):
    # Made-up messages for the test: typed, quoted, extra field, truncated, empty, NULL.
    rows = [
        ('{"age":18,"id":1,"name":"Zoë 中","password":"p"}',),
        ('{"age":"18","id":2}',),
        ('{"id":3,"grade":2,"name":null}',),
        ('{"age": 19, "id"',),
        ("",),
        (None,),
        ("[1, 2]",),
    ]
    df = spark.createDataFrame(rows, "value string")
    fields = {"id": "int", "name": "string", "password": "string", "age": "int"}
    got = [tuple(r) for r in decode_json(df, "value", fields).collect()]
    assert got == [
        (1, "Zoë 中", "p", 18, None),
        (2, None, None, None, None),
        (3, None, None, None, None),
        (None, None, None, None, '{"age": 19, "id"'),
        (None, None, None, None, ""),
        (None, None, None, None, None),
        (None, None, None, None, "[1, 2]"),
    ]


def test_metric_field_maps_keep_keys_with_null_values(spark):
    df = spark.createDataFrame(
        [('{"fields":{"a":1.5,"b":"2.5","c":null,"d":3},"name":"cpu","timestamp":"17"}',)],
        "value string",
    )
    fields = {"name": "string", "timestamp": "bigint", "fields": "map<string,double>"}
    row = decode_json(df, "value", fields).first()
    assert row.name == "cpu" and row.timestamp is None
    assert row.fields == {"a": 1.5, "b": None, "c": None, "d": 3.0}


def test_rows_as_json_writes_text_values(spark):
    df = spark.createDataFrame(
        [(1, "Álgebra", None, 3.0, 48, True)], "id int, name string, t string, c double, h int, e boolean"
    )
    got = df.select(rows_as_json(df).alias("j")).first().j
    assert got == '{"id":"1","name":"Álgebra","c":"3.0","h":"48","e":"true"}'
