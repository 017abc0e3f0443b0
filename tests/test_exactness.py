"""Nothing is lost or altered: odd messages, late records, CSV round trips, exact rates."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from conftest import rows_of
from grainline.functions import count_to_long, half_up_ratio
from grainline.operators import messages as msg
from grainline.plans import cells, text
from grainline.sources.files import read_csv, write_csv


def test_only_a_single_json_object_is_decoded(spark):
    # Deliberately malformed messages, made up for this test.
    bad = ['{"id":1} x', '{"id":1}{"id":2}', '{"id":1}]', '{"id":1},{"id":2}', "[1]", "", " ", '{"id":1', '{"id":1,"id":2}', "null"]
    good = ['{"id":1}', ' {"id":1}\n', '{"id":1,"x":[{"y":"]"}]}']
    df = spark.createDataFrame([(v,) for v in [*bad, *good]], "value string")
    got = {r.value: (r.id, r.corrupt) for r in msg.decode_json(df, "value", {"id": "int"}, keep=("value",)).collect()}
    assert got == {**{v: (None, v) for v in bad}, **{v: (1, None) for v in good}}


def test_extreme_numbers_do_not_fail_a_job(spark):
    metric = '{"name":"n","timestamp":%d,"fields":{"f":1.5},"tags":{"host_ip":"h"}}'
    rows = [("t", 0, i, metric % ts) for i, ts in enumerate([2**63 - 1, -(2**63), 60_000])]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value string")
    assert [r.points for r in msg.metric_minute_stats(msg.decode_metrics(df)).collect()] == [1]
    oldest = df.limit(1).withColumn("value", F.lit('{"id":1,"age":2147483647}'))
    assert msg.shift_age(msg.decode_students(oldest)).first().age is None
    counts = spark.createDataFrame([("12.99999999999",), ("-3.9",), ("7",), ("n/a",)], "s string")
    assert [r[0] for r in counts.select(count_to_long("s")).collect()] == [12, -3, 7, None]


def test_rates_are_exact_above_a_million(spark):
    pairs = [(500026, 1500003), (1, 3), (123456789, 987654321), (50005, 100000000)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r[0] for r in df.select(half_up_ratio("a", "b")).collect()]
    assert [float(x) for x in got] == [int(Fraction(a, b) * 10000 + Fraction(1, 2)) / 10000 for a, b in pairs]


def test_csv_keeps_every_value(spark, tmp_path):
    values = ["a\nb", "a\r\nb", "", None, 'say "hi"', "back\\slash", "\\", " x ", "a,b", "#c", "é"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v string")
    write_csv(df, str(tmp_path / "csv"))
    assert rows_of(read_csv(spark, str(tmp_path / "csv"), df.schema)) == rows_of(df)


def test_rejected_puts_are_stored_beside_the_cells(spark, sf001, tmp_path):
    load = cells.load_puts(spark, cells.cell_puts(spark, sf001), f"{tmp_path}/cells")
    assert rows_of(load.rejected) == rows_of(cells.rejected_puts(spark, sf001))
    assert load.cells.count() > 0


def test_written_word_counts_are_sorted_lines(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(b"b\ta a a\nc\r\n")
    got = text.word_count_files(spark, f"{tmp_path}/in.txt", f"{tmp_path}/out")
    assert rows_of(got) == [("a", 2), ("b\ta", 1), ("c\r", 1)]
    lines = [r.value for r in spark.read.option("lineSep", "\n").text(f"{tmp_path}/out").collect()]
    assert lines == sorted(lines)
