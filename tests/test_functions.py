import math

from pyspark.sql import functions as F

from candlewick.functions import (clean_line, log_ratio, parse_decimal, parse_utc_millis,
                                  sigmoid, softplus, unquote)


def test_parse_decimal_accepts_only_finite_plain_numbers(spark):
    texts = ["1.5", "-2", "+3e2", ".5", "5.", "abc", "inf", "-inf", "NaN", "n/a", "null", "-",
             "1,234.5", "", " 3", "1e999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got[:5] == [1.5, -2.0, 300.0, 0.5, 5.0]
    assert all(v is None for v in got[5:])


def test_parse_utc_millis_is_strict(spark):
    texts = ["2024-01-02T23:59:59.999Z", "2021-02-30T00:00:00.000Z", "not a date", "",
             "2024-01-02T23:59:59Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_utc_millis("t").alias("v")).collect()]
    assert got[0] is not None and got[0].microsecond == 999000
    assert all(v is None for v in got[1:])


def test_clean_line_and_unquote(spark):
    df = spark.createDataFrame([("\ufeffa;b\r",), ('"x"',), ('"',)], "t string")
    got = [r[0] for r in df.select(clean_line("t")).collect()]
    assert got[0] == "a;b"
    got = [r[0] for r in df.select(unquote("t")).collect()]
    assert got[1] == "x" and got[2] == '"'


def test_ratios_and_logistic_helpers(spark):
    df = spark.createDataFrame([(2.0, 1.0), (0.0, 1.0), (1.0, 0.0), (-1.0, 1.0), (None, 1.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(log_ratio("a", "b")).collect()]
    assert math.isclose(got[0], math.log(2.0)) and got[1:] == [None, None, None, None]
    z = spark.createDataFrame([(800.0,), (-800.0,), (0.0,)], "z double")
    rows = z.select(softplus("z").alias("sp"), sigmoid(F.col("z")).alias("p")).collect()
    assert rows[0]["sp"] == 800.0 and rows[1]["sp"] >= 0.0
    assert rows[0]["p"] == 1.0 and rows[1]["p"] == 0.0 and rows[2]["p"] == 0.5
