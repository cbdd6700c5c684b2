"""32-bit parsing, wrap-around multiplication and the seeded number source."""

from pyspark.sql import functions as F

from feedline.functions.numbers import multiply_wrapping, parse_int32, reject_reason
from feedline.sources.numbers import keyed_numbers


def run(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    n = parse_int32(F.col("t"))
    out = df.select("t", multiply_wrapping(n, 10).cast("string").alias("r"), reject_reason(F.col("t")).alias("why"))
    return {r["t"]: (r["r"], r["why"]) for r in out.collect()}




def test_multiply_vectors(spark):
    got = run(spark, ["007", "+5", "-3", "-0", "214748365", "2147483647", "-2147483648",
                      "0000000000000000000000000000000000000000007"])
    assert got["007"] == ("70", None)
    assert got["+5"] == ("50", None)
    assert got["-3"] == ("-30", None)
    assert got["-0"] == ("0", None)
    assert got["214748365"] == ("-2147483646", None)
    assert got["2147483647"] == ("-10", None)
    assert got["-2147483648"] == ("0", None)
    assert got["0000000000000000000000000000000000000000007"] == ("70", None)


def test_reject_vectors(spark):
    # Malformed number texts made up for the test.
    got = run(spark, [" 5", "5 ", "1.5", "", "2147483648", "-2147483649", "1e3", "0x1F", "٣",
                      "99999999999999999999999"])
    assert got[" 5"] == (None, "not_integer")
    assert got["5 "] == (None, "not_integer")
    assert got["1.5"] == (None, "not_integer")
    assert got[""] == (None, "not_integer")
    assert got["1e3"] == (None, "not_integer")
    assert got["0x1F"] == (None, "not_integer")
    assert got["٣"] == (None, "not_integer")
    assert got["2147483648"] == (None, "out_of_range")
    assert got["-2147483649"] == (None, "out_of_range")
    assert got["99999999999999999999999"] == (None, "out_of_range")
    null = spark.createDataFrame([(None,)], "t STRING").select(reject_reason(F.col("t"))).first()[0]
    assert null == "null"


def test_number_source_is_partitioning_independent(spark):
    a = keyed_numbers(spark, n=5000, seed=7, partitions=1).orderBy("id").collect()
    b = keyed_numbers(spark, n=5000, seed=7, partitions=13).orderBy("id").collect()
    assert a == b
    c = keyed_numbers(spark, n=5000, seed=8).orderBy("id").collect()
    assert a != c


def test_number_source_is_uniform(spark):
    df = keyed_numbers(spark, n=1_000_000, seed=0)
    keys = df.groupBy("key").count().agg(F.count("*"), F.min("count"), F.max("count")).first()
    assert keys[0] == 100 and keys[1] >= 9000 and keys[2] <= 11000
    vals = df.groupBy("value").count().agg(F.count("*"), F.min("count"), F.max("count")).first()
    assert vals[0] == 1000 and vals[1] >= 800 and vals[2] <= 1200
    bad = df.filter(~F.col("key").rlike(r"^key-([0-9]|[1-9][0-9])$") | ~F.col("value").rlike(r"^([0-9]|[1-9][0-9]{1,2})$"))
    assert bad.count() == 0
