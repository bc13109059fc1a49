"""Scalar expressions on hand-picked inputs, including NULLs and near-misses."""

from __future__ import annotations

from pyspark.sql import functions as F

from dwellstat.functions import geography as G
from dwellstat.functions import text as X
from dwellstat.schemas import INCOME_BANDS


def one(spark, expr, value="x", dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_text_functions(spark):
    assert one(spark, lambda c: X.starts_with_any(c, ["Quenby town"]), "West Quenby town, Bellmark") is False
    assert one(spark, lambda c: X.replace_first(c, "Bellmark", "BK"), "Bellmark City, Bellmark") == "BK City, Bellmark"
    assert one(spark, lambda c: X.remove_first(c, ":"), "a:b:") == "ab:"
    assert one(spark, lambda c: X.segment(c, 5), "a!!b") is None
    assert one(spark, lambda c: X.segment(c, 2), "a!!!!c") == ""
    assert one(spark, X.period_label, 2019, "int") == "2015-2019"
    assert one(spark, lambda c: X.if_else(c.contains("a"), F.lit("y"), F.lit("n")), None) is None
    assert one(spark, lambda c: X.in_set(c, ["a"]), None) is False
    assert one(spark, lambda c: X.to_category(c, INCOME_BANDS), "Zero income") is None
    assert one(spark, lambda c: X.category_rank(c, INCOME_BANDS), "$5,000 to $9,999") == 2
    assert one(spark, lambda c: X.to_number(c), "2015") == 2015
    assert one(spark, lambda c: X.to_number(c), "n/a") is None
    assert one(spark, lambda c: X.replace_first(X.segment(c, 4), "-o", " O"), "a!!b!!c!!Owner-occupied") == \
        "Owner Occupied"
    def age(c):
        return X.remove_first(X.replace_first(c, " to ", "-"), " years")

    assert one(spark, age, "15 to 24 years") == "15-24"
    assert one(spark, age, "65 years and over") == "65 and over"


def test_geography_names(spark):
    # Made-up place and state names.
    rows = [("Marlow city, Bellmark", "Bellmark", "BK"), ("Delmora County, Delmora", "Delmora", "DO"),
            ("Norvale County, Norvale", "Norvale", "NR"), ("X County, West Norvale", "West Norvale", "WN"),
            ("Marlow City, Bellmark", "Bellmark", "BK"), ("Nowhere", "Bellmark", "BK"),
            ("Unknown County, Somewhere", None, None)]
    df = spark.createDataFrame(rows, "name string, sname string, abbr string")
    got = df.select(G.short_name(F.col("name"), F.col("sname"), F.col("abbr")).alias("s"),
                    G.place_name(F.col("name"), F.col("sname"), F.col("abbr")).alias("p")).collect()
    assert [tuple(r) for r in got] == [
        ("Marlow city, BK", "Marlow, BK"), ("Delmora County, DO", "Delmora County, DO"),
        ("Norvale County, NR", "Norvale County, NR"), ("X County, WN", "X County, WN"),
        ("Marlow City, BK", "Marlow City, BK"), ("Nowhere", "Nowhere"),
        ("Unknown County, Somewhere", "Unknown County, Somewhere")]
    tract = spark.createDataFrame([("Census Tract 1.02, Carrow County, Bellmark",), ("Lonely",)], "n string")
    assert [r[0] for r in tract.select(G.tract_name(F.col("n"))).collect()] == ["Census Tract 1.02", "Lonely"]


def test_delivery_order_keeps_the_order_of_time_then_id(spark):
    import datetime
    from dwellstat.plans.quality import delivery_order

    pairs = [(datetime.datetime(1965, 5, 1), 5), (datetime.datetime(2020, 1, 1), -3),
             (datetime.datetime(2020, 1, 1), 0), (datetime.datetime(2020, 1, 1), 2 ** 62),
             (datetime.datetime(2020, 1, 1, 0, 0, 0, 1), -(2 ** 62)), (datetime.datetime(2031, 1, 1), 1)]
    df = spark.createDataFrame(pairs, "at timestamp, id long")
    got = [(r.at, r.id) for r in df.orderBy(delivery_order(F.col("at"), F.col("id"))).collect()]
    assert got == sorted(pairs)
