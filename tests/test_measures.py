import pytest
from pyspark.sql import functions as F

from subscription_analytics.functions import completed_months, pct, ratio, utc_date


@pytest.mark.parametrize("n,d,expected", [
    (23, 160, 14.38),      # an exact tie, which double division rounds down
    (-23, 160, -14.38),    # a negative tie goes away from zero
    (5, 11, 45.45),
    (201, 20000, 1.01),
    (1, 0, None),
    (None, 5, None),
    (0, 7, 0.0),
    (2, 3, 66.67),
    (10**17, 3, 3333333333333333333.33),
])
def test_pct_rounds_exactly(spark, n, d, expected):
    row = spark.createDataFrame([(n, d)], "n bigint, d bigint").select(pct("n", "d").alias("p")).first()
    assert row.p == expected


def test_ratio_places(spark):
    row = spark.createDataFrame([(1, 8)], "n long, d long").select(
        ratio("n", "d").alias("r2"), ratio("n", "d", places=3).alias("r3")).first()
    assert (row.r2, row.r3) == (0.13, 0.125)


@pytest.mark.parametrize("start,end,months", [
    ("2024-01-31", "2024-02-29", 0),
    ("2024-01-05", "2024-03-05", 2),
    ("2024-01-05", "2024-03-04", 1),
    ("2024-05-01", "2024-03-01", 0),
    ("2023-12-15", "2024-11-30", 11),
])
def test_completed_months(spark, start, end, months):
    row = spark.createDataFrame([(start, end)], "s string, e string").select(
        completed_months(F.to_date("s"), F.to_date("e")).alias("m")).first()
    assert row.m == months


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.sql("SELECT TIMESTAMP '2024-03-01 02:00:00+05:30' AS ts").select(
            utc_date("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.d) == "2024-02-29"
