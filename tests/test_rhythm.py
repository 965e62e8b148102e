"""Viewing streaks and unusual days, on rows made up for the tests."""

from datetime import date, timedelta

from subscription_analytics.operators import rhythm

DAY = date(2024, 3, 4)
SCHEMA = "user_id string, platform string, content_id string, view_date date, watch_mins long"


def views(spark, rows):
    return spark.createDataFrame([(u, "a", "C1", None if d is None else DAY + timedelta(d), m) for u, d, m in rows], SCHEMA)


def test_streaks_equal_a_day_by_day_count(spark):
    watched = {"U1": [0, 1, 1, 2, 5, 6, 9], "U2": [3, 4, 7, 8], "U3": [9], "U4": [10, 11]}
    table = views(spark, [(u, d, 5) for u, days in watched.items() for d in days] + [(None, 1, 5), ("U5", None, 5)])
    got = {r["user_id"]: tuple(r)[2:] for r in rhythm.viewing_streaks(table, DAY + timedelta(9)).collect()}
    assert got == {"U1": (6, 3, DAY, 1), "U2": (4, 2, DAY + timedelta(3), 0), "U3": (1, 1, DAY + timedelta(9), 1)}
    assert rhythm.viewing_streaks(table.limit(0), DAY).count() == 0


def test_planted_outliers_are_found_and_weekends_are_not(spark):
    # Weekends have three times the viewing; day 20 is a surge and day 33 an outage without any rows.
    usual = {d: (300 if (DAY + timedelta(d)).weekday() > 4 else 100) + d % 5 for d in range(70)}
    rows = [("U1", d, 900 if d == 20 else mins) for d, mins in usual.items() if d != 33]
    table = views(spark, rows + [("U1", 0, None), ("U1", None, 7)])
    days = {(r["view_date"] - DAY).days: r for r in rhythm.unusual_viewing_days(table).collect()}
    assert len(days) == 70 and days[33]["watch_mins"] == 0
    assert [d for d in sorted(days) if days[d]["unusual"]] == [20, 33]
    assert rhythm.unusual_viewing_days(table.limit(0)).count() == 0
