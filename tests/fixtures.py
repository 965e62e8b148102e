"""A small hand-built data set with one case per quirk of the analyses.

All rows are made up for the tests.
"""

from datetime import date, datetime

from subscription_analytics.sources.tables import (
    CONTENT_CONSUMPTION_SCHEMA,
    CONTENTS_SCHEMA,
    PLAN_CATALOGUE_SCHEMA,
    SUBSCRIBERS_SCHEMA,
)

A, B = "platform_a", "platform_b"
T0 = datetime(2024, 12, 1)


def d(s):
    return None if s is None else date.fromisoformat(s)


# (platform, user_id, age, tier, signup, plan, new plan, change date, last active)
SUBSCRIBER_ROWS = [
    (A, "U1", "18-24", "Tier 1", "2024-01-05", "Free", "Basic", "2024-03-05", None),
    (A, "U2", "18-24", "Tier 1", "2024-01-31", "Free", "Premium", "2024-02-29", "2024-06-30"),
    (A, "U3", "18-24", "Tier 1", "2024-01-20", "Free", "Basic", "2024-10-31", None),
    (A, "U4", "18-24", "Tier 1", "2024-02-10", "Premium", "Basic", "2024-05-10", None),
    (A, "U5", "25-34", "Tier 2", "2024-04-01", "Basic", None, None, "2024-09-15"),
    (A, "U5", "25-34", "Tier 2", "2024-04-01", "Basic", None, None, "2024-09-15"),
    (A, "U6", "25-34", "Tier 2", "2023-12-15", "Basic", "Legacy", "2024-04-15", None),
    (A, "U7", "25-34", "Tier 2", "2024-04-20", "VIP", "Free", "2024-06-20", None),
    (B, "U1", "25-34", "Tier 1", "2024-01-10", "VIP", "Premium", "2024-07-10", None),
    (B, "U2", "25-34", "Tier 1", "2024-02-14", "Premium", "VIP", "2024-08-14", None),
    (B, "U3", "25-34", "Tier 1", "2024-02-20", "Free", "Free", "2024-03-20", "2024-05-01"),
    (B, "U4", "45+", None, "2023-02-01", "Premium", None, None, None),
]

VIEWING_ROWS = [
    (A, "U1", "Mobile", 600), (A, "U1", "Mobile", 300), (A, "U1", "TV", 120), (A, "U2", "Mobile", 100),
    (A, "U4", "TV", None), (A, "U6", "Laptop", 45), (A, "U9", "Mobile", 999),
    (B, "U1", "Mobile", 3000), (B, "U2", "TV", 2400), (B, "U3", "Mobile", 50),
]

CONTENT_ROWS = [
    (A, "C1", "Hindi", "Movie"), (A, "C1", "Hindi", "Movie"), (A, "C2", "Hindi", "Movie"),
    (A, "C2", "Tamil", "Movie"), (B, "C1", "English", "Sports"), (B, "C2", "English", "Sports"),
    (B, "C3", None, "Series"),
]

CATALOGUE_ROWS = [
    (A, "Free", 1, 0), (A, "Basic", 2, 69), (A, "Premium", 3, 129),
    (B, "Free", 1, 0), (B, "Basic", 2, 0), (B, "Premium", 3, 359), (B, "VIP", 4, 159),
]


def subscribers(spark, rows=None):
    rows = SUBSCRIBER_ROWS if rows is None else rows
    data = [(u, p, age, tier, d(s), plan, new, d(ch), d(la), T0)
            for p, u, age, tier, s, plan, new, ch, la in rows]
    return spark.createDataFrame(data, SUBSCRIBERS_SCHEMA)


def viewing(spark, rows=None):
    rows = VIEWING_ROWS if rows is None else rows
    return spark.createDataFrame([(u, p, dev, m, T0) for p, u, dev, m in rows], CONTENT_CONSUMPTION_SCHEMA)


def contents(spark):
    return spark.createDataFrame([(c, p, lang, t) for p, c, lang, t in CONTENT_ROWS], CONTENTS_SCHEMA)


def catalogue_table(spark):
    return spark.createDataFrame(CATALOGUE_ROWS, PLAN_CATALOGUE_SCHEMA)
