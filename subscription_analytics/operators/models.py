"""Models over the platform tables: churn risk, viewer segments and a sign-up forecast.

All three are trained and applied with Spark ML or Spark aggregates, so the
work is distributed like any other job; features are built with DataFrame
expressions from each user's latest subscriber record and viewing totals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.operators.calendar import month_index, month_range
from subscription_analytics.operators.state import latest_records

PROFILE_COLUMNS = ("platform", "age_group", "city_tier", "subscription_plan")

# Device families used as features: names are trimmed and lower-cased first.
DEVICE_FAMILIES = ("mobile", "tv", "laptop")


def _viewing_features(views: DataFrame) -> DataFrame:
    device = F.lower(F.trim(F.col("device_type")))
    mins = F.greatest(F.coalesce(F.col("total_watch_time_mins"), F.lit(0)), F.lit(0))
    aggs = [F.count(F.lit(1)).alias("view_rows"), F.sum(mins).alias("watch_mins"),
            F.count_distinct("device_type").alias("devices")]
    aggs += [F.sum(F.when(device == d, mins).otherwise(0)).alias(f"{d}_mins") for d in DEVICE_FAMILIES]
    return views.where(F.col("user_id").isNotNull()).groupBy("platform", "user_id").agg(*aggs)


def _profile_stages(prefix: str = ""):
    indexer = StringIndexer(inputCols=list(PROFILE_COLUMNS),
                            outputCols=[f"{prefix}{c}_idx" for c in PROFILE_COLUMNS], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{prefix}{c}_idx" for c in PROFILE_COLUMNS],
                            outputCols=[f"{prefix}{c}_vec" for c in PROFILE_COLUMNS], handleInvalid="keep")
    return indexer, encoder, [f"{prefix}{c}_vec" for c in PROFILE_COLUMNS]


def churn_features(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """One row per (platform, user_id): latest profile, viewing totals and the inactivity label."""
    current = latest_records(subscribers).select(*PROFILE_COLUMNS, "user_id", "last_active_date")
    viewing = _viewing_features(views)
    joined = current.join(viewing, ["platform", "user_id"], "left").fillna(
        0, subset=["view_rows", "watch_mins", "devices", *[f"{d}_mins" for d in DEVICE_FAMILIES]])
    return joined.select(
        "platform", "user_id", *PROFILE_COLUMNS[1:],
        F.col("last_active_date").isNotNull().cast("double").alias("label"),
        F.log1p("watch_mins").alias("log_mins"), F.log1p("view_rows").alias("log_rows"),
        F.col("devices").cast("double").alias("devices"),
        (F.col("view_rows") == 0).cast("double").alias("no_viewing"),
        *[F.try_divide(F.col(f"{d}_mins"), F.col("watch_mins")).alias(f"{d}_share") for d in DEVICE_FAMILIES],
    ).fillna(0.0, subset=[f"{d}_share" for d in DEVICE_FAMILIES])


def churn_model(subscribers: DataFrame, views: DataFrame, train_fraction: float = 0.8,
                seed: int = 7) -> DataFrame:
    """Score each current subscriber's risk of being inactive with a logistic regression.

    Features: latest record's platform, age group, city tier and plan
    (one-hot) and the user's viewing (log minutes, log rows, device count and
    device mix); never the last-active date.  ``train_fraction`` of the users
    train the model, chosen by a seeded hash of platform and user id, so a user
    is on the same side in every run; every user is scored.
    """
    features = churn_features(subscribers, views).withColumn(
        "in_training", F.pmod(F.xxhash64("platform", "user_id", F.lit(seed)), F.lit(10_000)) < train_fraction * 10_000
    ).persist()
    indexer, encoder, vecs = _profile_stages()
    numeric = ["log_mins", "log_rows", "devices", "no_viewing", *[f"{d}_share" for d in DEVICE_FAMILIES]]
    assembler = VectorAssembler(inputCols=[*vecs, *numeric], outputCol="features")
    model = Pipeline(stages=[indexer, encoder, assembler,
                             LogisticRegression(maxIter=50, regParam=0.001, labelCol="label")])
    fitted = model.fit(features.where(F.col("in_training")))
    features.unpersist()
    scored = fitted.transform(features)
    return scored.select("platform", "user_id",
                         vector_to_array("probability")[1].alias("churn_score"),
                         "in_training")


def user_segments(subscribers: DataFrame, views: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster viewers into ``k`` behaviour segments with k-means.

    Viewers are (platform, user_id) in the viewing table; their latest
    subscriber record supplies plan and demographics (unknown for orphans),
    and the viewing supplies watch time and device mix.  Features are
    standardised before clustering.
    """
    viewing = _viewing_features(views)
    profile = latest_records(subscribers).select(*PROFILE_COLUMNS, "user_id")
    joined = viewing.join(profile, ["platform", "user_id"], "left").select(
        "platform", "user_id", *PROFILE_COLUMNS[1:], "view_rows", "watch_mins",
        F.log1p("watch_mins").alias("log_mins"), F.log1p("view_rows").alias("log_rows"),
        F.col("devices").cast("double").alias("devices"),
        *[F.coalesce(F.try_divide(F.col(f"{d}_mins"), F.col("watch_mins")), F.lit(0.0)).alias(f"{d}_share")
          for d in DEVICE_FAMILIES]).persist()
    indexer, encoder, vecs = _profile_stages()
    numeric = ["log_mins", "log_rows", "devices", *[f"{d}_share" for d in DEVICE_FAMILIES]]
    assembler = VectorAssembler(inputCols=[*vecs, *numeric], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    fitted = Pipeline(stages=[indexer, encoder, assembler, scaler, kmeans]).fit(joined)
    joined.unpersist()
    return (fitted.transform(joined)
            .select("platform", "user_id", F.col("segment").cast("int").alias("segment"),
                    F.col("view_rows").cast("long").alias("view_rows"),
                    F.col("watch_mins").cast("long").alias("watch_mins"),
                    "subscription_plan", "age_group", "city_tier"))


def signup_forecast(subscribers: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of sign-ups per platform with a linear trend.

    The trend is a least-squares line (``regr_slope`` / ``regr_intercept``)
    through all calendar months from the platform's first sign-up month to its
    latest, empty months counted as 0.  The placeholder day 1970-01-01 is no
    sign-up date.  Forecasts are floored at 0.
    """
    dated = subscribers.where(F.col("user_id").isNotNull()
                              & (F.col("subscription_date") != F.lit("1970-01-01").cast("date")))
    monthly = (dated.groupBy("platform", month_index(F.col("subscription_date")).alias("m"))
               .agg(F.count(F.lit(1)).alias("new_users")))
    span = monthly.groupBy("platform").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = span.select("platform", "hi", F.explode(month_range(F.col("lo"), F.col("hi"))).alias("m"))
    history = (grid.join(monthly, ["platform", "m"], "left")
               .withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("double")))
    fit = history.groupBy("platform", "hi").agg(
        F.regr_slope("new_users", "m").alias("slope"), F.regr_intercept("new_users", "m").alias("intercept"),
        F.avg("new_users").alias("mean"))
    ahead = fit.select("platform", "slope", "intercept", "mean",
                       F.explode(F.sequence(F.col("hi") + 1, F.col("hi") + horizon)).alias("m"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("m"), F.col("mean"))
    w = Window.partitionBy("platform").orderBy("m")
    return (ahead.select("platform",
                         F.floor(F.col("m") / 12).cast("int").alias("year"),
                         (F.col("m") % 12 + 1).cast("int").alias("month_number"),
                         F.row_number().over(w).cast("int").alias("months_ahead"),
                         F.round(F.greatest(trend, F.lit(0.0)), 2).alias("forecast_users"))
            .orderBy("platform", "year", "month_number"))
