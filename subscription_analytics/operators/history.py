"""Every version of an account's record with the time it held, and charges set against the record known on their day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import utc_date
from subscription_analytics.operators.state import KEY, STATE_COLUMNS, SUBSCRIBER_CURRENT_STATE_SQL
from subscription_analytics.plans.catalogue import PlanCatalogue

VALUES = tuple(c for c in STATE_COLUMNS if c not in (*KEY, "loaded_at"))


def one_per_load(subscribers: DataFrame) -> DataFrame:
    """One record per account and ``loaded_at``, chosen among equal times as for the current state.

    This is what has to be kept to add older records later: a record that repeats
    the one before it begins a version of its own once another comes between them.
    """
    return (subscribers.where("platform IS NOT NULL AND user_id IS NOT NULL")
            .groupBy(*KEY, "loaded_at").agg(F.max(F.struct(*VALUES)).alias("chosen"))
            .select(*KEY, "loaded_at", "chosen.*").select(*STATE_COLUMNS))


def account_versions(records: DataFrame) -> DataFrame:
    """Versions of each account's record: ``platform, user_id``, the values, ``valid_from`` and ``valid_to`` (null: in force)."""
    account = Window.partitionBy(*KEY).orderBy("loaded_at")
    values = F.struct(*VALUES)
    before = F.lag(values).over(account)
    # Records are dealt out by account once, for the choice of one per load and for both windows.
    versions = (one_per_load(records.repartition(*KEY)).withColumn("new", before.isNull() | ~before.eqNullSafe(values)).where("new")
                .withColumnRenamed("loaded_at", "valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return versions.select(*KEY, *VALUES, "valid_from", following.alias("valid_to"))


def charges_as_known(charges: DataFrame, versions: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Each charge with the amount due by the record known at the end of its day and by the one in force now.

    An as-of join: the versions of an account follow each other without gaps, and its
    first one also takes the charges before it, so a charge meets one at most. That row
    has the record now in force too. A charge without a record has null amounts.
    """
    priced = catalogue.with_price(catalogue.with_price(versions, "subscription_plan", "old_price"),
                                  "new_subscription_plan", "new_price")
    record = F.struct("subscription_date", "last_active_date", "plan_change_date",
                      F.when(F.col("new_subscription_plan").isNotNull(), F.col("new_price")).alias("new_price"), "old_price")
    account = Window.partitionBy(*KEY).orderBy("valid_from")
    newest = F.last(record).over(account.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    known = priced.select(*KEY, utc_date("valid_from").alias("from_day"), utc_date("valid_to").alias("to_day"), record.alias("record"),
                          (F.row_number().over(account) == 1).alias("is_first"), newest.alias("now"))
    day = F.col("charge_date")

    def due(name: str) -> Column:
        field = F.col(name)
        running = (field["subscription_date"] <= day) & (
            field["last_active_date"].isNull() | (field["last_active_date"] > day))
        changed = field["new_price"].isNotNull() & (field["plan_change_date"] <= day)
        return F.when(field.isNotNull() & day.isNotNull(), F.when(
            running, F.when(changed, field["new_price"]).otherwise(field["old_price"])).otherwise(0)).cast("long")

    once = charges.dropDuplicates(["charge_id"]).alias("c")
    begun = F.col("k.from_day") <= day
    in_force = ((F.col("c.platform") == F.col("k.platform")) & (F.col("c.user_id") == F.col("k.user_id"))
                & (F.col("k.is_first") | begun) & (F.col("k.to_day").isNull() | (F.col("k.to_day") > day)))
    return (once.join(known.alias("k"), in_force, "left").select("c.*", F.when(begun, F.col("k.record")).alias("then"), "k.now")
            .select("charge_id", "platform", "user_id", "charge_date", "amount", due("then").alias("due_then"),
                    due("now").alias("due_now")))


# Reference SQL (DuckDB).
SUBSCRIBER_HISTORY_SQL = """
WITH picked AS (
  SELECT *, row(age_group, city_tier, subscription_date, subscription_plan, new_subscription_plan, plan_change_date,
                last_active_date)::varchar AS vals
  FROM subscribers WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY platform, user_id, loaded_at
    ORDER BY age_group DESC NULLS LAST, city_tier DESC NULLS LAST, subscription_date DESC NULLS LAST,
             subscription_plan DESC NULLS LAST, new_subscription_plan DESC NULLS LAST, plan_change_date DESC NULLS LAST,
             last_active_date DESC NULLS LAST) = 1),
changed AS (
  SELECT * FROM picked
  QUALIFY lag(vals) OVER (PARTITION BY platform, user_id ORDER BY loaded_at) IS DISTINCT FROM vals)
SELECT platform, user_id, age_group, city_tier, subscription_date, subscription_plan, new_subscription_plan,
       plan_change_date, last_active_date, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY platform, user_id ORDER BY loaded_at) AS valid_to
FROM changed
"""

_DUE_SQL = """CASE WHEN {0}.user_id IS NOT NULL AND charge_date IS NOT NULL THEN
  CASE WHEN {0}.subscription_date <= charge_date AND ({0}.last_active_date IS NULL OR {0}.last_active_date > charge_date) THEN
    coalesce((SELECT max(price) FROM plan_catalogue p WHERE p.platform = c.platform AND p.plan =
      CASE WHEN {0}.new_subscription_plan IS NOT NULL AND {0}.plan_change_date <= charge_date
           THEN {0}.new_subscription_plan ELSE {0}.subscription_plan END), 0) ELSE 0 END END"""

CHARGES_AS_KNOWN_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM charges),
records AS (
  SELECT * FROM subscribers WHERE user_id IS NOT NULL),
past AS (
  SELECT c.charge_id, r.* FROM once c JOIN records r
    ON r.platform = c.platform AND r.user_id = c.user_id AND r.loaded_at::date <= c.charge_date
  QUALIFY row_number() OVER (
    PARTITION BY c.charge_id
    ORDER BY loaded_at DESC, age_group DESC NULLS LAST, city_tier DESC NULLS LAST, subscription_date DESC NULLS LAST,
             subscription_plan DESC NULLS LAST, new_subscription_plan DESC NULLS LAST, plan_change_date DESC NULLS LAST,
             last_active_date DESC NULLS LAST) = 1),
present AS ({SUBSCRIBER_CURRENT_STATE_SQL})
SELECT c.charge_id, c.platform, c.user_id, c.charge_date, c.amount, {_DUE_SQL.format("t")} AS due_then, {_DUE_SQL.format("n")} AS due_now
FROM once c LEFT JOIN past t ON t.charge_id = c.charge_id
LEFT JOIN present n ON n.platform = c.platform AND n.user_id = c.user_id
"""
