"""The merged company's customers: the accounts that one person holds on any platform.

A user id has meaning only within its platform, so accounts are brought
together by a table of known links from people to accounts.  A link is set
aside when it names no account, an account that does not exist, or one that is
also linked to someone else.  An account without a link left is a customer of
its own.

Customer figures describe each account's latest record.  Its plan in force is
the new plan if there is one, else the plan at sign-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import pct
from subscription_analytics.functions.sqltext import pct_sql
from subscription_analytics.operators.state import KEY, SUBSCRIBER_CURRENT_STATE_SQL, latest_records
from subscription_analytics.plans.catalogue import MAX_BROADCAST_ROWS, PlanCatalogue

SHARED_ID_NOTE = ("User ids have meaning only within one platform: an id present on both may be two different "
                  "people, so these figures describe ids, not people.")


def links_set_aside(links: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Distinct links that bring no account to a person, each with the first ``reason`` that holds."""
    distinct = links.select("person_id", *KEY).distinct()
    people = (distinct.where("user_id IS NOT NULL").groupBy(*KEY)
              .agg((F.min("person_id") != F.max("person_id")).alias("_several")))
    known = subscribers.select(*KEY).distinct().withColumn("_known", F.lit(True))
    reason = (F.when(F.col("user_id").isNull(), "no_user_id")
              .when(F.col("_known").isNull(), "unknown_account")
              .when(F.col("_several"), "several_people"))
    return (distinct.join(people.join(known, [*KEY], "left"), [*KEY], "left")
            .select("person_id", *KEY, reason.alias("reason")).where("reason IS NOT NULL"))


def customer_accounts(subscribers: DataFrame, links: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """One row per account: its person, if known, ``customer``, plan in force, ``active`` and list ``price``.

    ``customer`` is equal for the accounts of one customer.
    """
    person = (links.where("user_id IS NOT NULL").groupBy(*KEY)
              .agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("_last"))
              .where("person_id = _last").drop("_last"))
    accounts = latest_records(subscribers).select(
        *KEY, "subscription_date", F.coalesce("new_subscription_plan", "subscription_plan").alias("plan"),
        F.col("last_active_date").isNull().alias("active"))
    account = F.concat_ws("/", *KEY)
    return (catalogue.with_price(accounts, "plan", "price").join(person, [*KEY], "left")
            .withColumn("account", account)
            .withColumn("customer", F.struct("person_id", F.when(F.col("person_id").isNull(), account).alias("account"))))


def merged_customers(accounts: DataFrame) -> DataFrame:
    """One row per customer of ``customer_accounts``, named after its first account."""
    return (accounts.groupBy("customer")
            .agg(F.min("account").alias("customer_key"), F.count("*").alias("accounts"),
                 F.size(F.collect_set("platform")).cast("long").alias("platforms"),
                 F.min("subscription_date").alias("first_signup"), F.count_if("active").alias("active_accounts"),
                 F.sum(F.when(F.col("active"), F.col("price")).otherwise(0)).alias("monthly_price"))
            .select("customer_key", "customer.person_id", "accounts", "platforms", "first_signup", "active_accounts",
                    "monthly_price"))


def audience_overlap(accounts: DataFrame) -> DataFrame:
    """People and their monthly list price by the set of platforms on which they have accounts.

    ``active_people`` have an active account on every platform of the set.
    """
    people = (accounts.groupBy("customer")
              .agg(F.array_sort(F.collect_set("platform")).alias("on"),
                   F.size(F.collect_set(F.when(F.col("active"), F.col("platform")))).alias("active_on"),
                   F.sum(F.when(F.col("active"), F.col("price")).otherwise(0)).alias("price")))
    sets = (people.groupBy(F.array_join("on", " + ").alias("audience"))
            .agg(F.count("*").alias("people"), F.count_if(F.col("active_on") == F.size("on")).alias("active_people"),
                 F.sum("price").alias("monthly_price")))
    # One row per set of platforms.
    return sets.select("audience", "people", pct("people", F.sum("people").over(Window.partitionBy())).alias("share_pct"),
                       "active_people", "monthly_price")


def merged_price_list(accounts: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Monthly revenue if all customers paid once, by the price list of each platform in turn.

    A customer pays the highest price that the list has for the plans of its
    active accounts.  ``current_revenue`` is what the accounts pay today.
    """
    lists = [r[0] for r in catalogue.table.select("platform").distinct().orderBy("platform").collect()]
    offers = catalogue.table.groupBy("plan").pivot("platform", lists).agg(F.max("price"))
    offers = offers.toDF("plan", *[f"offer_{k}" for k in range(len(lists))])
    if catalogue.rows <= MAX_BROADCAST_ROWS:
        offers = F.broadcast(offers)
    payers = (accounts.where("active").join(offers, "plan", "left").groupBy("customer")
              .agg(F.sum("price").alias("now"),
                   *[F.coalesce(F.max(f"offer_{k}"), F.lit(0)).alias(f"pays_{k}") for k in range(len(lists))]))
    totals = payers.agg(F.coalesce(F.sum("now"), F.lit(0)).alias("current_revenue"), *[
        F.struct(F.lit(name).alias("price_list"), F.count_if(F.col(f"pays_{k}") > 0).alias("paying_customers"),
                 F.coalesce(F.sum(f"pays_{k}"), F.lit(0)).alias("monthly_revenue")).alias(f"list_{k}")
        for k, name in enumerate(lists)])
    return (totals.select("current_revenue", F.inline(F.array(*[f"list_{k}" for k in range(len(lists))])))
            .select("price_list", "paying_customers", "monthly_revenue", "current_revenue",
                    (F.col("monthly_revenue") - F.col("current_revenue")).alias("revenue_change")))


def overlap_profile(subscribers: DataFrame, platforms: tuple[str, str] = ("platform_a", "platform_b")) -> DataFrame:
    """Sign-up plans and activity of user ids present on both platforms.

    The column ``shared_ids`` carries ``SHARED_ID_NOTE`` as its comment, which
    stays with the result when it is saved as a table.
    """
    record = F.struct(F.col("subscription_plan").alias("plan"), F.col("last_active_date").isNull().alias("active"))
    a, b = (F.max(F.when(F.col("platform") == p, record)) for p in platforms)
    ids = (latest_records(subscribers.where(F.col("platform").isin(*platforms)))
           .groupBy("user_id").agg(a.alias("a"), b.alias("b")).where("a IS NOT NULL AND b IS NOT NULL"))
    pairs = (ids.groupBy(F.col("a.plan").alias("plan_a"), F.col("b.plan").alias("plan_b"))
             .agg(F.count("*").alias("n"),
                  F.count_if(F.col("a.active") & F.col("b.active")).alias("both_active"),
                  F.count_if(F.col("a.active") & ~F.col("b.active")).alias("only_a_active"),
                  F.count_if(~F.col("a.active") & F.col("b.active")).alias("only_b_active"),
                  F.count_if(~F.col("a.active") & ~F.col("b.active")).alias("neither_active")))
    # One row per pair of plans.
    return pairs.select("plan_a", "plan_b", F.col("n").alias("shared_ids", metadata={"comment": SHARED_ID_NOTE}),
                        pct("n", F.sum("n").over(Window.partitionBy())).alias("share_pct"),
                        "both_active", "only_a_active", "only_b_active", "neither_active")


# Reference SQL (DuckDB) stating each result independently of the Spark code.

_ACCOUNTS_SQL = f"""
WITH latest AS ({SUBSCRIBER_CURRENT_STATE_SQL}),
person AS (
  SELECT platform, user_id, min(person_id) AS person_id FROM person_accounts WHERE user_id IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT person_id) = 1),
accounts AS (
  SELECT l.platform, l.user_id, l.platform || '/' || l.user_id AS account, p.person_id, l.subscription_date,
         l.last_active_date IS NULL AS active, coalesce(l.new_subscription_plan, l.subscription_plan) AS plan,
         coalesce(c.price, 0) AS price, coalesce(CAST(p.person_id AS VARCHAR), l.platform || '/' || l.user_id) AS customer
  FROM latest l LEFT JOIN person p USING (platform, user_id)
  LEFT JOIN plan_catalogue c ON c.platform = l.platform
    AND c.plan = coalesce(l.new_subscription_plan, l.subscription_plan)),
customers AS (
  SELECT min(account) AS customer_key, min(person_id) AS person_id, count(*) AS accounts,
         count(DISTINCT platform) AS platforms, min(subscription_date) AS first_signup,
         count_if(active) AS active_accounts, CAST(sum(CASE WHEN active THEN price ELSE 0 END) AS BIGINT) AS monthly_price,
         string_agg(DISTINCT platform, ' + ' ORDER BY platform) AS audience,
         count(DISTINCT CASE WHEN active THEN platform END) AS active_on
  FROM accounts GROUP BY customer)
"""

MERGED_CUSTOMERS_SQL = _ACCOUNTS_SQL + """
SELECT customer_key, person_id, accounts, platforms, first_signup, active_accounts, monthly_price FROM customers
"""

AUDIENCE_OVERLAP_SQL = _ACCOUNTS_SQL + f"""
SELECT audience, count(*) AS people, {pct_sql("count(*)", "(SELECT count(*) FROM customers)")} AS share_pct,
       count_if(active_on = platforms) AS active_people, CAST(sum(monthly_price) AS BIGINT) AS monthly_price
FROM customers GROUP BY audience
"""

MERGED_PRICE_LIST_SQL = _ACCOUNTS_SQL + """,
pays AS (
  SELECT l.platform AS price_list, a.customer, max(coalesce(c.price, 0)) AS price
  FROM (SELECT DISTINCT platform FROM plan_catalogue) l CROSS JOIN accounts a
  LEFT JOIN plan_catalogue c ON c.platform = l.platform AND c.plan = a.plan
  WHERE a.active GROUP BY ALL),
today AS (SELECT CAST(sum(monthly_price) AS BIGINT) AS revenue FROM customers)
SELECT price_list, count_if(price > 0) AS paying_customers, CAST(sum(price) AS BIGINT) AS monthly_revenue,
       (SELECT revenue FROM today) AS current_revenue,
       CAST(sum(price) - (SELECT revenue FROM today) AS BIGINT) AS revenue_change
FROM pays GROUP BY price_list
"""

OVERLAP_PROFILE_SQL = f"""
WITH latest AS ({SUBSCRIBER_CURRENT_STATE_SQL}),
ids AS (
  SELECT a.subscription_plan AS plan_a, b.subscription_plan AS plan_b, a.last_active_date IS NULL AS on_a,
         b.last_active_date IS NULL AS on_b
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.platform = 'platform_a' AND b.platform = 'platform_b')
SELECT plan_a, plan_b, count(*) AS shared_ids, {pct_sql("count(*)", "(SELECT count(*) FROM ids)")} AS share_pct,
       count_if(on_a AND on_b) AS both_active, count_if(on_a AND NOT on_b) AS only_a_active,
       count_if(on_b AND NOT on_a) AS only_b_active, count_if(NOT on_a AND NOT on_b) AS neither_active
FROM ids GROUP BY plan_a, plan_b
"""
