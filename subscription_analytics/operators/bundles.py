"""Titles that the same viewers watch."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_analytics.functions.pieces import piece_count

#: Viewers' frequent pairs lie in so many times the pieces of the viewing rows.
_PAIR_PIECES = 4


def title_bundles(views: DataFrame, contents: DataFrame, min_viewers: int) -> DataFrame:
    """Every pair and triple of a platform's titles that ``min_viewers`` viewers have watched, with its lift over chance.

    A triple can only be frequent if its pairs are, and a pair if its titles are,
    so each step pairs only what the step before it left: for triples, each viewer's
    titles that are in two frequent pairs. Work grows with the frequent titles of each
    viewer, not with all pairs in the catalogue.
    """
    title = ["platform", "content_id"]
    listed = contents.where("content_id IS NOT NULL").select(*title).distinct()
    seen = views.where("user_id IS NOT NULL").select("platform", "user_id", "content_id").distinct()
    titles = seen.groupBy(*title).agg(F.count("*").alias("watched")).join(listed, title, "left_semi")
    audience = seen.join(listed, title, "left_semi").groupBy("platform").agg(F.count_distinct("user_id").alias("n"))

    viewer, pieces = ["platform", "user_id"], piece_count(views)

    def watched_two(of: DataFrame) -> DataFrame:
        """Each viewer's pairs of the titles in ``of``."""
        return _pairs(seen.join(of.select(*title), title).repartition(pieces, *viewer), viewer, "content_id", "t1", "t2")

    pairs = _counted(watched_two(titles.where(F.col("watched") >= min_viewers)), ["t1", "t2"], min_viewers)
    # Each title of a frequent triple is in two frequent pairs.
    linked = (pairs.select("platform", F.explode(F.array("t1", "t2")).alias("content_id"))
              .groupBy(*title).agg(F.count("*").alias("pairs")).where("pairs >= 2"))
    among_linked = watched_two(linked)  # Far fewer than all pairs, most of which are rare.
    kept = among_linked.join(_counted(among_linked, ["t1", "t2"], min_viewers).drop("viewers"), ["platform", "t1", "t2"])
    # Two frequent pairs with the same first title.
    watched_three = _pairs(kept.repartition(_PAIR_PIECES * pieces, *viewer), [*viewer, "t1"], "t2", "t2", "t3")
    triples = _counted(watched_three, ["t1", "t2", "t3"], min_viewers)
    found = pairs.withColumn("t3", F.lit(None).cast("string")).unionByName(triples)
    each_watched = [F.max(F.when(F.col("content_id") == F.col(t), F.col("watched"))).alias(f"n_{t}") for t in ("t1", "t2", "t3")]
    found = (found.withColumn("content_id", F.explode(F.array("t1", "t2", "t3"))).join(titles, title)
             .groupBy("platform", "t1", "t2", "t3", "viewers").agg(*each_watched))

    def share(count: str) -> Column:
        return F.col(count) / F.col("n")

    chance = reduce(mul, [F.coalesce(share(f"n_{t}"), F.lit(1.0)) for t in ("t1", "t2", "t3")])
    return (found.join(audience, "platform")
            .select("platform", F.concat_ws(" + ", "t1", "t2", "t3").alias("bundle"),
                    F.when(F.col("t3").isNull(), 2).otherwise(3).alias("titles"), "viewers",
                    (share("viewers") / chance).alias("lift")))


def _pairs(seen: DataFrame, keys: list[str], title: str, first: str, second: str) -> DataFrame:
    """Every two titles with equal ``keys``, in order. Only the list of a key's titles is held, never its pairs."""
    return (seen.groupBy(*keys).agg(F.sort_array(F.collect_list(title)).alias("titles"))
            .select(*keys, "titles", F.posexplode("titles").alias("place", first))
            .select(*keys, first, F.explode(F.slice("titles", F.col("place") + 2, F.size("titles"))).alias(second)))


def _counted(sets: DataFrame, titles: list[str], min_viewers: int) -> DataFrame:
    return sets.groupBy("platform", *titles).agg(F.count("*").alias("viewers")).where(F.col("viewers") >= min_viewers)


# Reference SQL (DuckDB): every set of two and three titles of a viewer is counted.
TITLE_BUNDLES_SQL = """
WITH seen AS MATERIALIZED (
  SELECT DISTINCT v.platform, v.user_id, v.content_id FROM title_views v
  SEMI JOIN contents c ON c.platform = v.platform AND c.content_id = v.content_id WHERE v.user_id IS NOT NULL),
audience AS MATERIALIZED (SELECT platform, count(DISTINCT user_id) AS n FROM seen GROUP BY platform),
watched AS MATERIALIZED (SELECT platform, content_id, count(*) AS v FROM seen GROUP BY ALL),
twos AS MATERIALIZED (
  SELECT x.platform, x.user_id, x.content_id AS a, y.content_id AS b
  FROM seen x JOIN seen y ON y.platform = x.platform AND y.user_id = x.user_id WHERE x.content_id < y.content_id),
threes AS MATERIALIZED (
  SELECT t.platform, t.a, t.b, z.content_id AS c
  FROM twos t JOIN seen z ON z.platform = t.platform AND z.user_id = t.user_id WHERE t.b < z.content_id),
pairs AS MATERIALIZED (SELECT platform, a, b, count(*) AS viewers FROM twos GROUP BY platform, a, b HAVING count(*) >= 10),
triples AS MATERIALIZED (SELECT platform, a, b, c, count(*) AS viewers FROM threes GROUP BY platform, a, b, c HAVING count(*) >= 10)
SELECT p.platform, a || ' + ' || b AS bundle, 2 AS titles, viewers, (viewers / n.n) / ((x.v / n.n) * (y.v / n.n)) AS lift
FROM pairs p JOIN audience n ON n.platform = p.platform
JOIN watched x ON x.platform = p.platform AND x.content_id = a JOIN watched y ON y.platform = p.platform AND y.content_id = b
UNION ALL
SELECT p.platform, a || ' + ' || b || ' + ' || c, 3, viewers, (viewers / n.n) / ((x.v / n.n) * (y.v / n.n) * (z.v / n.n))
FROM triples p JOIN audience n ON n.platform = p.platform
JOIN watched x ON x.platform = p.platform AND x.content_id = a JOIN watched y ON y.platform = p.platform AND y.content_id = b
JOIN watched z ON z.platform = p.platform AND z.content_id = c
"""
