"""Delete passages that earlier documents already hold, by winnowing over line hashes.

A passage is a run of whole lines with at least ``min_words`` words. From every
line, the shortest such run ahead of it and the shortest one behind it are
taken. The smallest line hash in a run is its fingerprint: two copies of a run
have the same one, so a run whose fingerprint stands nowhere else cannot be
repeated. Runs with shared fingerprints are compared by content, and all but
the first copy are deleted. A longer repeated passage is the union of the runs
that reach forwards and backwards in it, so it goes from its first to its last
line. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.llm.shared import written

MIN_WORDS = 50

_DOC = ["doc_key", "text_key"]


def delete_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``, and ``lines_removed`` (bigint).

    Documents come in order of doc_id, null first; the earliest place keeps its
    passage, also within one document. Lines are equal if they are after
    trimming spaces. No row goes: a document that repeats others throughout is
    left with empty text. Null text stays null. Rows that repeat both doc_id
    and text count as one document and are cut alike. An input column named
    ``lines_removed`` is replaced.
    """
    text = F.col("text").cast("string")
    keys = [F.xxhash64("doc_id").alias("doc_key"), F.xxhash64(text).alias("text_key")]
    cuts = _cuts(_later_copies(_runs(_lines(docs, keys), min_words)))
    columns = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), *keys)
    cut = F.transform(F.sequence(F.lit(0), F.size("cuts")), lambda k: _between(F.split("row.text", "\n"), k))
    return (rows.join(cuts, _DOC, "left")
            .withColumn("text", F.when(F.col("cuts").isNull(), F.col("row.text"))
                        .otherwise(F.array_join(F.flatten(cut), "\n")))
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns],
                    F.coalesce("lines_removed", F.lit(0)).cast("long").alias("lines_removed")))


def _lines(docs: DataFrame, keys: list[Column]) -> DataFrame:
    """Lines with words, once per document: their place, hash, length and the words before and after."""
    line = F.trim("line")
    lines = (docs.select("doc_id", *keys, F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("pos", "line"))
             .select("doc_id", *_DOC, "pos", F.xxhash64(line).alias("hash"), F.length(line).alias("chars"),
                     F.regexp_count(line, F.lit(r"\S+")).cast("long").alias("words"))
             .where("words > 0")
             .repartition(*_DOC)
             .groupBy(*_DOC, "pos").agg(*[F.first(c).alias(c) for c in ("doc_id", "hash", "chars", "words")]))
    before = Window.partitionBy(*_DOC).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn("until", F.sum("words").over(before)).withColumn("since", F.col("until") - F.col("words"))


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest run of at least ``min_words`` words from each line on, and up to each line."""
    ahead = Window.partitionBy(*_DOC).orderBy("since").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*_DOC).orderBy("until").rangeBetween(1 - min_words, 0)

    def run(frame) -> Column:
        return F.struct(F.min("pos").over(frame).alias("begin"), F.max("pos").over(frame).alias("end"),
                        F.sum("words").over(frame).alias("words"), F.sum("chars").over(frame).alias("chars"),
                        F.min("hash").over(frame).alias("fingerprint"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("content"))

    runs = (lines.select("doc_id", *_DOC, run(ahead).alias("ahead"), run(behind).alias("behind"))
            .select("doc_id", *_DOC, F.explode(F.array_distinct(F.array("ahead", "behind"))).alias("run"))
            .select("doc_id", *_DOC, "run.*").where(F.col("words") >= min_words))
    return written(runs.drop("words"), "runs")


def _later_copies(runs: DataFrame) -> DataFrame:
    """Line ranges that repeat an earlier place: ``begin`` and ``end`` by document."""
    shared = runs.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    candidates = runs.join(shared, "fingerprint", "left_semi")
    same = ["fingerprint", "content", "chars"]
    place = F.struct("doc_id", *_DOC, "begin")
    first = (candidates.groupBy(*same)
             .agg(F.min(F.struct(place.alias("place"), "end")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(*same, "first"))
    # A copy that overlaps the first one, as in a line repeated on and on, is cut behind it.
    own = (F.col("first.place.doc_key") == F.col("doc_key")) & (F.col("first.place.text_key") == F.col("text_key"))
    return (candidates.join(first, same).where(place > F.col("first.place"))
            .select(*_DOC, F.when(own, F.greatest("begin", F.col("first.end") + 1)).otherwise(F.col("begin"))
                    .alias("begin"), "end")
            .where("begin <= end").distinct())


def _cuts(ranges: DataFrame) -> DataFrame:
    """Each document's ranges joined into disjoint ``cuts`` in order, with the number of lines in them."""
    order = Window.partitionBy(*_DOC).orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("opens", F.coalesce(F.col("begin") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("cut", F.sum("opens").over(order))
            .groupBy(*_DOC, "cut").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
            .groupBy(*_DOC).agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("cuts"),
                                F.sum(F.col("end") - F.col("begin") + 1).alias("lines_removed")))


def _between(lines: Column, k: Column) -> Column:
    """The lines between cut ``k - 1`` and cut ``k``."""
    begin = F.when(k == 0, F.lit(0)).otherwise(F.get("cuts", k - 1)["end"] + 1)
    end = F.when(k == F.size("cuts"), F.size(lines)).otherwise(F.get("cuts", k)["begin"])
    return F.slice(lines, begin + 1, end - begin)
